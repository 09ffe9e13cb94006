"""Data profiling for observations: summary statistics, source freshness and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import FIXED_POINT_SCALE, format_money, to_fixed_point
from pricetrail.functions.times import date_of
from pricetrail.models.staging import all_not_null
from pricetrail.operators.joins import join_null_safe
from pricetrail.operators.medians import compute_median_bounds
from pricetrail.sources.workspace import materialize

OUTLIER_FACTOR = 5
# Stricter, because a placeholder like 9999.99 is less than five times the price of a large TV.
PLAUSIBLE_FACTOR = 2


def summarize_observations(staged_df: DataFrame) -> DataFrame:
    """Return one row with the record count, min and max price, and formatted price range."""
    min_price = F.min("price")
    max_price = F.max("price")
    return staged_df.agg(
        F.count("*").alias("record_count"),
        min_price.alias("min_price"),
        max_price.alias("max_price"),
        F.concat(format_money(min_price), F.lit(" - "), format_money(max_price)).alias(
            "price_range"
        ),
    )


def compute_freshness(staged_df: DataFrame) -> DataFrame:
    """Return each source's observed time range, days without data since first seen, and lag."""
    source_stats_df = materialize(
        staged_df.groupBy("source", date_of("scraped_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
        .groupBy("source")
        .agg(
            F.sum("rows").alias("observation_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("day").cast("int").alias("active_days"),
        )
    )
    latest_date = source_stats_df.select(F.max(date_of("last_seen"))).scalar()
    return source_stats_df.withColumns(
        {
            "silent_days": F.datediff(latest_date, date_of("first_seen"))
            + 1
            - F.col("active_days"),
            "days_behind": F.datediff(latest_date, date_of("last_seen")),
        }
    ).drop("active_days")


def flag_price_outliers(
    staged_df: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return the observations that have an ID and a price, adding the product's `median_price`.

    `reason` is set if the price is not positive, above `median * factor` or below
    `median / factor`.
    """
    priced_df = staged_df.filter(all_not_null("product_id", "price"))
    median_bounds_df = compute_median_bounds(
        priced_df.filter(F.col("price") > 0), ["product_id"], "price"
    )
    # Compare fixed-point values without division so a price exactly at a threshold is not flagged.
    twice_median = (
        to_fixed_point("lower_middle") + to_fixed_point("upper_middle")
    ).cast("double")
    medians_df = materialize(
        median_bounds_df.select("product_id", twice_median.alias("twice_median"))
    )
    twice_price = 2 * to_fixed_point("price").cast("double")
    reason = (
        F.when(F.col("price") <= 0, "not_positive")
        .when(twice_price > factor * F.col("twice_median"), "too_high")
        .when(factor * twice_price < F.col("twice_median"), "too_low")
    )
    median = F.col("twice_median") / (2 * FIXED_POINT_SCALE)
    return join_null_safe(priced_df, medians_df, ["product_id"], "left").select(
        *staged_df.columns, median.alias("median_price"), reason.alias("reason")
    )


def find_price_outliers(staged_df: DataFrame) -> DataFrame:
    """Return the observations flagged by `flag_price_outliers`."""
    outliers_df = flag_price_outliers(staged_df).filter(all_not_null("reason"))
    return outliers_df.select(
        "product_id", "source", "scraped_at", "price", "median_price", "reason"
    )


def filter_plausible_prices(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows priced between half and twice their product's median."""
    flagged_df = flag_price_outliers(staged_df, PLAUSIBLE_FACTOR)
    return flagged_df.filter(F.col("reason").isNull()).select(*staged_df.columns)
