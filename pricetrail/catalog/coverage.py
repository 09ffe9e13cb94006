"""Observation coverage of tracked products, including date gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.catalog.products import get_distinct_products
from pricetrail.functions.text import name_key
from pricetrail.functions.times import date_of
from pricetrail.models.staging import filter_identified, latest_date, all_not_null
from pricetrail.operators.joins import join_null_safe

TRACKING_DAYS = 90


def build_date_spine(
    tracked: DataFrame, staged: DataFrame, days: int = TRACKING_DAYS
) -> DataFrame:
    """Build a date spine with observation counts per named tracked product for the last `days` days.

    The join runs at product grain, with a map of at most `days` counts per product. Dates are
    exploded afterwards, so the spine itself is never shuffled.
    """
    join_keys = ["product_name", "category"]
    start_date = F.date_sub(latest_date(staged), days - 1)
    counts = (
        staged.withColumn("day_offset", F.datediff(date_of("scraped_at"), start_date))
        .filter(all_not_null("product_name") & (F.col("day_offset") >= 0))
        .groupBy(*join_keys, "day_offset")
        .count()
        .groupBy(*join_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day_offset", "count"))).alias(
                "counts"
            )
        )
    )
    products = get_distinct_products(
        tracked.filter(all_not_null("product_name"))
    ).withColumn("start", start_date)
    return (
        join_null_safe(
            products.filter(all_not_null("start")), counts, join_keys, "left"
        )
        .withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            *join_keys,
            F.date_add("start", "day_offset").alias("price_date"),
            "day_offset",
            F.zeroifnull(F.try_element_at("counts", "day_offset")).alias(
                "observation_count"
            ),
        )
    )


def find_date_gaps(staged: DataFrame) -> DataFrame:
    """Find date gaps after each id's first observation. Open gaps end on the latest data date."""
    observed = filter_identified(staged)
    max_date = latest_date(observed)
    next_seen = F.lead("price_date").over(
        Window.partitionBy("product_id").orderBy("price_date")
    )
    return (
        observed.select("product_id", "price_date")
        .distinct()
        .withColumn("next_seen", next_seen)
        .withColumns(
            {
                "gap_start": F.date_add("price_date", 1),
                "gap_end": F.coalesce(F.date_sub("next_seen", 1), max_date),
            }
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .select(
            "product_id",
            "gap_start",
            "gap_end",
            F.datediff("gap_end", "price_date").alias("gap_days"),
            F.col("next_seen").isNull().alias("is_open"),
        )
    )


def reconcile_names(tracked: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each normalized product name as `observed`, `never_observed` or `untracked`."""
    observed_counts = staged.groupBy("product_name", "product_id").agg(
        F.count("*").alias("seen"), F.max("scraped_at").alias("last_seen")
    )
    tracked_counts = tracked.groupBy("product_name").agg(F.count("*").alias("listed"))
    status = (
        F.when(F.sum("seen").isNull(), "never_observed")
        .when(F.sum("listed").isNull(), "untracked")
        .otherwise("observed")
    )
    return (
        observed_counts.unionByName(tracked_counts, allowMissingColumns=True)
        .filter(F.col("product_name").rlike(r"\P{IsWhite_Space}"))
        .withColumn("name_key", name_key(F.col("product_name")))
        .groupBy("name_key")
        .agg(
            status.alias("status"),
            F.zeroifnull(F.sum("listed")).alias("tracked_rows"),
            F.zeroifnull(F.sum("seen")).alias("observation_count"),
            F.count_distinct("product_id").alias("id_count"),
            F.max("last_seen").alias("last_seen"),
        )
    )
