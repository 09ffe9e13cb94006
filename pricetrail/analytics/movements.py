"""Time series analytics for product prices and popularity.

Most functions take `daily_prices`, which has one row per product and day regardless of observation
count. Window size is therefore bounded by the number of days, and each report adds one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetrail.functions.times import start_of_week
from pricetrail.models.staging import filter_identified, all_not_null
from pricetrail.operators.ordered import (
    asc_nulls_last,
    apply_by_key,
    add_run_number,
    so_far,
    text_chunk_key,
)

# Statistics closer to zero than this are floating-point noise.
EPSILON = 1e-9


def product_date_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date."""
    return Window.partitionBy("product_id").orderBy("price_date")


def forward_fill_prices(daily: DataFrame) -> DataFrame:
    """Forward-fill prices for missing days between each product's first and last date."""
    span_days = F.coalesce(
        F.datediff(F.lead("price_date").over(product_date_window()), "price_date"),
        F.lit(1),
    )
    return (
        daily.withColumn("lasts", span_days)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .select(
            "product_id",
            F.date_add("price_date", "age_days").alias("price_date"),
            "price",
            "age_days",
            (F.col("age_days") > 0).alias("is_filled"),
        )
    )


def compute_rolling_stats(daily: DataFrame) -> DataFrame:
    """Return daily prices with 7-day and 30-day moving averages and the prior 30-day range."""
    product_window = Window.partitionBy("product_id").orderBy("day")
    window_7d, window_30d, prior_window_30d = (
        product_window.rangeBetween(*bounds)
        for bounds in ((-6, 0), (-29, 0), (-30, -1))
    )
    return daily.withColumn("day", F.unix_date("price_date")).select(
        "product_id",
        "price_date",
        "price",
        F.avg("price").over(window_7d).alias("avg_7d"),
        F.avg("price").over(window_30d).alias("avg_30d"),
        F.count("price").over(window_30d).cast("int").alias("days_30d"),
        F.min("price").over(prior_window_30d).alias("prior_low_30d"),
        F.max("price").over(prior_window_30d).alias("prior_high_30d"),
    )


def find_record_lows(daily: DataFrame) -> DataFrame:
    """Find the days a product hit a new all-time low, with the previous low and its date."""
    all_prior_window = product_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumn(
            "low", F.min(F.struct("price", "price_date")).over(all_prior_window)
        )
        .filter(F.col("price") < F.col("low.price"))
        .select(
            "product_id",
            "price_date",
            "price",
            F.col("low.price").alias("previous_low"),
            F.col("low.price_date").alias("previous_low_date"),
        )
    )


def build_price_profiles(daily: DataFrame) -> DataFrame:
    """Compute mean price, volatility, change counts, trend and maximum drawdown per product."""

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)

    price = F.col("price")
    enriched = daily.withColumns(
        {
            "before": F.lag(price).over(product_date_window()),
            "peak": F.max(price).over(so_far(product_date_window())),
        }
    )
    return enriched.groupBy("product_id").agg(
        F.count("*").alias("priced_days"),
        F.avg(price).alias("mean_price"),
        zero_if_negligible(F.try_divide(F.stddev_samp(price), F.avg(price))).alias(
            "volatility"
        ),
        F.count_if(price < F.col("before")).alias("drop_count"),
        F.count_if(price > F.col("before")).alias("rise_count"),
        zero_if_negligible(F.regr_slope(price, F.unix_date("price_date"))).alias(
            "slope_per_day"
        ),
        zero_if_negligible(F.zeroifnull(F.max(1 - F.try_divide(price, "peak")))).alias(
            "max_fall"
        ),
    )


def trend_streaks(history: DataFrame) -> DataFrame:
    """Find runs of consecutive rows with the same trend per product. Date gaps don't end a run.

    `history` is scanned more than once, so it should be materialized.
    """
    return apply_by_key(
        history.filter(all_not_null("product_id", "price_date")),
        "product_id",
        _compute_streaks,
    )


def _compute_streaks(history: DataFrame) -> DataFrame:
    numbered = add_run_number(
        history,
        keys=["product_id"],
        chunks=[F.col("price_date"), text_chunk_key("product_name")],
        order=asc_nulls_last("price_date", "product_name", "category"),
        value="price_trend",
        name="streak_no",
    )
    streak_no = F.col("streak_no").cast("int").alias("streak_no")
    return numbered.groupBy("product_id", streak_no, "price_trend").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        F.count("*").alias("streak_length"),
        F.sum("price_change").alias("total_change"),
    )


def aggregate_weekly_reviews(staged: DataFrame) -> DataFrame:
    """Compute the closing review count, mean rating and review growth per product and week."""
    closing_count = F.max(F.struct("scraped_at", "review_count"))["review_count"]
    weekly_reviews = (
        filter_identified(staged)
        .filter(F.col("review_count") >= 0)
        .groupBy("product_id", start_of_week("price_date").alias("week_start"))
        .agg(closing_count.alias("review_count"), F.avg("rating").alias("avg_rating"))
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    days_since_prev = F.datediff("week_start", F.lag("week_start").over(product_window))
    return weekly_reviews.withColumns(
        {
            "reviews_gained": F.col("review_count")
            - F.lag("review_count").over(product_window),
            "weeks_since": (days_since_prev / 7).cast("int"),
        }
    )
