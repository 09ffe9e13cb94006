"""Category-level price and discount metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.amounts import mean_sql, total_aggregates, totals_sql
from pricetrail.functions.times import date_of, start_of_week
from pricetrail.models.staging import filter_valid_offers, all_not_null
from pricetrail.operators.ordered import so_far


def price_index(staged: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per category, starting at 100.

    Each daily link is the geometric mean of the price ratios of products observed on both that day
    and the previous day, so products entering or leaving the sample don't affect the index.
    """
    product_window = Window.partitionBy("category", "product_id").orderBy("price_date")
    is_next_day = (
        F.datediff("price_date", F.lag("price_date").over(product_window)) == 1
    )
    log_ratio = F.log(F.col("price") / F.lag("price").over(product_window))
    daily_links = (
        filter_valid_offers(staged)
        .filter(all_not_null("category"))
        .groupBy("category", "product_id", "price_date")
        .agg(F.avg("price").alias("price"))
        .withColumn("log_ratio", F.when(is_next_day, log_ratio))
        .groupBy("category", "price_date")
        .agg(
            F.count("log_ratio").alias("matched_products"),
            F.zeroifnull(F.avg("log_ratio")).alias("log_link"),
        )
    )
    log_index = F.sum("log_link").over(
        so_far(Window.partitionBy("category").orderBy("price_date"))
    )
    return daily_links.withColumns(
        {"daily_link": F.exp("log_link"), "price_index": 100 * F.exp(log_index)}
    ).drop("log_link")


def aggregate_discounts(staged: DataFrame) -> DataFrame:
    """Roll up discount frequency and depth by category, store and month.

    The result includes subtotals and a grand total; `grain` distinguishes these from groups with
    null keys. Pre-aggregating by month lets the rollup expand a few rows, not every observation.
    """
    rollup_keys = ("category", "source", "month_start")
    monthly_totals = (
        staged.withColumn("month_start", F.trunc(date_of("scraped_at"), "month"))
        .groupBy(*rollup_keys)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("discount_pct") > 0).alias("discounted"),
            *total_aggregates("discount_pct"),
            F.max("discount_pct").alias("deepest"),
        )
    )
    # A rollup of empty input has no grand total. This placeholder forces one and is filtered out.
    placeholder = staged.sparkSession.sql("SELECT 0L AS observations, 0L AS discounted")
    grain = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("source") == 1, "category")
        .when(F.grouping("month_start") == 1, "source")
        .otherwise("month")
    )
    measures = {
        "observation_count": F.sum("observations"),
        "discounted_count": F.sum("discounted"),
        "avg_discount_pct": F.expr(
            mean_sql(*(f"sum({n})" for n in totals_sql("discount_pct")))
        ),
        "max_discount_pct": F.max("deepest"),
    }
    return (
        monthly_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .filter((F.col("observation_count") > 0) | (F.col("grain") == "total"))
        .select("grain", *rollup_keys, *measures)
    )


def compute_weekday_effects(staged: DataFrame) -> DataFrame:
    """Compute the percent deviation from the weekly price level per category and weekday.

    Monday is 1. Each daily price is compared only with the mean for the same product, store and
    week, which controls for trends and for differences in store crawl schedules.
    """
    week_window = Window.partitionBy(
        "category", "product_id", "source", start_of_week("price_date")
    )
    return (
        filter_valid_offers(staged)
        .groupBy("category", "product_id", "source", "price_date")
        .agg(F.avg(F.log("price")).alias("log_price"))
        .withColumns(
            {
                "level": F.avg("log_price").over(week_window),
                "days": F.count("*").over(week_window),
            }
        )
        .filter(F.col("days") > 1)
        .groupBy("category", (F.weekday("price_date") + 1).alias("weekday"))
        .agg(
            F.count("*").alias("compared_prices"),
            (100 * F.expm1(F.avg(F.col("log_price") - F.col("level")))).alias(
                "effect_pct"
            ),
        )
    )
