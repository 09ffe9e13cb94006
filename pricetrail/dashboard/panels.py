"""Compute the dashboard's summary panels from the price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import (
    mean_from_sums,
    format_money,
    stable_sums,
    round_to_cents,
)
from pricetrail.functions.times import start_of_day
from pricetrail.models.history import price_drops
from pricetrail.operators.joins import join_null_safe
from pricetrail.operators.ordered import asc_nulls_last, top_n

TOP_DROPS = 10
# Sort the biggest drop first, breaking ties by the history's key columns.
DROP_ORDER = ("price_change", "product_id", "price_date", "product_name", "category")

DROP_HEADINGS = {
    "product": "Product",
    "drop_time": "Date",
    "current_price": "Current Price",
    "price_drop": "Price Drop",
}
CATEGORY_HEADINGS = {
    "category": "Category",
    "avg_price": "Avg Price",
    "lowest_price": "Lowest",
    "highest_price": "Highest",
    "product_count": "Products",
}
CATEGORY_MEAN_PARTS = ("price_sum", "price_excess", "priced_rows")


def key_figures(history: DataFrame) -> DataFrame:
    """Return one KPI row: product count, all-time price drop count, mean drop and category count.

    A product is a distinct (name, category) pair, and null counts as a value in both. Aggregating
    by product and then by category yields both distinct counts in the same pass as the drops.
    """
    drop_expr = "IF(price_change < 0, -price_change, NULL)"
    sum_exprs = [
        F.sum(name).alias(name) for name in ("drops", "drop_sum", "drop_excess")
    ]
    mean_drop = mean_from_sums("drop", "drops")
    return (
        history.groupBy("category", "product_name")
        .agg(F.expr(f"count({drop_expr}) AS drops"), *stable_sums(drop_expr, "drop"))
        .groupBy("category")
        .agg(F.count("*").alias("products"), *sum_exprs)
        .agg(
            F.count("*").alias("categories"),
            F.sum("products").alias("products"),
            *sum_exprs,
        )
        .select(
            F.zeroifnull("products").alias("total_products"),
            F.zeroifnull("drops").alias("price_drops"),
            mean_drop.alias("avg_price_drop"),
            format_money(mean_drop).alias("avg_price_drop_text"),
            "categories",
        )
    )


def biggest_drops(history: DataFrame, count: int = TOP_DROPS) -> DataFrame:
    """Return the history rows with the biggest absolute price drops, ranked in `drop_rank`."""
    return top_n(price_drops(history), DROP_ORDER, count, "drop_rank")


def round_drops(drops: DataFrame) -> DataFrame:
    """Select the display columns from `biggest_drops`, with amounts rounded to cents."""
    return drops.select(
        "drop_rank",
        F.col("product_name").alias("product"),
        start_of_day("price_date").alias("drop_time"),
        round_to_cents(F.col("avg_price")).alias("current_price"),
        round_to_cents(F.col("price_change")).alias("price_drop"),
    )


def format_drop_table(drops: DataFrame) -> DataFrame:
    """Format `biggest_drops` for display: round, sort by rank and apply `DROP_HEADINGS`."""
    display_df = round_drops(drops).orderBy("drop_rank").select(*DROP_HEADINGS)
    return display_df.withColumnsRenamed(DROP_HEADINGS)


def aggregate_category_totals(history: DataFrame) -> DataFrame:
    """Compute the sums, counts and min/max prices for `category_stats`.

    A streaming job can update these aggregates incrementally.
    """
    product_totals = history.groupBy("category", "product_id").agg(
        *stable_sums("avg_price", "price"),
        F.count("avg_price").alias("priced_rows"),
        F.min("min_price").alias("lowest_price"),
        F.max("max_price").alias("highest_price"),
    )
    has_id = F.col("product_id").isNotNull().cast("bigint")
    return combine_category_totals(product_totals.withColumn("product_count", has_id))


def combine_category_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial `aggregate_category_totals` results into one row per category."""
    return partial_totals.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in CATEGORY_MEAN_PARTS),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
        F.sum("product_count").alias("product_count"),
    )


def with_category_mean(totals: DataFrame) -> DataFrame:
    """Add `avg_price` to the output of `aggregate_category_totals`."""
    return totals.withColumn("avg_price", mean_from_sums("price", "priced_rows"))


def category_stats(history: DataFrame) -> DataFrame:
    """Return the mean of daily averages, min/max prices and distinct product ID count per category.

    History rows are weighted equally, so frequently crawled products don't dominate the mean.
    """
    return with_category_mean(aggregate_category_totals(history)).select(
        *CATEGORY_HEADINGS
    )


def build_category_overview(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Join `category_stats` with the observation count for each category."""
    counts = staged.groupBy("category").agg(F.count("*").alias("observation_count"))
    return join_null_safe(counts, category_stats(history), ["category"])


def format_category_table(stats: DataFrame) -> DataFrame:
    """Format `category_stats` for display: sort by category and apply `CATEGORY_HEADINGS`."""
    return stats.orderBy(*asc_nulls_last("category")).withColumnsRenamed(
        CATEGORY_HEADINGS
    )
