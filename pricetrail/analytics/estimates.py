"""Approximate aggregations using sketches. Each task reduces its rows to a fixed-size summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.models.staging import filter_identified, all_not_null

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

FREQUENT_SHARE = 0.009
# Enough counters to keep the count error below 0.05 percent of the store's rows.
FREQUENT_COUNTERS = 10_000


def build_daily_product_sketches(staged: DataFrame) -> DataFrame:
    """Count observations and build a HyperLogLog sketch of product ids per category and day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("product_id"), DISTINCT_SKETCH_BITS)
    return (
        filter_identified(staged)
        .groupBy("category", "price_date")
        .agg(F.count("*").alias("observation_count"), sketch.alias("sketch"))
    )


def estimate_product_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct product counts from sketches alone."""
    category_window = Window.partitionBy("category").orderBy(F.unix_date("price_date"))
    frame_starts = {"products_7d": -6, "products_to_date": Window.unboundedPreceding}
    merged = F.hll_union_agg("sketch")
    return sketches.select(
        "category",
        "price_date",
        "observation_count",
        F.hll_sketch_estimate("sketch").alias("products_day"),
        *(
            F.hll_sketch_estimate(
                merged.over(category_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def estimate_price_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of positive prices per category. Each is an observed price."""
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        staged.filter(F.col("price") > 0)
        .groupBy("category")
        .agg(F.count("*").alias("price_count"), quantiles.alias("quantiles"))
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def find_frequent_products(df: DataFrame) -> DataFrame:
    """Find product ids that account for roughly 1 percent or more of a store's observations.

    Ids with at least 1 percent are always returned; ids below 0.8 percent never are.
    """
    k = int(2 / FREQUENT_SHARE)
    top_k = F.expr(f"approx_top_k(product_id, {k}, {FREQUENT_COUNTERS})")
    return (
        df.filter(all_not_null("product_id"))
        .groupBy("source")
        .agg(F.count("*").alias("source_rows"), top_k.alias("leaders"))
        .select("*", F.inline("leaders").alias("product_id", "estimated_rows"))
        .filter(F.col("estimated_rows") >= FREQUENT_SHARE * F.col("source_rows"))
        .select("source", "product_id", "source_rows", "estimated_rows")
    )
