"""Clean scraped listings and aggregate them by search term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import finite_or_null
from pricetrail.operators.medians import compute_median_bounds
from pricetrail.operators.ordered import asc_nulls_last, first_per_group
from pricetrail.sources.workspace import materialize


def has_listing_id() -> Column:
    """Return a predicate for records with a non-empty `asin`. Never evaluates to null."""
    return F.col("asin").isNotNull() & (F.col("asin") != "")


def clean_listings(listings: DataFrame) -> DataFrame:
    """Drop records without a listing id and replace non-finite prices and ratings with null."""
    numeric_cols = {name: finite_or_null(name) for name in ("price", "rating")}
    return listings.filter(has_listing_id()).withColumns(numeric_cols)


def summarize_search_terms(listings: DataFrame) -> DataFrame:
    """Compute listing counts, price statistics and review-weighted rating per search term.

    Only the latest record of each listing within a search term is used.
    """
    sort_keys = [
        F.desc("scraped_at"),
        *asc_nulls_last("price", "rating", "review_count"),
    ]
    latest_df = first_per_group(
        clean_listings(listings), ["search_term", "asin"], sort_keys
    )
    latest_df = materialize(
        latest_df.select("search_term", "price", "rating", "review_count")
    )
    review_count = F.col("review_count").cast("double")
    weight = F.when(F.col("rating").isNotNull() & (review_count > 0), review_count)
    summary_df = latest_df.groupBy("search_term").agg(
        F.count("*").alias("listing_count"),
        F.count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(F.col("rating") * weight) / F.sum(weight)).alias("weighted_rating"),
    )
    median_bounds = compute_median_bounds(latest_df, ["search_term"], "price")
    return summary_df.join(median_bounds, "search_term", "left").select(
        "search_term",
        "listing_count",
        "priced_count",
        "min_price",
        ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("median_price"),
        "max_price",
        "weighted_rating",
    )
