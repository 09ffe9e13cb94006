"""Marketplace reports built from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.marketplace import matching
from pricetrail.marketplace.listings import summarize_search_terms
from pricetrail.sources.inputs import read_input


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scraped_listings")


def search_term_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts, price statistics and ratings for each search term."""
    return summarize_search_terms(_read_listings(spark, data_dir))


def listing_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing title to the most similar tracked product."""
    tracked_products = read_input(spark, data_dir, "tracked_products")
    return matching.match_catalog(_read_listings(spark, data_dir), tracked_products)


def similar_listing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listings with near-duplicate titles, which likely offer the same product."""
    return matching.find_similar_pairs(_read_listings(spark, data_dir))


def listing_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings by near-duplicate title, with one row per listing regardless of group size."""
    return matching.find_duplicate_groups(_read_listings(spark, data_dir))
