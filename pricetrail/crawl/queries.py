"""Crawl jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.crawl import cards, searches
from pricetrail.crawl.ranks import compute_rank_changes
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder, materialize


def scrape_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed product records from all stored pages and log the reject counts."""
    with cards.limit_arrow_batch_size(spark):
        cards_df = materialize(cards.read_cards(spark, data_dir).drop("url", "page_no"))
    cards.report_rejects(cards_df)
    return cards.records(cards_df)


def card_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected pages and cards with their reject reasons."""
    quarantine = Table(spark, output or new_job_folder(spark, "card_quarantine"))
    with cards.limit_arrow_batch_size(spark):
        quarantine.replace(cards.get_rejected_cards(cards.read_cards(spark, data_dir)))
    rejected_df = quarantine.read()
    cards.report_rejects(rejected_df)
    return rejected_df


def scrape_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of pages, cards and extracted fields."""
    with cards.limit_arrow_batch_size(spark):
        return materialize(cards.compute_daily_yield(cards.read_cards(spark, data_dir)))


def search_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's daily rank and rank change per search term."""
    with cards.limit_arrow_batch_size(spark):
        return materialize(compute_rank_changes(cards.read_cards(spark, data_dir)))


def search_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result page URLs to request for each search term."""
    return searches.build_request_urls(read_input(spark, data_dir, "search_terms"))


def crawl_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare requested and fetched URLs, and save the pending ones for the next crawl."""
    pages = read_input(spark, data_dir, "search_pages")
    coverage_df = materialize(
        searches.compute_crawl_coverage(search_request_urls(spark, data_dir), pages)
    )
    Table(spark, output or new_job_folder(spark, "crawl_coverage")).replace(
        searches.get_pending_urls(coverage_df)
    )
    return coverage_df


def search_run_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest results of all searches to CSV and read them back."""
    output = output or new_job_folder(spark, "search_run_export")
    terms = read_input(spark, data_dir, "search_terms")
    searches.export_searches(terms, read_input(spark, data_dir, "search_pages"), output)
    return searches.read_search_export(spark, output)
