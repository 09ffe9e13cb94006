"""End-to-end jobs that build a stored price history from feed files or crawled pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.crawl import cards
from pricetrail.dashboard.refresh import Dashboard
from pricetrail.feed.loading import store_records
from pricetrail.feed.records import read_feed, require_feed
from pricetrail.models.history import build_price_history
from pricetrail.models.staging import stage_observations
from pricetrail.session import run_concurrently
from pricetrail.sources.inputs import fingerprint_files
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import list_published_batches
from pricetrail.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def run_feed_to_dashboard(
    spark: SparkSession, feed_path: str, output_dir: str
) -> Table:
    """Load a CSV feed, build the history, publish the dashboard and return the history table.

    Writes `raw_products`, `quarantine`, `history` and `dashboard` under `output_dir`. Each is
    published with its source's state as the batch ID, which marks that step as complete. An
    interrupted run resumes at the first incomplete step, and a new feed reruns every step.
    """
    require_feed(spark, feed_path)
    feed_batch_id = f"feed-{fingerprint_files(spark, feed_path)}"
    raw = Table(spark, f"{output_dir}/raw_products")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    history = Table(spark, f"{output_dir}/history")
    dashboard_path = f"{output_dir}/dashboard"

    def needs_build(path: str, batch_id: str) -> bool:
        is_published = batch_id in list_published_batches(spark, path)
        log.info(
            "%s %s for %s",
            "Keeping" if is_published else "Building",
            path,
            feed_batch_id,
        )
        return not is_published

    if needs_build(raw.path, feed_batch_id):
        with scratch_scope():
            store_records(read_feed(spark, feed_path), raw, quarantine, feed_batch_id)
    else:
        # A previous run may have stopped after publishing the table but before the catalog update.
        raw.update_catalog()
    if needs_build(history.path, raw_state := raw.state()):
        history.replace(build_price_history(stage_observations(raw.read())), raw_state)
    if needs_build(dashboard_path, history_state := history.state()):
        Dashboard.of(history.read()).publish(dashboard_path, history_state)
    return history


def build_listing_history(listings_df: DataFrame) -> DataFrame:
    """Build the price history of scraped records by listing ID and title."""
    column_mapping = {"asin": "product_id", "title": "product_name"}
    null_category = F.lit(None).cast("string")
    observations_df = listings_df.withColumnsRenamed(column_mapping).withColumn(
        "category", null_category
    )
    history_df = build_price_history(observations_df).drop("category")
    return history_df.withColumnsRenamed(
        {new: old for old, new in column_mapping.items()}
    )


def run_pages_to_history(pages_df: DataFrame, output_dir: str) -> Table:
    """Rebuild `records`, `quarantine` and `history` in `output_dir`; return the history table."""
    spark = pages_df.sparkSession
    records = Table(spark, f"{output_dir}/records")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    history = Table(spark, f"{output_dir}/history")
    with scratch_scope():
        with cards.limit_arrow_batch_size(spark):
            cards_df = materialize(cards.extract_cards(pages_df))
        run_concurrently(
            spark,
            lambda: records.replace(cards.records(cards_df)),
            lambda: quarantine.replace(cards.get_rejected_cards(cards_df)),
            lambda: history.replace(build_listing_history(cards.records(cards_df))),
        )
    return history
