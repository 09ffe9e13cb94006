"""Jobs that write tables from a data directory. Rerun with the same `output_dir` to resume."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models.history import HISTORY_COLUMNS
from pricetrail.models.queries import product_price_history, stg_products
from pricetrail.plans import corrections, incremental
from pricetrail.plans.end_to_end import run_pages_to_history
from pricetrail.plans.intakes import Tracker
from pricetrail.plans.sorted_export import export_history
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder, materialize


def _load_tracker(spark: SparkSession, data_dir: str, output_dir: str) -> Tracker:
    tracker = Tracker(spark, output_dir)
    tracker.load(stg_products(spark, data_dir))
    return tracker


def observation_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batches of new, late and corrected rows and return the stored observations."""
    tracker = _load_tracker(
        spark, data_dir, output_dir or new_job_folder(spark, "observation_upsert")
    )
    tracker.take_updates(read_input(spark, data_dir, "product_updates"))
    return tracker.observations.read()


def listings_into_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the scraped marketplace records and return the stored observations."""
    output_dir = output_dir or new_job_folder(spark, "listings_into_observations")
    tracker = _load_tracker(spark, data_dir, output_dir)
    tracker.take_listings(read_input(spark, data_dir, "scraped_listings"))
    return tracker.observations.read()


def price_history_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all batches, including late rows, into the stored price history and return it."""
    history = Table(
        spark, output_dir or new_job_folder(spark, "price_history_incremental_refresh")
    )
    incremental.add_to_history(stg_products(spark, data_dir), "raw_products", history)
    incremental.refresh_history(read_input(spark, data_dir, "product_updates"), history)
    return history.read().select(*HISTORY_COLUMNS)


def corrected_history_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batches into the observations and return the corrected stored price history."""
    output_dir = output_dir or new_job_folder(spark, "corrected_history_refresh")
    tracker = _load_tracker(spark, data_dir, output_dir)
    updates_df = read_input(spark, data_dir, "product_updates")
    corrections.apply_corrections(
        updates_df, tracker.observations, tracker.rejected_updates, tracker.history
    )
    return tracker.history.read().select(*HISTORY_COLUMNS)


def price_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows that late and corrected observations add, remove, restate or relabel."""
    updates_df = read_input(spark, data_dir, "product_updates")
    changes_df = materialize(
        corrections.preview_history_changes(stg_products(spark, data_dir), updates_df)
    )
    corrections.report_changes(changes_df)
    return changes_df


def pages_to_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the daily price history of the listings on all stored search pages."""
    output_dir = output_dir or new_job_folder(spark, "pages_to_price_history")
    pages_df = read_input(spark, data_dir, "search_pages", spread=True)
    return run_pages_to_history(pages_df, output_dir).read()


def price_history_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history by product and newest first; return rows with their position in each."""
    output_dir = output_dir or new_job_folder(spark, "price_history_sorted_export")
    return export_history(product_price_history(spark, data_dir), output_dir)
