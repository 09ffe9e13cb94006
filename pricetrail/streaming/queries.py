"""Streaming queries over a data folder's tables, each run until all available data is processed.

Pass the same `output` again to resume with the files that have arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.dashboard.panels import CATEGORY_HEADINGS
from pricetrail.models.history import HISTORY_COLUMNS, HISTORY_KEY, SUMMARY_COLUMNS
from pricetrail.models.queries import stg_products
from pricetrail.models.staging import stage_observations
from pricetrail.sources.inputs import input_path, repartition_if_small
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder
from pricetrail.streaming import ingest
from pricetrail.streaming.running import stream_input


def _stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_observations(stream_input(spark, data_dir, "raw_products"))


def stream_observation_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the observation stream and return the distinct observations."""
    output = output or new_job_folder(spark, "stream_observation_dedup")
    return (
        ingest.deduplicated_stream(_stream_observations(spark, data_dir), output)
        .catch_up()
        .read()
    )


def stream_latest_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each listing's latest state, extracted from the stream of search pages."""
    output = output or new_job_folder(spark, "stream_latest_listings")
    pages = stream_input(spark, data_dir, "search_pages")
    pages = repartition_if_small(pages, input_path(spark, data_dir, "search_pages"))
    listings = ingest.listing_states_stream(pages, output).catch_up()
    return listings.read().select(*ingest.LISTING_STATE_COLUMNS)
