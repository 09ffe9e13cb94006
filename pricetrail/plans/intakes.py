"""Ingestion of all sources into one observation table that feeds the history and dashboard."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.dashboard.refresh import KEY_METRICS, Dashboard
from pricetrail.models.history import HISTORY_COLUMNS
from pricetrail.plans import incremental
from pricetrail.plans.corrections import sync_history
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import list_published_batches
from pricetrail.sources.workspace import materialize
from pricetrail.streaming.ingest import feed_stream

log = logging.getLogger(__name__)

# An incremental update recomputes three days per new row, and every panel must then filter out
# the superseded rows. Above this fraction of new observations, a full rebuild moves less data.
REBUILD_THRESHOLD = 0.03


class Tracker:
    """Manage the tables of a price tracker, stored in one directory.

    Each ingestion method is idempotent and writes rejected records to its own quarantine. To resume
    an interrupted run or pick up new data, repeat the same calls.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.observations = Table(spark, f"{folder}/observations")
        self.history = Table(spark, f"{folder}/history")
        self.archive = Table(spark, f"{folder}/archive")
        self.rejected_updates = Table(spark, f"{folder}/rejected_updates")
        self.rejected_listings = Table(spark, f"{folder}/rejected_listings")
        self.dashboard = f"{folder}/dashboard"

    def load(self, staged_df: DataFrame) -> None:
        """Initialize the observation table from `staged_df`, unless it already exists."""
        if self.observations.exists():
            log.info(
                "Kept %s and loaded nothing, as it exists already",
                self.observations.path,
            )
            return
        self.observations.replace(staged_df, clustered_by=["product_id", "scraped_at"])

    def take_feed(self, feed_dir: str) -> None:
        """Append the valid records from new CSV files in `feed_dir`."""
        feed_stream(self.spark, feed_dir, self.folder).catch_up()

    def take_updates(self, updates_df: DataFrame) -> None:
        """Upsert pending batches of raw updates, which may overwrite rows from any source."""
        incremental.merge_updates(updates_df, self.observations, self.rejected_updates)

    def take_listings(self, listings_df: DataFrame) -> None:
        """Append the scraped marketplace records that are not already in the table."""
        incremental.append_new_listings(
            listings_df, self.observations, self.rejected_listings
        )

    def refresh(self) -> None:
        """Update the history and publish the dashboard if it is missing or stale."""
        sync_history(self.observations, self.history, REBUILD_THRESHOLD)
        state = self.history.state()
        if state not in list_published_batches(self.spark, self.dashboard):
            history_df = self.history.read().select(*HISTORY_COLUMNS)
            Dashboard.of(history_df).publish(self.dashboard, state)

    def figures(self) -> DataFrame:
        """Return one row with the observation and history row counts and the published KPIs."""
        return Dashboard.read(self.spark, self.dashboard).kpi.select(
            self.observations.read()
            .agg(F.count("*"))
            .scalar()
            .alias("observation_count"),
            self.history.read().agg(F.count("*")).scalar().alias("history_rows"),
            *KEY_METRICS,
        )

    def take_all(
        self,
        staged_df: DataFrame,
        feed_dir: str,
        updates_df: DataFrame,
        listings_df: DataFrame,
    ) -> DataFrame:
        """Run the four ingestion phases, refreshing after each, and return `figures` per phase."""
        phases = [
            ("load", self.load, staged_df),
            ("feed", self.take_feed, feed_dir),
            ("updates", self.take_updates, updates_df),
            ("listings", self.take_listings, listings_df),
        ]
        phase_metrics = []
        for phase, ingest, source in phases:
            ingest(source)
            self.refresh()
            phase_metrics.append(
                materialize(self.figures().select(F.lit(phase).alias("phase"), "*"))
            )
        return reduce(DataFrame.unionByName, phase_metrics)
