"""Streaming ingestion of observations and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.crawl import cards
from pricetrail.feed.records import (
    get_accepted_records,
    validate_csv_text,
    get_rejected_records,
    require_feed,
)
from pricetrail.models.staging import stage_observations
from pricetrail.sources.csv_files import read_text_lines
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import materialize
from pricetrail.streaming.running import TableStream, stream_reader

_LATEST_COLUMNS = ("title", "price", "rating", "review_count", "search_term")
LISTING_STATE_COLUMNS = (
    "asin",
    *_LATEST_COLUMNS,
    "first_seen",
    "last_seen",
    "record_count",
)


def feed_stream(
    spark: SparkSession, feed_dir: str, output: str, files_per_batch: int | None = None
) -> TableStream:
    """Watch a folder for complete CSV files and append to `observations` and `rejected_records`."""
    require_feed(spark, feed_dir)
    observations = Table(spark, f"{output}/observations")
    quarantine = Table(spark, f"{output}/rejected_records")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        validated = validate_csv_text(batch_df)
        quarantine.append(get_rejected_records(validated), batch_id)
        observations.append(
            stage_observations(get_accepted_records(validated)), batch_id
        )

    return TableStream(
        read_text_lines(stream_reader(spark, files_per_batch), feed_dir),
        observations,
        process_batch,
    )


def deduplicated_stream(staged: DataFrame, path: str) -> TableStream:
    """Append each distinct observation once, no matter how late its duplicates arrive.

    This uses an aggregation instead of `dropDuplicates` because partial aggregation combines
    duplicates before the shuffle, so a heavily duplicated row can't overload a task. A row is new
    if its earliest and latest batch timestamps are equal; Spark preserves these across restarts.
    """
    table = Table(staged.sparkSession, path)
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated = (
        staged.withColumn("batch_time", F.current_timestamp())
        .groupBy(*staged.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return TableStream(deduplicated, table, table.append)


def _combine_listing_states(states: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("recency", *_LATEST_COLUMNS), "recency")
    return (
        states.groupBy("asin")
        .agg(
            latest.alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("record_count").alias("record_count"),
        )
        .select("asin", "latest.*", "first_seen", "last_seen", "record_count")
    )


def listing_states_stream(pages: DataFrame, output: str) -> TableStream:
    """Upsert each listing's latest record into `listings`, and quarantine invalid cards and pages.

    In addition to `LISTING_STATE_COLUMNS`, the table stores each record's `recency` so that a
    late-arriving page never overwrites a newer one.
    """
    listings = Table(pages.sparkSession, f"{output}/listings")
    quarantine = Table(pages.sparkSession, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cards.limit_arrow_batch_size(batch_df.sparkSession):
            extracted = materialize(batch_df)
        quarantine.append(cards.get_rejected_cards(extracted), batch_id)
        updates = cards.records(extracted).select(
            "asin",
            F.struct("scraped_at", "page_id", (-F.col("card_no")).alias("place")).alias(
                "recency"
            ),
            *_LATEST_COLUMNS,
            F.col("scraped_at").alias("first_seen"),
            F.col("scraped_at").alias("last_seen"),
            F.lit(1).alias("record_count"),
        )
        if not listings.exists():
            listings.replace(
                _combine_listing_states(updates), batch_id, clustered_by=["asin"]
            )
            return
        batch_keys = updates.select("asin").distinct()
        existing = listings.around(batch_keys).look_up(
            batch_keys, on=["asin"], key=["asin"]
        )
        listings.upsert(
            _combine_listing_states(updates.unionByName(existing)), ["asin"], batch_id
        )

    return TableStream(cards.extract_cards(pages), listings, process_batch)
