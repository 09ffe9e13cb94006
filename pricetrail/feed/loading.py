"""Load the feed into the raw table. Every record is either stored or quarantined."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.feed.records import (
    get_accepted_records,
    accept_invalid_timestamps,
    read_feed,
    get_rejected_records,
    require_feed,
)
from pricetrail.sources.tables import Batch, Table
from pricetrail.sources.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of the records read, stored and quarantined by a load.

    Two stray quotes with no other quote between them merge the lines they span into one valid CSV
    record. To detect this, check `lines_read` (total physical lines across all records) and
    `longest_record` (maximum physical lines in one record).
    """

    records_read: int
    rows_stored: int
    rows_quarantined: int
    columns: list[str]
    lines_read: int
    longest_record: int


@dataclass(frozen=True)
class EnsureTableReport:
    """Whether a table was `loaded` or `kept`. `rows_before` is None if it didn't exist."""

    action: str
    rows_before: int | None
    rows_after: int


def store_records(
    validated: DataFrame, raw: Table, quarantine: Table, batch: Batch | None = None
) -> LoadReport:
    """Overwrite `raw` with accepted records and `quarantine` with rejected ones, verifying counts.

    The raw table is published last, so the quarantine is complete once the new raw data is visible.
    """
    line_aggs = (F.zeroifnull(agg_func("line_count")) for agg_func in (F.sum, F.max))
    num_read, num_rejected, *line_stats = validated.agg(
        F.count("*"), F.count("reason"), *line_aggs
    ).first()
    observations = get_accepted_records(validated)
    quarantine.replace(
        get_rejected_records(validated), batch, expected_rows=num_rejected
    )
    raw.replace(observations, batch, expected_rows=num_read - num_rejected)
    report = LoadReport(
        num_read,
        num_read - num_rejected,
        num_rejected,
        observations.columns,
        *line_stats
    )
    log.info("Loaded %s: %s", raw.path, report)
    return report


def full_refresh(feed: str, raw: Table, quarantine: Table) -> LoadReport:
    """Overwrite the raw table from the CSV files in the `feed` directory.

    Timestamps are stored as unvalidated strings unless the table is published to the catalog. In
    that case, records with invalid timestamps are also quarantined, because a single one would
    fail every query on the views.
    """
    with scratch_scope():
        validated = read_feed(raw.spark, feed)
        records = (
            validated if raw.catalog_names() else accept_invalid_timestamps(validated)
        )
        return store_records(records, raw, quarantine)


def load_if_missing(feed: str, raw: Table, quarantine: Table) -> EnsureTableReport:
    """Load the feed only if the raw table is missing or empty; keep existing data even if stale.

    A missing feed always raises an error, so that a failed delivery is detected early.
    """
    require_feed(raw.spark, feed)
    rows_before = raw.read().count() if raw.exists() else None
    if rows_before:
        log.info("Kept %s with its %d rows", raw.path, rows_before)
        return EnsureTableReport("kept", rows_before, rows_before)
    return EnsureTableReport(
        "loaded", rows_before, full_refresh(feed, raw, quarantine).rows_stored
    )
