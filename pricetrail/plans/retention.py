"""Data retention: archive observations older than the tracking period and trim their history.

The steps are ordered so that an interruption loses no data: archive, verify, delete, trim history.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.catalog.coverage import TRACKING_DAYS
from pricetrail.errors import PricetrailError
from pricetrail.functions.times import date_of
from pricetrail.models.history import PRICE_DROP, compare_days, select_daily_totals
from pricetrail.operators.ordered import apply_by_key
from pricetrail.plans.corrections import sync_history
from pricetrail.plans.incremental import PRODUCT_DAY_KEY
from pricetrail.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpiryReport:
    """A run's retention start date (None if no row has a date) and live and archived row counts."""

    first_day: date | None
    live_rows: int
    archived_rows: int


def _get_retention_start(staged_df: DataFrame, days: int) -> date | None:
    (last_day,) = staged_df.select(F.max("scraped_at").cast("date")).first()
    return last_day and last_day - timedelta(min(days, last_day.toordinal()) - 1)


def expire(
    observations: Table, archive: Table, history: Table, days: int = TRACKING_DAYS
) -> ExpiryReport:
    """Archive observations older than the `days` calendar days ending on the latest observed date.

    Observations with a null timestamp are retained. Expired days are also removed from the history,
    and the previous price of each product's first remaining row becomes null. If any rows expire,
    both tables are rewritten.

    Rows are archived unchanged, with `archived_from` set to the source table's origin ID. Deleting
    them gives that table a new origin ID. If a run stops before the delete, the next run therefore
    overwrites its archived rows, even if observations were added or corrected in between.
    """
    if days < 1:
        raise PricetrailError(
            f"The tracking period must be at least one day, not {days}."
        )
    sync_history(observations, history)
    origin_id = observations.origin()
    observations_df = observations.read()
    first_day = _get_retention_start(observations_df, days)
    cutoff = F.lit(first_day and first_day.isoformat()).cast("date")
    is_expired = F.col("scraped_at") < cutoff.cast("timestamp_ntz")
    total_count, expired_count = observations_df.agg(
        F.count("*"), F.count_if(is_expired)
    ).first()

    is_current_origin = F.col("archived_from") == origin_id
    if expired_count or not archive.exists():
        expired_df = observations_df.filter(is_expired).withColumn(
            "archived_from", F.lit(origin_id)
        )
        archive.upsert(expired_df, ["archived_from"])
    elif not archive.read().filter(is_current_origin).isEmpty():
        # An interrupted run with a shorter retention period archived rows that must now stay live.
        archive.retain(~is_current_origin)
    if expired_count:
        archived_count = archive.read().filter(is_current_origin).count()
        observations.retain(
            ~is_expired.eqNullSafe(True), expected_rows=total_count - archived_count
        )
        retained_df = history.read().filter(
            F.isnull("price_date") | (F.col("price_date") >= cutoff)
        )
        trimmed_df = apply_by_key(
            select_daily_totals(retained_df), "product_id", compare_days
        )
        history.replace(
            trimmed_df,
            observations.state(),
            clustered_by=PRODUCT_DAY_KEY,
            gathered=True,
        )
    report = ExpiryReport(first_day, total_count - expired_count, expired_count)
    log.info("Expired %s: %s", observations.path, report)
    return report


def count_rows_by_date(
    observations: Table, archive: Table, history: Table
) -> DataFrame:
    """Count live, archived and history rows and price drops per date, including the null date."""

    def select_flags(
        df: DataFrame, date_col: Column, **conditions: Column
    ) -> DataFrame:
        flag_names = ("live_rows", "archived_rows", "history_rows", "drop_count")
        flags = (conditions.get(name, F.lit(False)).alias(name) for name in flag_names)
        return df.select(date_col.alias("price_date"), *flags)

    always_true = F.lit(True)
    is_drop = F.col("price_trend") == PRICE_DROP
    flagged_dfs = [
        select_flags(observations.read(), date_of("scraped_at"), live_rows=always_true),
        select_flags(archive.read(), date_of("scraped_at"), archived_rows=always_true),
        select_flags(
            history.read(),
            F.col("price_date"),
            history_rows=always_true,
            drop_count=is_drop,
        ),
    ]
    combined_df = reduce(DataFrame.unionByName, flagged_dfs)
    counts = (F.count_if(name).alias(name) for name in combined_df.columns[1:])
    return combined_df.groupBy("price_date").agg(*counts)
