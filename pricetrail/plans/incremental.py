"""Incremental loads of new, late-arriving and corrected observations into stored tables.

Each table commits its batch IDs together with the data, so replaying a batch is idempotent and an
interrupted job can safely be rerun.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.errors import PricetrailError
from pricetrail.functions.times import date_of
from pricetrail.marketplace.listings import has_listing_id, clean_listings
from pricetrail.models.history import (
    HISTORY_KEY,
    merge_totals,
    compare_days,
    aggregate_daily_totals,
    build_history_with_totals,
)
from pricetrail.models.staging import all_not_null, stage_observations
from pricetrail.operators.joins import join_null_safe, bloom_might_contain
from pricetrail.operators.ordered import first_per_group
from pricetrail.session import run_concurrently
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import Batch
from pricetrail.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

OBSERVATION_KEY = ("product_id", "source", "scraped_at")
_DELIVERY_ORDER = ("batch_no", "update_id")

PRODUCT_DAY_KEY = ("product_id", "price_date")
# Epoch day that represents a null date, chosen so that nulls sort last.
_NULL_DATE_SENTINEL = 2**31 - 1


def iter_pending_batches(
    updates_df: DataFrame, *tables: Table
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the number and rows of each batch not yet applied to all tables, in batch order."""
    applied_batches = set.intersection(*(set(table.batches()) for table in tables))
    incoming_batches = {
        batch_no for (batch_no,) in updates_df.select("batch_no").distinct().collect()
    }
    for batch_no in sorted(incoming_batches - applied_batches):
        log.info("Applying batch %d to %s", batch_no, tables[0].path)
        yield batch_no, updates_df.filter(F.col("batch_no") == batch_no)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Stage raw updates and return the latest per `OBSERVATION_KEY`, skipping keys with nulls."""
    staged_df = stage_observations(
        updates_df.filter(all_not_null(*OBSERVATION_KEY)), *_DELIVERY_ORDER
    )
    latest_first = [F.desc(name) for name in _DELIVERY_ORDER]
    return first_per_group(staged_df, OBSERVATION_KEY, latest_first).drop(
        *_DELIVERY_ORDER
    )


def merge_batch(
    updates_df: DataFrame, batch_no: int, observations: Table, quarantine: Table
) -> None:
    """Upsert one batch of raw updates into a table of staged observations.

    For each `OBSERVATION_KEY`, the update with the highest `update_id` overwrites all matching
    rows, even where its values are null. Updates with a null key column are quarantined.
    """
    applied_batches = observations.batches()
    if batch_no not in applied_batches and any(
        isinstance(b, int) and b > batch_no for b in applied_batches
    ):
        raise PricetrailError(
            f"Batch {batch_no} would overwrite later ones in {observations.path}."
        )
    run_concurrently(
        updates_df.sparkSession,
        lambda: observations.upsert(
            get_latest_updates(updates_df), OBSERVATION_KEY, batch_no
        ),
        lambda: quarantine.append(
            updates_df.filter(~all_not_null(*OBSERVATION_KEY)), batch_no
        ),
    )


def merge_updates(
    updates_df: DataFrame, observations: Table, quarantine: Table
) -> None:
    """Run `merge_batch` for each pending batch in `updates_df`."""
    for batch_no, batch_df in iter_pending_batches(
        updates_df, observations, quarantine
    ):
        merge_batch(batch_df, batch_no, observations, quarantine)


def find_affected_days(existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the product days in `staged_df` and their neighbors, with an `is_revised` flag.

    Each day with new data and the next day in `existing_df` are revised. The preceding day is only
    needed for its price. Days are collected into sets before the shuffle, and the number of
    calendar days bounds the size of each set.
    """
    epoch_day = f"ifnull(unix_date(price_date), {_NULL_DATE_SENTINEL})"
    existing_df = existing_df.filter(
        bloom_might_contain(F.col("product_id"), staged_df.select("product_id"))
    )
    incoming_df = staged_df.withColumn("price_date", date_of("scraped_at")).selectExpr(
        "product_id", f"{epoch_day} AS day", f"{epoch_day} AS touched"
    )
    prev_touched, current_touched, next_touched = (
        f"(array_contains(touched, get(days, place + {offset})) IS TRUE)"
        for offset in (-1, 0, 1)
    )
    return (
        existing_df.selectExpr("product_id", f"{epoch_day} AS day")
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_set("day")).alias("days"),
            F.collect_set("touched").alias("touched"),
        )
        .filter("size(touched) > 0")
        .selectExpr("*", "posexplode(days) AS (place, day)")
        .filter(f"{prev_touched} OR {current_touched} OR {next_touched}")
        .selectExpr(
            "product_id",
            f"date_from_unix_date(nullif(day, {_NULL_DATE_SENTINEL})) AS price_date",
            f"{prev_touched} OR {current_touched} AS is_revised",
        )
    )


def add_to_history(staged_df: DataFrame, batch_id: Batch, history: Table) -> None:
    """Incrementally aggregate staged observations, including late arrivals, into a history table.

    The table stores daily sums and counts alongside the history columns, so earlier observations
    are never reread, and only the affected rows and their successors are written. The table is
    clustered by product, so a batch with few products scans few files.
    """
    if history.holds(batch_id):
        return
    if not history.exists():
        history.replace(
            build_history_with_totals(staged_df),
            batch_id,
            clustered_by=PRODUCT_DAY_KEY,
            gathered=True,
        )
        return
    with scratch_scope():
        pruned_history = history.around(staged_df)
        affected_days_df = materialize(
            find_affected_days(pruned_history.key_values(*PRODUCT_DAY_KEY), staged_df)
        )
        existing_df = pruned_history.look_up(
            affected_days_df, PRODUCT_DAY_KEY, HISTORY_KEY
        )
        merged_df = merge_totals(
            existing_df,
            aggregate_daily_totals(staged_df).withColumn("is_touched", F.lit(True)),
            *(
                F.expr(f"bool_or({flag}) AS {flag}")
                for flag in ("is_touched", "is_revised")
            ),
            *(
                F.max(name).alias(f"old_{name}")
                for name in ("prev_price", "price_change")
            ),
        )
        is_unchanged = (
            "prev_price <=> old_prev_price AND price_change <=> old_price_change"
        )
        needs_upsert = f"is_touched OR (is_revised AND NOT ({is_unchanged}))"
        history.upsert(
            compare_days(merged_df).filter(needs_upsert), HISTORY_KEY, batch_id
        )


def refresh_history(updates_df: DataFrame, history: Table) -> None:
    """Run `add_to_history` for each pending batch of raw updates."""
    for batch_no, batch_df in iter_pending_batches(updates_df, history):
        add_to_history(stage_observations(batch_df), batch_no, history)


def _append_if_not_empty(table: Table, df: DataFrame) -> None:
    """Append `df`, skipping empty writes to an existing table to avoid downstream rebuilds."""
    with scratch_scope():
        df = materialize(df)
        if not (table.exists() and df.isEmpty()):
            table.append(df)


def append_new_listings(
    listings_df: DataFrame, observations: Table, quarantine: Table
) -> None:
    """Deduplicate scraped records and append those not already in `observations`.

    Records without a listing ID are appended to the quarantine unless already present there.
    """
    missing_columns = {
        "category": "string",
        "base_price": "double",
        "discount_pct": "double",
    }
    existing_df = observations.read()
    scraped_df = (
        clean_listings(listings_df)
        .withColumnsRenamed({"asin": "product_id", "title": "product_name"})
        .withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
        )
        .select(*existing_df.columns)
    )
    # Only rows with a null category and base price can match, so the scan can skip the rest.
    candidates_df = existing_df.filter("category IS NULL AND base_price IS NULL")
    new_df = join_null_safe(
        scraped_df.distinct(),
        candidates_df.distinct(),
        existing_df.columns,
        "left_anti",
    )
    rejected_df = listings_df.filter(~has_listing_id())
    if quarantine.exists():
        quarantined_df = quarantine.read().distinct()
        rejected_df = join_null_safe(
            rejected_df, quarantined_df, rejected_df.columns, "left_anti"
        )
    run_concurrently(
        listings_df.sparkSession,
        lambda: _append_if_not_empty(observations, new_df),
        lambda: _append_if_not_empty(quarantine, rejected_df),
    )
