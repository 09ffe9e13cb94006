"""Keep the price history in sync with observations that are updated as well as appended.

A replaced price can't be retracted from a daily minimum or maximum, so days affected by a write are
recomputed from their observations. A correction keeps its product id and timestamp. It may leave a
name's row without observations, but never a product day, so replacing whole days removes stale rows.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.times import date_of
from pricetrail.models.history import (
    HISTORY_KEY,
    SUMMARY_COLUMNS,
    compare_days,
    aggregate_daily_totals,
    build_history_with_totals,
    build_price_history,
)
from pricetrail.operators.joins import join_null_safe, bloom_might_contain
from pricetrail.plans.incremental import (
    OBSERVATION_KEY,
    PRODUCT_DAY_KEY,
    find_affected_days,
    get_latest_updates,
    merge_batch,
    iter_pending_batches,
)
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

CHANGE_KINDS = ADDED, REMOVED, RESTATED, FOLLOW_ON = (
    "added",
    "removed",
    "restated",
    "follow_on",
)


def _prefilter_by_product_days(staged_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Add `price_date` and apply a Bloom filter on these product days. False positives may remain."""
    product_day = F.struct(*PRODUCT_DAY_KEY)
    dated_df = staged_df.withColumn("price_date", date_of("scraped_at"))
    return dated_df.filter(
        bloom_might_contain(product_day, days_df.select(product_day))
    )


def _recompute_affected_days(
    observations: Table, history: Table, changed_df: DataFrame
) -> DataFrame:
    """Recompute history rows for each product day in `changed_df` and the next stored day.

    Adjacent days are aggregated in the same pass, so only the history's key columns are read. A Bloom
    filter drops most observations from other days, and the exact join runs on daily totals only.
    """
    days_df = materialize(
        find_affected_days(
            history.around(changed_df).key_values(*PRODUCT_DAY_KEY), changed_df
        )
    )
    candidates_df = _prefilter_by_product_days(
        observations.around(changed_df).read(), days_df
    )
    recomputed_df = compare_days(
        join_null_safe(aggregate_daily_totals(candidates_df), days_df, PRODUCT_DAY_KEY)
    )
    return recomputed_df.filter("is_revised").drop("is_revised")


def sync_history(
    observations: Table, history: Table, rebuild_fraction: float | None = None
) -> None:
    """Sync a stored history with a table of staged observations, regardless of which job wrote it.

    The history records the observations state it was built from. If that state is current, no data
    is read. After an append or merge, only the affected days and the day after each are upserted.
    The history is fully rebuilt if the observations were overwritten, or if `rebuild_fraction` is
    given and more than that fraction of them were written since the last sync.
    """
    state = observations.state()
    if history.holds(state):
        return
    synced_states = history.batches()
    changed_df = (
        observations.written_since(str(synced_states[-1])) if synced_states else None
    )
    product_ids_df = observations.key_values("product_id")
    if (
        changed_df is not None
        and rebuild_fraction
        and changed_df.count() > rebuild_fraction * product_ids_df.count()
    ):
        changed_df = None
    log.info(
        "%s %s for %s",
        "Building" if changed_df is None else "Revising",
        history.path,
        state,
    )
    if changed_df is None:
        full_history_df = build_history_with_totals(observations.read(), product_ids_df)
        history.replace(
            full_history_df, state, clustered_by=PRODUCT_DAY_KEY, gathered=True
        )
        return
    with scratch_scope():
        history.upsert(
            _recompute_affected_days(observations, history, changed_df),
            PRODUCT_DAY_KEY,
            state,
        )


def apply_corrections(
    updates_df: DataFrame, observations: Table, quarantine: Table, history: Table
) -> None:
    """Merge each pending batch of raw updates into the observations, then sync the history.

    If the job is interrupted between the two steps, the next run starts by syncing the history.
    """
    sync_history(observations, history)
    for batch_number, batch_df in iter_pending_batches(
        updates_df, observations, quarantine
    ):
        merge_batch(batch_df, batch_number, observations, quarantine)
        sync_history(observations, history)


def diff_history(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per history key that differs between two snapshots, with its `change_kind`.

    A row is `added`, `removed`, `restated` if its own prices or rating changed, or `follow_on` if
    only its previous price changed. Comparisons are null-safe. The history's means are exact, so
    equal means compare equal regardless of their observation counts.
    """

    def tag_snapshot(history_df: DataFrame, alias: str) -> DataFrame:
        return history_df.withColumn("is_present", F.lit(True)).alias(alias)

    def columns_match(*columns: str) -> Column:
        return F.expr(" AND ".join(f"old.{name} <=> new.{name}" for name in columns))

    change_kind = (
        F.when(F.isnull("old.is_present"), ADDED)
        .when(F.isnull("new.is_present"), REMOVED)
        .when(~columns_match(*SUMMARY_COLUMNS), RESTATED)
        .when(~columns_match("prev_price"), FOLLOW_ON)
    )
    joined_df = tag_snapshot(old_df, "old").join(
        tag_snapshot(new_df, "new"), columns_match(*HISTORY_KEY), "full"
    )
    return joined_df.select(
        *(F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in HISTORY_KEY),
        change_kind.alias("change_kind"),
        F.col("old.avg_price").alias("old_avg_price"),
        F.col("new.avg_price").alias("new_avg_price"),
        F.col("old.price_trend").alias("old_trend"),
        F.col("new.price_trend").alias("new_trend"),
    ).filter("change_kind IS NOT NULL")


def preview_history_changes(staged_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the `diff_history` that merging raw updates into staged observations would produce.

    This is a dry run that modifies no stored table. Only affected and adjacent days are compared,
    since no others can differ. The day before an affected day may be missing its actual previous
    row, but it then has the same unaffected previous row in both snapshots.
    """
    required_columns = (*OBSERVATION_KEY, "product_name", "category", "price", "rating")
    latest_updates_df = materialize(
        get_latest_updates(updates_df).select(*required_columns)
    )
    observed_days_df = staged_df.select(
        "product_id", date_of("scraped_at").alias("price_date")
    )
    days_df = materialize(find_affected_days(observed_days_df, latest_updates_df))
    affected_df = join_null_safe(
        _prefilter_by_product_days(staged_df, days_df),
        days_df,
        PRODUCT_DAY_KEY,
        "left_semi",
    )
    before_df = materialize(affected_df.select(*required_columns))
    after_df = join_null_safe(
        before_df, latest_updates_df, OBSERVATION_KEY, "left_anti"
    ).unionByName(latest_updates_df)
    return diff_history(
        build_price_history(before_df), build_price_history(materialize(after_df))
    )


def report_changes(changes_df: DataFrame) -> dict[str, int]:
    """Log and return the number of `diff_history` rows per change kind."""
    count_exprs = (
        F.count_if(F.col("change_kind") == kind).alias(kind) for kind in CHANGE_KINDS
    )
    counts_by_kind = changes_df.agg(*count_exprs).first().asDict()
    log.info("Changed history rows: %s", counts_by_kind)
    return counts_by_kind
