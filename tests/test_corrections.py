"""Test corrections, ingestion and expiry on stored tables against hand-computed results."""

from datetime import date, datetime

import pytest

from pricetrail.errors import PricetrailError
from pricetrail.models.history import HISTORY_COLUMNS, build_price_history
from pricetrail.plans import corrections
from pricetrail.plans.intakes import Tracker
from pricetrail.plans.retention import ExpiryReport, expire, count_rows_by_date
from pricetrail.sources.tables import Table
from tests.building import (
    CSV_HEADER,
    make_input_df,
    make_observation,
    make_staged_df,
    stop_before_publishing,
)
from tests.comparing import assert_rows


def january(day):
    return date(2024, 1, day)


def build_updates_df(spark, *batches):
    rows = [
        {**row, "batch_no": batch_no, "update_id": 100 * batch_no + row_index}
        for batch_no, batch in enumerate(batches, start=1)
        for row_index, row in enumerate(batch)
    ]
    return make_input_df(spark, "product_updates", rows)


def apply_tracker_corrections(tracker, updates_df):
    tables = tracker.observations, tracker.rejected_updates, tracker.history
    corrections.apply_corrections(updates_df, *tables)


def assert_history_matches_observations(observations, history):
    assert_rows(
        history.read().select(*HISTORY_COLUMNS),
        build_price_history(observations.read()),
    )


@pytest.fixture
def tracker(spark, tmp_path):
    return Tracker(spark, f"{tmp_path}/tables")


def test_correction_replaces_old_values_and_rewrites_only_affected_days(spark, tracker):
    prices_by_day = {1: 10.0, 2: 9999.0, 20: 10.0, 21: 10.0}
    rows = [
        make_observation(*day_price, product_id=product_id)
        for day_price in prices_by_day.items()
        for product_id in "AB"
    ]
    tracker.load(make_staged_df(spark, *rows))
    corrections.sync_history(tracker.observations, tracker.history)
    state_before = tracker.history.state()
    apply_tracker_corrections(
        tracker,
        build_updates_df(
            spark, [make_observation(2, 8.0, product_id="A", product_name="Jug")]
        ),
    )
    written_df = tracker.history.written_since(state_before)
    assert_rows(
        written_df.select(
            "product_id", "product_name", "price_date", "max_price", "price_change"
        ),
        [("A", "Jug", january(2), 8.0, -2.0), ("A", "Kettle", january(20), 10.0, 2.0)],
    )
    assert_rows(
        tracker.history.read().filter("max_price > 10").select("product_id"), [("B",)]
    )
    assert_history_matches_observations(tracker.observations, tracker.history)


@pytest.mark.parametrize(
    ("table", "version"), [("history", 2), ("rejected_updates", 1)]
)
def test_corrections_resume_after_failure_and_are_idempotent(
    spark, tracker, table, version
):
    tracker.load(
        make_staged_df(spark, make_observation(1, 10.0), make_observation(2, 10.0))
    )
    updates_df = build_updates_df(
        spark, [make_observation(1, 7.0), make_observation(None, 1.0)]
    )
    with stop_before_publishing(table, version):
        apply_tracker_corrections(tracker, updates_df)
    apply_tracker_corrections(tracker, updates_df)
    states = tracker.observations.state(), tracker.history.state()
    apply_tracker_corrections(tracker, updates_df)
    assert (tracker.observations.state(), tracker.history.state()) == states
    changes_df = tracker.history.read().select("avg_price", "price_change")
    assert_rows(changes_df, [(7.0, None), (10.0, 3.0)])
    assert_rows(tracker.rejected_updates.read().select("update_id"), [(101,)])


def test_history_syncs_after_observations_are_compacted(spark, tmp_path):
    observations = Table(spark, f"{tmp_path}/observations", max_layers=2)
    history = Table(spark, f"{tmp_path}/history", max_layers=1)
    base_rows = [
        make_observation(1 + n % 9, float(n), product_id=f"P{n // 9}")
        for n in range(3_000)
    ]
    observations.replace(make_staged_df(spark, *base_rows))
    corrections.sync_history(observations, history)
    state_before = observations.state()
    for day in (3, 12):
        observations.append(
            make_staged_df(spark, make_observation(day, 0.5, product_id="P1")).coalesce(
                1
            )
        )
    corrections.sync_history(observations, history)
    assert observations.written_since(state_before).count() == 2
    assert_history_matches_observations(observations, history)


def test_preview_classifies_each_change_kind(spark):
    rows = [make_observation(day, 10.0) for day in (1, 2, 3, 4)]
    same_mean_row = make_observation(3, 10.0, source="other")
    updates_df = build_updates_df(
        spark,
        [make_observation(1, 1.0)],
        [
            make_observation(1, 12.0),
            same_mean_row,
            make_observation(4, 10.0, category=None),
        ],
    )
    changes_df = corrections.preview_history_changes(
        make_staged_df(spark, *rows), updates_df
    )
    assert_rows(
        changes_df.drop("product_id", "product_name"),
        [
            ("Kettles", january(1), "restated", 10.0, 12.0, "NO_CHANGE", "NO_CHANGE"),
            ("Kettles", january(2), "follow_on", 10.0, 10.0, "NO_CHANGE", "PRICE_DROP"),
            ("Kettles", january(4), "removed", 10.0, None, "NO_CHANGE", None),
            (None, january(4), "added", None, 10.0, None, "NO_CHANGE"),
        ],
    )
    assert corrections.report_changes(changes_df) == dict.fromkeys(
        corrections.CHANGE_KINDS, 1
    )


def test_diff_of_identical_histories_is_empty(spark):
    rows = make_observation(1, 1.0), make_observation(None, None, product_id=None)
    history_df = build_price_history(make_staged_df(spark, *rows))
    assert corrections.diff_history(history_df, history_df).isEmpty()


def test_ingestion_merges_all_sources_and_resumes_after_failure(
    spark, tracker, tmp_path
):
    (feed_dir := tmp_path / "feed").mkdir()
    line_template = "KET--0001,Kettle,Kettles,9,,,,{},shop"
    lines = [
        CSV_HEADER,
        line_template.format("2024-01-02 10:00:00"),
        line_template.format("pending"),
    ]
    (feed_dir / "a.csv").write_text("\n".join(lines))
    listing = {
        "title": "Mug",
        "price": 3.0,
        "scraped_at": datetime(2024, 1, 2),
        "source": "market",
    }
    inputs = (
        make_staged_df(spark, make_observation(1, 10.0)),
        str(feed_dir),
        build_updates_df(
            spark, [make_observation(2, 6.0), make_observation(2, 6.0, source=None)]
        ),
        make_input_df(spark, "scraped_listings", [listing | {"asin": "B1"}, listing]),
    )
    with stop_before_publishing("dashboard", version=2):
        tracker.take_all(*inputs)
    feed_metrics = (2, 2, 1, 1, 1.0, 1)
    final_metrics = (3, 3, 2, 1, 4.0, 2)
    assert_rows(
        tracker.take_all(*inputs),
        [
            ("load", *feed_metrics),
            ("feed", *feed_metrics),
            ("updates", 2, 2, 1, 1, 4.0, 1),
            ("listings", *final_metrics),
        ],
    )
    state = tracker.observations.state()
    assert_rows(tracker.take_all(*inputs).drop("phase"), [final_metrics] * 4)
    assert tracker.observations.state() == state
    for suffix in ("records", "updates", "listings"):
        assert Table(spark, f"{tracker.folder}/rejected_{suffix}").read().count() == 1


@pytest.mark.parametrize(
    ("table", "version"), [("archive", 1), ("observations", 2), ("history", 2)]
)
def test_expiry_resumes_after_failure_at_any_step(spark, tracker, table, version):
    end_of_day = make_observation(1, 9.0, scraped_at="2024-01-01 23:59:59.999999")
    midnight = make_observation(2, 8.0, scraped_at="2024-01-02")
    rows = (
        end_of_day,
        end_of_day,
        midnight,
        make_observation(4, 7.0),
        make_observation(None, 7.0),
    )
    tracker.load(make_staged_df(spark, *rows))
    tables = tracker.observations, tracker.archive, tracker.history
    with stop_before_publishing(table, version):
        expire(*tables, days=3)
    expire(*tables, days=3)
    states = [t.state() for t in tables]
    assert expire(*tables, days=3) == ExpiryReport(
        january(2), live_rows=3, archived_rows=0
    )
    assert [t.state() for t in tables] == states
    assert_rows(
        count_rows_by_date(*tables),
        [
            (january(1), 0, 2, 0, 0),
            (january(2), 1, 0, 1, 0),
            (january(4), 1, 0, 1, 1),
            (None, 1, 0, 1, 0),
        ],
    )


def test_batch_applied_between_expiry_attempts_is_archived_once(spark, tracker):
    tracker.load(
        make_staged_df(spark, *(make_observation(day, 9.0) for day in (1, 2, 8, 9)))
    )
    tables = tracker.observations, tracker.archive, tracker.history
    updates_df = build_updates_df(spark, [make_observation(1, 5.0)])
    with stop_before_publishing("observations", version=2):
        expire(*tables, days=3)
    for days in (3, 1):
        tracker.take_updates(updates_df)
        expire(*tables, days=days)
    archived_df = tracker.archive.read().selectExpr("day(scraped_at)", "price")
    assert_rows(archived_df, [(1, 5.0), (2, 9.0), (8, 9.0)])
    assert_history_matches_observations(tracker.observations, tracker.history)
    with pytest.raises(PricetrailError, match="at least one day"):
        expire(*tables, days=0)


@pytest.mark.parametrize(("days", "archived"), [(3, [(1,)]), (30, [])])
def test_expiry_retry_after_compaction_creates_no_duplicates(
    spark, tracker, days, archived
):
    observations = Table(spark, tracker.observations.path, max_layers=1)
    observations.replace(
        make_staged_df(spark, make_observation(1, 9.0), make_observation(8, 9.0))
    )
    with stop_before_publishing("observations", version=2):
        expire(observations, tracker.archive, tracker.history, days=3)
    observations.append(make_staged_df(spark, make_observation(9, 9.0)))
    report = expire(observations, tracker.archive, tracker.history, days)
    assert report.live_rows + len(archived) == 3
    assert_rows(tracker.archive.read().selectExpr("day(scraped_at)"), archived)
