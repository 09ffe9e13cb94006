"""Idempotency and failure recovery tests for the jobs that maintain persisted tables."""

from datetime import date

import pytest

from pricetrail.dashboard.refresh import Dashboard
from pricetrail.errors import PricetrailError
from pricetrail.expected_sql import load_statement
from pricetrail.models.history import HISTORY_COLUMNS, build_price_history
from pricetrail.plans import incremental, queries
from pricetrail.plans.end_to_end import run_feed_to_dashboard
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import Version
from tests.building import (
    CSV_HEADER,
    make_input_df,
    read_input_rows,
    make_observation,
    make_staged_df,
    stop_before_publishing,
)
from tests.comparing import assert_dicts, assert_matches_sql, assert_rows
from tests.page_tree import expected_cards, expected_records


@pytest.mark.parametrize(
    ("table", "version"), [("observations", 3), ("rejected_updates", 2)]
)
def test_upsert_resumes_after_failure(spark, odd_dir, tmp_path, table, version):
    with stop_before_publishing(table, version):
        queries.observation_upsert(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        merged_df = queries.observation_upsert(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged_df, load_statement("merged_observations"), odd_dir)
    assert Table(spark, f"{tmp_path}/observations").batches() == [1, 2, 3]
    null_key_update_ids = [
        (update["update_id"],)
        for update in read_input_rows(odd_dir, "product_updates")
        if None in map(update.get, incremental.OBSERVATION_KEY)
    ]
    assert_rows(
        Table(spark, f"{tmp_path}/rejected_updates").read().select("update_id"),
        null_key_update_ids,
    )


def test_merge_rejects_out_of_order_batch(spark, tmp_path):
    tables = Table(spark, f"{tmp_path}/observations"), Table(
        spark, f"{tmp_path}/quarantine"
    )
    updates_df = make_input_df(
        spark, "product_updates", [make_observation(1, 1.0, update_id=1)]
    )
    incremental.merge_batch(updates_df, 2, *tables)
    with pytest.raises(PricetrailError, match="Batch 1 would overwrite"):
        incremental.merge_batch(updates_df, 1, *tables)


def test_history_refresh_resumes_after_failure(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/history"
    with stop_before_publishing("history", version=3):
        queries.price_history_incremental_refresh(spark, odd_dir, output_dir)
    for _ in range(2):
        history_df = queries.price_history_incremental_refresh(
            spark, odd_dir, output_dir
        )
    assert_matches_sql(history_df, load_statement("history_with_updates"), odd_dir)


def test_late_row_rewrites_only_its_date_and_next_observed_date(spark, tmp_path):
    history_table = Table(spark, str(tmp_path))
    rows = [
        make_observation(day, 10.0, product_id=product_id)
        for day in (1, 2, 20, 21)
        for product_id in "AB"
    ]
    late_row = make_observation(5, 4.0, product_id="A")
    incremental.add_to_history(make_staged_df(spark, *rows), 1, history_table)
    initial_files = set(history_table.read().inputFiles())
    incremental.add_to_history(make_staged_df(spark, late_row), 2, history_table)
    written_df = spark.read.parquet(
        *set(history_table.read().inputFiles()) - initial_files
    )
    assert_rows(
        written_df.select("product_id", "price_date", "price_change"),
        [("A", date(2024, 1, 5), -6.0), ("A", date(2024, 1, 20), 6.0)],
    )
    assert_rows(
        history_table.read().select(*HISTORY_COLUMNS),
        build_price_history(make_staged_df(spark, *rows, late_row)),
    )


def test_appending_listings_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        stored_df = queries.listings_into_observations(spark, odd_dir, str(tmp_path))
    assert_matches_sql(stored_df, load_statement("observations_with_listings"), odd_dir)
    missing_asin_count = sum(
        not row["asin"] for row in read_input_rows(odd_dir, "scraped_listings")
    )
    assert (
        Table(spark, f"{tmp_path}/rejected_listings").read().count()
        == missing_asin_count
        > 0
    )


def test_pages_to_history_resumes_after_failure(spark, odd_dir, tmp_path):
    with stop_before_publishing("history"):
        queries.pages_to_price_history(spark, odd_dir, str(tmp_path))
    queries.pages_to_price_history(spark, odd_dir, str(tmp_path))
    assert_dicts(Table(spark, f"{tmp_path}/records").read(), expected_records(odd_dir))
    rejected_cards = [card for card in expected_cards(odd_dir) if card["reason"]]
    assert_dicts(Table(spark, f"{tmp_path}/quarantine").read(), rejected_cards)


def test_feed_pipeline_resumes_after_failure_and_detects_new_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/out"
    feed_dir.mkdir()
    lines = [
        CSV_HEADER,
        "A,a,c,9,,,,2024-01-01",
        "A,a,c,7,,,,2024-01-02",
        "A,a,c,1,,,,pending",
    ]
    (feed_dir / "first.csv").write_text("\n".join(lines))

    def get_latest_versions():
        steps = ("quarantine", "raw_products", "history", "dashboard")
        return [Version.latest(spark, f"{output_dir}/{step}").number for step in steps]

    for step in ("history", "dashboard"):
        with stop_before_publishing(step):
            run_feed_to_dashboard(spark, str(feed_dir), output_dir)
    for _ in range(2):
        history_table = run_feed_to_dashboard(spark, str(feed_dir), output_dir)
    assert get_latest_versions() == [1, 1, 1, 1]
    assert_rows(history_table.read().select("price_change"), [(None,), (-2.0,)])
    assert_rows(
        Table(spark, f"{output_dir}/quarantine").read().select("reason"),
        [("bad_time",)],
    )

    (feed_dir / "second.csv").write_text(f"{CSV_HEADER}\nA,a,c,3,,,,2024-01-03")
    run_feed_to_dashboard(spark, str(feed_dir), output_dir)
    assert get_latest_versions() == [2, 2, 2, 2]
    assert_rows(
        Dashboard.read(spark, f"{output_dir}/dashboard").kpi, [(1, 2, 3.0, "$3.00", 1)]
    )


def test_later_batches_preserve_quarantined_listings(spark, tmp_path):
    observations_table = Table(spark, f"{tmp_path}/rows")
    quarantine_table = Table(spark, f"{tmp_path}/rejects")
    observations_table.replace(make_staged_df(spark, make_observation(1, 1.0)))
    for titles in (["first"], ["second", "second"], ["first"]):
        batch_df = make_input_df(
            spark, "scraped_listings", [{"title": title} for title in titles]
        )
        incremental.append_new_listings(batch_df, observations_table, quarantine_table)
    assert_rows(
        quarantine_table.read().select("title"), [("first",), ("second",), ("second",)]
    )
