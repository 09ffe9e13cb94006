"""Streaming tests over micro-batches of out-of-order rows, with mid-run failures and restarts."""

import os
import time

import pytest
from pricetrail.expected_sql import load_statement
from pricetrail.models.history import HISTORY_COLUMNS
from pricetrail.models.queries import stg_products
from pricetrail.models.staging import stage_observations
from pricetrail.plans.incremental import refresh_history
from pricetrail.sources.tables import Table
from pricetrail.streaming import ingest, queries
from pricetrail.streaming.running import stream_input
from tests.building import (
    CSV_HEADER,
    make_observation,
    stop_before_publishing,
    write_inputs,
)
from tests.comparing import assert_dicts, assert_matches_sql, assert_rows
from tests.page_tree import expected_cards, expected_listing_states


@pytest.fixture
def observations(spark, odd_dir):
    return stage_observations(
        stream_input(spark, odd_dir, "raw_products", files_per_batch=1)
    )


def run_with_injected_failures(stream, monkeypatch, first_failure_path=""):
    """Fail before batch 1 is published, again after it is but before Spark commits it, then resume."""
    with stop_before_publishing(first_failure_path or stream.table.path, version=2):
        stream.catch_up()
    original_apply = stream._apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped after publishing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after publishing"
    ):
        patch.setattr(stream, "_apply", apply_then_fail)
        stream.catch_up()
    assert stream.catch_up().batches() == ["stream-0", "stream-1", "stream-2"]
    return stream.table.read()


def test_deduplicated_stream_resumes_after_failures(
    observations, odd_dir, tmp_path, monkeypatch
):
    stored_df = run_with_injected_failures(
        ingest.deduplicated_stream(observations, str(tmp_path)), monkeypatch
    )
    assert_matches_sql(stored_df, load_statement("distinct_observations"), odd_dir)


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    data_dir = write_inputs(tmp_path, raw_products=[make_observation(2, 2.0)])
    queries.stream_observation_dedup(spark, data_dir, f"{tmp_path}/out")
    write_inputs(tmp_path, raw_products=[make_observation(1, 1.0)])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(tmp_path / "raw_products.parquet/1.parquet", (one_year_ago, one_year_ago))
    assert (
        queries.stream_observation_dedup(spark, data_dir, f"{tmp_path}/out").count()
        == 2
    )


def test_listing_states_stream_resumes_after_failures(
    spark, odd_dir, tmp_path, monkeypatch
):
    pages_df = stream_input(spark, odd_dir, "search_pages", files_per_batch=1)
    stored_df = run_with_injected_failures(
        ingest.listing_states_stream(pages_df, str(tmp_path)), monkeypatch
    )
    assert_dicts(
        stored_df.select(*ingest.LISTING_STATE_COLUMNS),
        expected_listing_states(odd_dir),
    )
    rejected_cards = [card for card in expected_cards(odd_dir) if card["reason"]]
    assert_dicts(Table(spark, f"{tmp_path}/quarantine").read(), rejected_cards)


def write_feed_file(feed_dir, file_index):
    """Atomically write a synthetic CSV with a duplicated two-line record and an invalid timestamp."""
    record = f'P{file_index},"two\nlines",,8,10,,,2024-01-01'
    temp_file = feed_dir / f".{file_index}.csv"
    temp_file.write_text("\n".join([CSV_HEADER, record, record, "bad,,,,,,,pending"]))
    temp_file.rename(feed_dir / f"{file_index}.csv")


def test_feed_stream_resumes_after_failures(spark, tmp_path, monkeypatch):
    (feed_dir := tmp_path / "feed").mkdir()
    for file_index in range(3):
        write_feed_file(feed_dir, file_index)
    stream = ingest.feed_stream(spark, str(feed_dir), str(tmp_path), files_per_batch=1)
    stored_df = run_with_injected_failures(stream, monkeypatch)
    stored_df = stored_df.select("product_id", "product_name", "discount_pct")
    assert_rows(
        stored_df,
        [(f"P{file_index}", "two\nlines", 20.0) for file_index in range(3)] * 2,
    )
    rejected_df = Table(spark, f"{tmp_path}/rejected_records").read()
    assert_rows(rejected_df.select("reason"), [("bad_time",)] * 3)


def test_running_stream_ingests_new_files(spark, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    stream = ingest.feed_stream(spark, str(feed_dir), str(tmp_path))
    assert stream.catch_up().read().count() == 0
    query = stream.start(every="100 milliseconds")
    try:
        write_feed_file(feed_dir, 0)
        deadline = time.monotonic() + 120
        while "stream-0" not in stream.table.batches() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert stream.table.read().count() == 2
