"""Tests for the data volume jobs shuffle, store and send to Python, with auto-broadcast off."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetrail.analytics.movements import trend_streaks
from pricetrail.crawl import cards, searches
from pricetrail.crawl import queries as crawl
from pricetrail.errors import MissingSourceError
from pricetrail.learning.queries import listing_product_resolution
from pricetrail.models.history import (
    HISTORY_COLUMNS,
    compare_days,
    aggregate_daily_totals,
    build_price_history,
)
from pricetrail.operators import ordered
from pricetrail.plans import corrections
from pricetrail.plans.incremental import add_to_history
from pricetrail.plans.intakes import Tracker
from pricetrail.plans.queries import pages_to_price_history
from pricetrail.plans.retention import expire
from pricetrail.session import with_defaults
from pricetrail.sources import tables
from pricetrail.sources.inputs import read_input
from pricetrail.streaming.queries import stream_latest_listings
from tests.building import make_input_df, write_inputs
from tests.comparing import assert_rows
from tests.odd_tables import CARD_TEMPLATE

NUM_ROWS = 20_000
NUM_PAGES = 1_000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def like_large_tables(spark, monkeypatch):
    monkeypatch.setattr(tables, "MIN_FILTERED_BYTES", 0)
    with with_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def observed(spark):
    """Return one observation per day for 200 products over 100 days."""
    return spark.range(NUM_ROWS).selectExpr(
        "nullif(string(id div 100), '0') AS product_id",
        "'Mug' AS product_name",
        "'Mugs' AS category",
        "double(1 + id % 7) AS price",
        "9D AS base_price",
        "4D AS rating",
        "1L AS review_count",
        "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(int(id % 100)) AS scraped_at",
        "'shop' AS source",
        "0D AS discount_pct",
    )


@pytest.fixture
def late(observed):
    """Return a late-arriving observation for every product on a single day."""
    return observed.filter("date(scraped_at) = '2024-02-01'").replace(1.0, 8.0, "price")


@pytest.fixture
def tracker(spark, tmp_path, observed):
    tracker = Tracker(spark, str(tmp_path))
    tracker.load(observed)
    return tracker


def count_shuffled_rows(spark, job):
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


def build_baseline_history(staged_df):
    return compare_days(aggregate_daily_totals(staged_df)).select(*HISTORY_COLUMNS)


def test_refresh_shuffles_observations_once(spark, tracker, observed):
    assert NUM_ROWS <= count_shuffled_rows(spark, tracker.refresh) < 1.2 * NUM_ROWS
    tracker.observations.append(observed.filter("day(scraped_at) % 10 = 0"))
    assert count_shuffled_rows(spark, tracker.refresh) < 1.3 * NUM_ROWS
    history_df = tracker.history.read().select(*HISTORY_COLUMNS)
    assert_rows(history_df, build_baseline_history(tracker.observations.read()))


@pytest.mark.parametrize("max_crowds", [1, 2])
def test_history_matches_baseline_for_skewed_keys(observed, monkeypatch, max_crowds):
    monkeypatch.setattr(ordered, "CROWD_ROWS", 100)
    monkeypatch.setattr(ordered, "MAX_CROWDS", max_crowds)
    hot_key_df = observed.filter("product_id IS NULL OR product_id = '7'").replace(
        "Mug", "Jug"
    )
    skewed_df = observed.unionByName(hot_key_df)
    assert_rows(build_price_history(skewed_df), build_baseline_history(skewed_df))


def test_read_after_upsert_shuffles_only_potential_conflicts(
    spark, tracker, observed, late
):
    tracker.observations.upsert(late, ["product_id", "source", "scraped_at"])
    assert (
        count_shuffled_rows(spark, lambda: tracker.observations.read().count())
        < 0.2 * NUM_ROWS
    )
    expected_df = observed.filter("date(scraped_at) != '2024-02-01'").unionByName(late)
    assert_rows(tracker.observations.read(), expected_df)


def test_preview_shuffles_only_days_around_updates(spark, observed, late):
    raw_casts = {"scraped_at": F.col("scraped_at").cast("string")}
    updates_df = late.withColumns(raw_casts).selectExpr(
        "*", "1 AS batch_no", "1L AS update_id"
    )
    changes = []

    def collect_preview():
        changes.extend(
            map(
                tuple,
                corrections.preview_history_changes(observed, updates_df).collect(),
            )
        )

    assert count_shuffled_rows(spark, collect_preview) < 0.5 * NUM_ROWS
    corrected_df = observed.filter("date(scraped_at) != '2024-02-01'").unionByName(late)
    assert_rows(
        corrections.diff_history(
            build_baseline_history(observed), build_baseline_history(corrected_df)
        ),
        changes,
    )
    assert changes


def test_trend_streaks_shuffles_stored_history_once(
    spark, tmp_path, observed, monkeypatch
):
    history_table = tables.Table(spark, str(tmp_path))
    streaks = []
    hot_key_df = observed.filter("product_id = '7'").replace("Mug", "Jug")
    history_table.replace(build_price_history(observed.unionByName(hot_key_df)))
    assert all(
        file.endswith(".zstd.parquet") for file in history_table.read().inputFiles()
    )

    def collect_streaks():
        streaks.extend(map(tuple, trend_streaks(history_table.read()).collect()))

    assert count_shuffled_rows(spark, collect_streaks) < 1.2 * NUM_ROWS
    monkeypatch.setattr(ordered, "CROWD_ROWS", 100)
    assert_rows(trend_streaks(history_table.read()), streaks)


@pytest.fixture
def pages_dir(spark, tmp_path, monkeypatch):
    """Write 40 MB of synthetic one-card pages and patch `find_cards` to reject large batches."""
    find_cards = cards.find_cards

    def find_cards_with_size_limit(pages):
        pages = list(pages)
        if sum(map(len, pages)) > 5_000_000:
            raise MemoryError("too many pages at once")
        return find_cards(pages)

    monkeypatch.setattr(cards, "find_cards", find_cards_with_size_limit)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    card = '<div data-component-type="s-search-result" data-asin="L1"><h2 class="a-size-mini">Mug'
    html = f"{card}</div>{'x' * 40_000}"
    page = {
        "html": html,
        "search_term": "mug",
        "page_no": 1,
        "fetched_at": datetime(2024, 1, 1),
    }
    return write_inputs(
        tmp_path, search_pages=[page | {"page_id": n} for n in range(NUM_PAGES)]
    )


def test_read_cards_parses_pages_in_small_batches(spark, pages_dir):
    assert cards.records(cards.read_cards(spark, pages_dir)).count() == NUM_PAGES


def test_correction_aggregates_skewed_day_before_shuffle(spark, tracker, late):
    skewed_df = late.withColumn(
        "source", F.explode(F.array_repeat(F.lit("market"), 100))
    )
    tracker.observations.append(skewed_df)
    tracker_tables = tracker.observations, tracker.history
    corrections.sync_history(*tracker_tables)
    tracker.observations.upsert(late, ["product_id", "source", "scraped_at"])
    assert (
        count_shuffled_rows(spark, lambda: corrections.sync_history(*tracker_tables))
        < 0.5 * NUM_ROWS
    )
    history_df = tracker.history.read().select(*HISTORY_COLUMNS)
    assert_rows(history_df, build_baseline_history(tracker.observations.read()))


def test_rank_changes_parses_pages_in_small_batches(spark, pages_dir):
    ranks_df = crawl.search_rank_changes(spark, pages_dir)
    assert_rows(
        ranks_df.select("search_term", "asin", "search_rank"), [("mug", "L1", 1)]
    )


def test_yield_report_parses_pages_in_small_batches(spark, pages_dir):
    report_df = crawl.scrape_yield_report(spark, pages_dir)
    assert_rows(
        report_df.select("page_count", "record_count"), [(NUM_PAGES, NUM_PAGES)]
    )


def test_expire_shuffles_history_once_and_nothing_else(spark, tracker):
    corrections.sync_history(tracker.observations, tracker.history)
    tracker_tables = tracker.observations, tracker.archive, tracker.history
    assert count_shuffled_rows(spark, lambda: expire(*tracker_tables)) < 1.1 * NUM_ROWS
    assert tracker.archive.read().count() == NUM_ROWS / 10
    history_df = tracker.history.read().select(*HISTORY_COLUMNS)
    assert_rows(history_df, build_baseline_history(tracker.observations.read()))


def test_incremental_batch_with_many_products_does_not_shuffle_history(
    spark, tmp_path, observed, late, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PUSHED_VALUES", 10)
    history_table = tables.Table(spark, str(tmp_path))
    assert (
        count_shuffled_rows(spark, lambda: add_to_history(observed, 1, history_table))
        < 1.2 * NUM_ROWS
    )
    assert (
        count_shuffled_rows(spark, lambda: add_to_history(late, 2, history_table))
        < 0.5 * NUM_ROWS
    )
    assert_rows(
        history_table.read().select(*HISTORY_COLUMNS),
        build_baseline_history(observed.union(late)),
    )


def test_listing_history_parses_pages_in_small_batches(spark, pages_dir, tmp_path):
    history_df = pages_to_price_history(spark, pages_dir, f"{tmp_path}/out")
    assert_rows(history_df.select("asin", "title"), [("L1", "Mug")])
    assert tables.Table(spark, f"{tmp_path}/out/records").read().count() == NUM_PAGES


@pytest.fixture
def large_batches(spark, pages_dir):
    """Set the session's Arrow batch size high enough to fit all of a task's pages in one batch."""
    with with_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        yield


def test_rank_changes_parses_large_batches_in_chunks(spark, pages_dir, large_batches):
    ranks_df = crawl.search_rank_changes(spark, pages_dir)
    assert_rows(
        ranks_df.select("search_term", "asin", "search_rank"), [("mug", "L1", 1)]
    )


def test_cards_map_to_source_page_in_large_batch(spark, large_batches):
    # Synthetic pages of widely varying length, with a card at each end. Every fifth fetch failed.
    pages, expected = [], []
    for n, length in enumerate([0, 300_000, 2_000_000] * 6):
        first_card, last_card = (
            CARD_TEMPLATE.format(asin=f"{prefix}{n}", body="") for prefix in "AZ"
        )
        pages.append(
            {
                "page_id": n,
                "html": first_card + "x" * length + last_card if n % 5 else None,
            }
        )
        expected += [(n, 1, f"A{n}"), (n, 2, f"Z{n}")] if n % 5 else [(n, 0, None)]
    cards_df = cards.extract_cards(
        make_input_df(spark, "search_pages", pages).coalesce(1)
    )
    assert_rows(cards_df.select("page_id", "card_no", "asin"), expected)


def test_yield_report_parses_large_batches_in_chunks(spark, pages_dir, large_batches):
    report_df = crawl.scrape_yield_report(spark, pages_dir)
    assert_rows(
        report_df.select("page_count", "record_count"), [(NUM_PAGES, NUM_PAGES)]
    )


def test_listing_history_parses_large_batches_in_chunks(
    spark, pages_dir, large_batches, tmp_path
):
    history_df = pages_to_price_history(spark, pages_dir, f"{tmp_path}/out")
    assert_rows(history_df.select("asin", "title"), [("L1", "Mug")])
    assert tables.Table(spark, f"{tmp_path}/out/records").read().count() == NUM_PAGES


@pytest.fixture
def small_workers(spark, large_batches, monkeypatch):
    """Make workers reject batches over 5 MB, and check the session keeps its large batch size."""
    parse_cards = cards._cards_of.func

    @F.arrow_udf(cards._cards_of.returnType)
    def parse_cards_with_size_limit(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 5_000_000:
            raise MemoryError("too many pages in one batch")
        return parse_cards(pages)

    monkeypatch.setattr(cards, "_cards_of", parse_cards_with_size_limit)
    yield
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64m"


def test_yield_report_limits_arrow_batch_size(spark, pages_dir, small_workers):
    report_df = crawl.scrape_yield_report(spark, pages_dir)
    assert_rows(
        report_df.select("page_count", "record_count"), [(NUM_PAGES, NUM_PAGES)]
    )


@pytest.mark.parametrize("own", [{}, {ARROW_BATCH_BYTES_KEY: "64m"}])
def test_failed_page_job_restores_session_batch_size(spark, tmp_path, own):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    with with_defaults(spark, own):
        with pytest.raises(MissingSourceError):
            crawl.scrape_yield_report(spark, str(tmp_path))
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == own.get(
            ARROW_BATCH_BYTES_KEY
        )


def test_listing_history_limits_arrow_batch_size(
    spark, pages_dir, small_workers, tmp_path
):
    history_df = pages_to_price_history(spark, pages_dir, f"{tmp_path}/out")
    assert_rows(history_df.select("asin", "title"), [("L1", "Mug")])
    assert tables.Table(spark, f"{tmp_path}/out/records").read().count() == NUM_PAGES


@pytest.mark.parametrize(
    "job, rows",
    [
        (crawl.scrape_product_records, NUM_PAGES),
        (crawl.card_quarantine, 0),
        (crawl.search_rank_changes, 1),
        (stream_latest_listings, 1),
        (listing_product_resolution, 1),
    ],
)
def test_page_job_limits_arrow_batch_size(
    spark, pages_dir, small_workers, tmp_path, job, rows
):
    write_inputs(tmp_path, scraped_listings=[], raw_products=[], tracked_products=[])
    assert_rows(job(spark, pages_dir).select("asin"), [("L1",)] * rows)


def test_search_limits_arrow_batch_size(spark, pages_dir, small_workers, tmp_path):
    url = F.concat(F.lit(f"{searches.SEARCH_URL}mug&page="), F.col("page_id") + 1)
    pages_df = read_input(spark, pages_dir, "search_pages").withColumn("url", url)
    terms_df = make_input_df(
        spark,
        "search_terms",
        [{"term_id": 1, "search_term": "mug", "max_pages": NUM_PAGES}],
    )
    expected_report = searches.SearchReport(
        requests=NUM_PAGES, skipped_requests=0, records=NUM_PAGES
    )
    assert searches.search(pages_df, "mug", NUM_PAGES)[1] == expected_report
    assert (
        searches.export_searches(terms_df, pages_df, f"{tmp_path}/out")
        == expected_report
    )
