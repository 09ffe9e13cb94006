"""Tests for on-demand requests: reports, price series by product name and single searches."""

from datetime import datetime

import pytest

from pricetrail.crawl import searches
from pricetrail.dashboard.series import get_ordered_series
from pricetrail.errors import PricetrailError
from pricetrail.expected_sql import load_statement
from pricetrail.models.history import build_price_history
from pricetrail.plans.reports import REPORTS, count_history_builds, report
from pricetrail.sources.inputs import read_input
from tests.building import (
    make_input_df,
    read_input_rows,
    make_observation,
    make_staged_df,
    stop_before_publishing,
    write_inputs,
)
from tests.comparing import assert_dicts, assert_matches_sql, assert_rows, collect_rows
from tests.odd_tables import CARD_TEMPLATE
from tests.page_tree import expected_search_results


def test_reports_reuse_one_history_build_across_sessions(spark, odd_dir, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_products=read_input_rows(odd_dir, "raw_products")
    )
    for name in REPORTS:
        report_df = report(spark.newSession(), data_dir, name)
        assert_matches_sql(report_df, load_statement(name), data_dir)
        assert {file.split("/")[-3] for file in report_df.inputFiles()} == {"history"}
    assert count_history_builds(spark, data_dir) == 1
    with pytest.raises(PricetrailError, match="no report nonsense"):
        report(spark, data_dir, "nonsense")


def test_source_change_triggers_rebuild_and_failed_build_is_not_counted(
    spark, tmp_path
):
    def get_todays_drops():
        return report(spark, str(tmp_path), "price_drops_today").select(
            "price_change", "drop_pct"
        )

    write_inputs(
        tmp_path, raw_products=[make_observation(1, 10.0), make_observation(2, 8.0)]
    )
    assert_rows(get_todays_drops(), [(-2.0, 20.0)])
    write_inputs(tmp_path, raw_products=[make_observation(3, 2.0)])
    with stop_before_publishing("history", version=2):
        get_todays_drops()
    assert count_history_builds(spark, str(tmp_path)) == 1
    assert_rows(get_todays_drops(), [(-6.0, 75.0)])
    assert count_history_builds(spark, str(tmp_path)) == 2


@pytest.mark.parametrize("unknown_names", [0, 5_000])
def test_series_are_sorted_by_selection_order_then_date(spark, unknown_names):
    mug_rows = [
        make_observation(day, price, product_name="Mug")
        for day, price in [(None, 1.0), (9, None)]
    ]
    rows = [
        *mug_rows,
        make_observation(2, 3.0, product_name="Mug", product_id=None),
        make_observation(1, 5.0),
    ]
    history_df = build_price_history(make_staged_df(spark, *rows))
    names = [None, "Mug", "kettle", "Mug", "Kettle", *map(str, range(unknown_names))]
    points_df = get_ordered_series(history_df, names).select(
        "series_no", "point_no", "avg_price"
    )
    assert collect_rows(points_df) == [
        (2, 1, 3.0),
        (2, 2, None),
        (2, 3, 1.0),
        (5, 1, 5.0),
    ]
    assert get_ordered_series(history_df, []).isEmpty()


def test_search_matches_reference_parser(spark, small_dir):
    term = read_input_rows(small_dir, "search_pages")[0]["search_term"]
    results_df, summary = searches.search(
        read_input(spark, small_dir, "search_pages"), term
    )
    expected = expected_search_results(small_dir, term, 3)
    assert_dicts(results_df, expected)
    assert [row[:2] for row in collect_rows(results_df)] == [
        (r["page_no"], r["card_no"]) for r in expected
    ]
    assert summary.records == len(expected) > 0


def test_search_uses_latest_valid_fetch_per_exact_url(spark, tmp_path):
    # Synthetic fetches: (URL suffix, day, ASIN of the page's only card).
    fetches = [
        ("1", 1, "OLD"),
        ("1", 2, "TIED"),
        ("1", 2, "NEW"),
        ("1", 3, None),
        ("02", 1, "PADDED"),
        ("1&page=2", 1, "OTHER"),
        ("3", 1, "THIRD"),
        ("4", 1, "FOURTH"),
    ]
    rows = [
        {
            "page_id": page_id,
            "url": f"https://shop.example/s?k=a+b&page={url_suffix}",
            "html": asin
            and CARD_TEMPLATE.format(
                asin=asin, body='<h2 class="a-size-mini">Mug</h2>'
            ),
            "search_term": "a+b",
            "fetched_at": datetime(2024, 1, day),
        }
        for page_id, (url_suffix, day, asin) in enumerate(fetches)
    ]
    pages_df = make_input_df(spark, "search_pages", rows)
    results_df, summary = searches.search(pages_df, "a b")
    actual_df = results_df.select("page_no", "asin", "search_term")
    assert collect_rows(actual_df) == [(1, "NEW", "a b"), (3, "THIRD", "a b")]
    assert summary == searches.SearchReport(requests=3, skipped_requests=1, records=2)
    searches.save_search(results_df, str(tmp_path))
    assert_rows(
        searches.read_search_export(spark, str(tmp_path)),
        results_df.drop("page_no", "card_no"),
    )
    assert searches.search(pages_df, "a b", 0)[1] == searches.SearchReport(0, 0, 0)
