"""Test card extraction and crawl reports against a brute-force reference parser."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetrail.crawl import cards, queries, searches
from pricetrail.crawl.markup import CARD_FIELDS, find_cards
from pricetrail.expected_sql import load_statement
from pricetrail.plans.queries import pages_to_price_history
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from pricetrail.streaming.queries import stream_latest_listings
from tests.building import make_input_df, read_input_rows, write_inputs
from tests.comparing import (
    assert_dicts,
    assert_matches_sql,
    assert_rows,
    check_all_data_dirs,
    connect_duckdb,
)
from tests.odd_tables import CARD_TEMPLATE, CARD_FRAGMENTS
from tests.page_tree import expected_cards, expected_listing_states, expected_records


def test_records(spark, data_dirs, medium_dir):
    check_all_data_dirs(
        spark,
        [*data_dirs, medium_dir],
        lambda data_dir: assert_dicts(
            queries.scrape_product_records(spark, data_dir), expected_records(data_dir)
        ),
    )


def test_quarantine(spark, data_dirs):
    def check(data_dir):
        rejects = [card for card in expected_cards(data_dir) if card["reason"]]
        quarantine_df = queries.card_quarantine(spark, data_dir)
        assert_dicts(quarantine_df, rejects)
        assert Counter(cards.report_rejects(quarantine_df)) == Counter(
            card["reason"] for card in rejects
        )

    check_all_data_dirs(spark, data_dirs, check)


def test_daily_yield(spark, data_dirs):
    def check(data_dir):
        cards_by_day = defaultdict(list)
        for card in expected_cards(data_dir):
            cards_by_day[card["fetched_at"].date()].append(card)
        expected = []
        for day, day_cards in cards_by_day.items():
            reason_counts = Counter(card["reason"] for card in day_cards)
            outcome_counts = [
                reason_counts[reason] for reason in (None, "no_id", "no_title")
            ]
            page_count = len({card["page_id"] for card in day_cards})
            page_metrics = [
                page_count,
                reason_counts["fetch_failed"],
                reason_counts["no_cards"],
            ]
            non_null_counts = [
                sum(not card["reason"] and card[name] is not None for card in day_cards)
                for name in ("price", "rating", "review_count")
            ]
            expected.append(
                (
                    day,
                    *page_metrics,
                    sum(outcome_counts),
                    *outcome_counts,
                    *non_null_counts,
                )
            )
        assert_rows(queries.scrape_yield_report(spark, data_dir), expected)

    check_all_data_dirs(spark, data_dirs, check)


def test_rank_changes(spark, data_dirs):
    def check(data_dir):
        positions = sorted(
            (
                r["search_term"],
                r["scraped_at"].date(),
                r["page_no"],
                r["card_no"],
                r["asin"],
            )
            for r in expected_records(data_dir)
        )
        expected = []
        rank_counter = Counter()
        previous = {}
        for term, day, asin in dict.fromkeys(
            (term, day, asin) for term, day, _, _, asin in positions
        ):
            rank_counter[term, day] += 1
            rank, (prev_day, prev_rank) = rank_counter[term, day], previous.get(
                (term, asin), (None, None)
            )
            rank_gain = prev_rank and prev_rank - rank
            expected.append((term, day, asin, rank, prev_day, prev_rank, rank_gain))
            previous[term, asin] = day, rank
        assert_rows(queries.search_rank_changes(spark, data_dir), expected)

    check_all_data_dirs(spark, data_dirs, check)


def test_search_export(spark, data_dirs):
    def check(data_dir):
        requests = (
            connect_duckdb(data_dir)
            .sql(load_statement("search_request_urls"))
            .fetchall()
        )
        requested_urls = {url for *_, url in requests}
        pages = [
            p
            for p in read_input_rows(data_dir, "search_pages")
            if p["html"] is not None
        ]
        pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
        latest_page_ids = {
            page["url"]: page["page_id"]
            for page in pages
            if page["url"] in requested_urls
        }
        expected = [
            r
            for r in expected_records(data_dir)
            if r["page_id"] in latest_page_ids.values()
        ]
        assert_dicts(queries.search_run_export(spark, data_dir), expected)

    check_all_data_dirs(spark, data_dirs, check)


def test_search_export_reports_counts_and_overwrites_output(spark, odd_dir, tmp_path):
    assert queries.search_run_export(spark, odd_dir, str(tmp_path)).count() > 0
    terms_df = make_input_df(
        spark, "search_terms", [{"term_id": 1, "search_term": "blocked"}]
    )
    pages_df = read_input(spark, odd_dir, "search_pages")
    report = searches.export_searches(terms_df, pages_df, str(tmp_path))
    assert report == searches.SearchReport(requests=3, skipped_requests=3, records=0)
    assert searches.read_search_export(spark, str(tmp_path)).count() == 0


def test_crawl_backlog_contains_missing_and_failed_urls(spark, odd_dir, tmp_path):
    coverage = queries.crawl_coverage(spark, odd_dir, str(tmp_path)).collect()
    pending = [
        (row.url, row.status) for row in coverage if row.status in ("missing", "failed")
    ]
    assert {status for _, status in pending} == {"missing", "failed"}
    assert_rows(Table(spark, str(tmp_path)).read(), pending)


def test_listing_history(spark, data_dirs, tmp_path):
    sql = f"""
        SELECT product_id AS asin, product_name AS title,
               * EXCLUDE (product_id, product_name, category)
        FROM ({load_statement("daily_history")})
    """

    def check(data_dir):
        observations = [
            dict(
                r,
                product_id=r["asin"],
                product_name=r["title"],
                scraped_at=str(r["scraped_at"]),
            )
            for r in expected_records(data_dir)
        ]
        raw_dir = write_inputs(
            tmp_path / str(data_dirs.index(data_dir)), raw_products=observations
        )
        assert_matches_sql(pages_to_price_history(spark, data_dir), sql, raw_dir)

    check_all_data_dirs(spark, data_dirs, check)


def test_listing_states(spark, data_dirs):
    check_all_data_dirs(
        spark,
        data_dirs,
        lambda data_dir: assert_dicts(
            stream_latest_listings(spark, data_dir), expected_listing_states(data_dir)
        ),
    )


# Intentionally malformed HTML.
MALFORMED_HTML_FRAGMENTS = [
    *"< > </ <!-- <script> \" =' &# </div> <div \0".split(),
    "&#" + "9" * 5000,
]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *MALFORMED_HTML_FRAGMENTS,
                *CARD_FRAGMENTS,
                CARD_TEMPLATE.removesuffix("</div>"),
            ]
        )
        | st.text()
    )
)
def test_extraction_handles_arbitrary_html(fragments):
    assert all(
        len(card) == len(CARD_FIELDS) for card in find_cards(["".join(fragments)])[0]
    )


def test_invalid_utf8_byte_becomes_replacement_character(spark):
    html_prefix = CARD_TEMPLATE.format(
        asin="L1", body='<h2 class="a-size-mini">Tea'
    ).removesuffix("</div>")
    pages_df = make_input_df(
        spark, "search_pages", [{"page_id": 1, "html": html_prefix}]
    )
    corrupted_df = pages_df.withColumn(
        "html", F.expr("string(concat(binary(html), X'FF'))")
    )
    titles_df = cards.records(cards.extract_cards(corrupted_df)).select("title")
    assert_rows(titles_df, [("Tea\N{REPLACEMENT CHARACTER}",)])
