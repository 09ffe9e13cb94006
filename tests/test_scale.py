"""Scalability tests for physical plan properties that small datasets would not reveal."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from pricetrail.analytics import queries as analytics
from pricetrail.crawl import searches
from pricetrail.crawl.cards import extract_cards, records
from pricetrail.crawl.markup import find_cards
from pricetrail.dashboard import queries as dashboard
from pricetrail.dashboard.series import get_ordered_series, get_selection_series
from pricetrail.feed.records import validate_records
from pricetrail.models.history import (
    COMPARISON_STEPS,
    add_columns,
    daily_prices,
    aggregate_daily_totals,
)
from pricetrail.models.queries import product_price_history, stg_products
from pricetrail.operators.joins import (
    join_null_safe,
    bloom_might_contain,
    add_group_aggregates,
    semi_join_null_safe,
)
from pricetrail.plans.corrections import sync_history
from pricetrail.plans.intakes import Tracker
from pricetrail.session import with_defaults
from pricetrail.sources.csv_files import csv_lines, read_text_lines
from pricetrail.sources.inputs import read_input
from tests.building import CSV_HEADER, make_input_df, make_observation, make_staged_df
from tests.odd_tables import CARD_TEMPLATE


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def corrupt_other_buckets(spark, root_dir, product_id):
    (product_bucket,) = spark.sql("SELECT pmod(xxhash64(?), 16)", [product_id]).first()
    other_files = [
        f
        for f in root_dir.glob("**/_bucket=*/*.parquet")
        if f.parent.name != f"_bucket={product_bucket}"
    ]
    assert len(other_files) >= 15
    for file in other_files:
        file.write_bytes(b"corrupted on purpose, so that opening it fails")


def test_staging_and_extraction_do_not_shuffle(spark, small_dir):
    assert count_shuffles(stg_products(spark, small_dir)) == 0
    extracted_df = records(extract_cards(read_input(spark, small_dir, "search_pages")))
    assert count_shuffles(extracted_df) == 0
    assert get_executed_plan(extracted_df).count("ArrowEvalPython") == 1


def test_feed_read_does_not_shuffle(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(f'{CSV_HEADER}\nA,"two\nlines"')
    with csv_lines(read_text_lines(spark.read, str(tmp_path))) as (lines_df, headers):
        assert count_shuffles(validate_records(lines_df, headers)) == 0


def test_single_line_feed_records_are_parsed_in_jvm(spark, tmp_path):
    # The last two records are deliberately malformed, ordered so their quotes cannot pair up.
    lines = [CSV_HEADER, 'A,"quoted, name"', 'B,Monitor 34"', 'C,"never closed']
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    with csv_lines(read_text_lines(spark.read, str(tmp_path))) as (lines_df, headers):
        validated_df = validate_records(lines_df, headers)
        assert "MapInArrow" not in get_executed_plan(validated_df)
        assert [row.reason for row in validated_df.collect()] == [
            None,
            "malformed",
            "malformed",
        ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    product_plan = get_executed_plan(
        product_price_history(spark, small_dir).filter("product_id = 'X'")
    )
    assert "EqualTo(product_id,X)" in product_plan
    assert "base_price" not in product_plan and "review_count" not in product_plan
    daily_plan = get_executed_plan(daily_prices(stg_products(spark, small_dir)))
    assert "IsNotNull(scraped_at)" in daily_plan and daily_plan.count("RLIKE") == 1


def test_reports_without_price_change_columns_skip_windows(spark, small_dir):
    assert "Window" not in get_executed_plan(
        dashboard.category_price_stats(spark, small_dir)
    )
    series_plan = get_executed_plan(dashboard.default_price_series(spark, small_dir))
    assert "Window" not in series_plan and "In(product_name" in series_plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.latest_product_prices,
        analytics.best_current_discounts,
        analytics.price_drops_today,
        analytics.weekly_top_drops_per_category,
    ],
)
def test_window_group_limits_apply_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_dir))
    )


def test_biggest_price_drops_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(dashboard.biggest_price_drops(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_placeholder_id_does_not_skew_history_window_partitions(spark):
    observations_df = spark.range(60_000).selectExpr(
        "'UNKNOWN' AS product_id",
        "string(id + 100000) AS product_name",
        "'any' AS category",
        "1D AS price",
        "1D AS rating",
        "TIMESTAMP_NTZ'2024-01-01' AS scraped_at",
    )
    comparison_df = add_columns(
        aggregate_daily_totals(observations_df), COMPARISON_STEPS
    )
    for partition_col in ("_name_start", "_apart"):
        assert (
            comparison_df.groupBy(partition_col).count().agg(F.max("count")).first()[0]
            <= 1_000
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: add_group_aggregates(df, ["key"], F.min("id").alias("least")),
        lambda df: semi_join_null_safe(df, df.filter("id % 2 = 0"), ["key"]),
        lambda df: (
            join_null_safe(df, df.groupBy("key").count(), ["key"]).groupBy("key").sum()
        ),
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, join):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with with_defaults(spark, skew_join_conf):
        df = spark.range(30_000, numPartitions=8)
        joined_df = join(df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "id"))
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_worker_code_runs_without_library_installed(tmp_path):
    page = CARD_TEMPLATE.format(asin="L1", body="")
    script = (
        f"import pickle, sys; print(pickle.load(sys.stdin.buffer)([{page!r}])[0][0][0])"
    )
    import_blocker = "import sys; sys.modules['pricetrail'] = None; "
    command = [sys.executable, "-c", import_blocker + script]
    pickled_func = cloudpickle.dumps(find_cards)
    assert (
        subprocess.check_output(command, input=pickled_func, cwd=tmp_path).strip()
        == b"L1"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(50_000).selectExpr("nullif(id, 0) AS value")
    members_df = values_df.filter("value % 10 = 0 OR value IS NULL")
    assert (
        members_df.filter(bloom_might_contain(F.col("value"), members_df)).count()
        == 5_000
    )
    assert (
        values_df.filter(bloom_might_contain(F.col("value"), members_df)).count()
        < 6_000
    )
    assert (
        values_df.filter(
            ~bloom_might_contain(F.col("value"), members_df.limit(0))
        ).count()
        == 50_000
    )


def test_search_export_does_not_shuffle_pages(spark, small_dir, tmp_path, monkeypatch):
    def assert_no_join_and_extract(pages_df):
        assert "Join" not in get_executed_plan(pages_df)
        return extract_cards(pages_df)

    monkeypatch.setattr(searches, "extract_cards", assert_no_join_and_extract)
    input_dfs = (
        read_input(spark, small_dir, name) for name in ("search_terms", "search_pages")
    )
    with with_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert searches.export_searches(*input_dfs, str(tmp_path)).records > 0


def test_many_unclosed_tags_do_not_change_parsed_record():
    heading = '<h2 class="a-size-mini">Mug</h2>'
    pages = (
        CARD_TEMPLATE.format(asin="L1", body=noise + heading)
        for noise in ("", "<a></i>" * 100_000)
    )
    clean_cards, noisy_cards = find_cards(pages)
    assert noisy_cards == clean_cards and clean_cards[0][:2] == ("L1", "Mug")


def test_distant_unmatched_quotes_do_not_merge_intervening_lines(spark, tmp_path):
    # The first and last records are deliberately malformed.
    lines = [
        CSV_HEADER,
        'A,"never closed',
        *['B,"quoted, name"'] * 2_000,
        'C,Monitor 34"',
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        with csv_lines(read_text_lines(spark.read, str(tmp_path))) as (lines_df, _):
            rows_per_task = [
                n for _, n in lines_df.groupBy(F.spark_partition_id()).count().collect()
            ]
    assert sum(rows_per_task) == len(lines) and max(rows_per_task) < 200


def test_join_on_skewed_product_name_spans_multiple_tasks(spark):
    history_df = spark.range(2_000).selectExpr(
        "'Mug' AS product_name",
        "'M' AS product_id",
        "'any' AS category",
        "date_from_unix_date(int(id)) AS price_date",
        "1D AS avg_price",
    )
    selections_df = spark.range(3_000).selectExpr(
        "id AS selection_id", "NULL AS selected_at", "array('Mug') AS product_names"
    )
    with with_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        points_df = get_selection_series(history_df, selections_df).select(
            F.spark_partition_id().alias("task")
        )
        rows_per_task = [n for _, n in points_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == 6_000_000 and max(rows_per_task) < 4_500_000


def test_single_product_correction_reads_only_its_buckets(spark, tmp_path):
    tracker = Tracker(spark, str(tmp_path))
    tracker.load(
        make_staged_df(
            spark, *(make_observation(1, 9.0, product_id=str(n)) for n in range(200))
        )
    )
    sync_history(tracker.observations, tracker.history)
    initial_state = tracker.history.state()
    corrupt_other_buckets(spark, tmp_path, "7")
    update = make_observation(1, 5.0, product_id="7", batch_no=1, update_id=1)
    tracker.take_updates(make_input_df(spark, "product_updates", [update]))
    sync_history(tracker.observations, tracker.history)
    assert [
        row.max_price for row in tracker.history.written_since(initial_state).collect()
    ] == [5.0]


def test_product_name_and_search_term_filters_are_pushed_down(
    spark, small_dir, monkeypatch
):
    def assert_pushdown_and_extract(pages_df):
        assert (
            "StringStartsWith(url,https://shop.example/s?k=red+mug&page=)"
            in get_executed_plan(pages_df)
        )
        return extract_cards(pages_df)

    monkeypatch.setattr(searches, "extract_cards", assert_pushdown_and_extract)
    with with_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        series_df = get_ordered_series(
            product_price_history(spark, small_dir), ["Mug", "Jug"]
        )
        assert "In(product_name" in get_executed_plan(series_df)
        searches.search(read_input(spark, small_dir, "search_pages"), "red mug")
