"""Tests for staging, the price history and the published views, using hand-written rows."""

import math
import os
from datetime import date, datetime
from uuid import uuid4

import pytest

from pricetrail.errors import MissingSourceError, PricetrailError, SchemaMismatchError
from pricetrail.models import views
from pricetrail.models.history import (
    compare_days,
    aggregate_daily_totals,
    build_price_history,
)
from pricetrail.models.queries import product_price_history, stg_products
from pricetrail.models.staging import stage_observations
from pricetrail.session import with_defaults
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from tests.building import make_input_df, make_observation, make_staged_df
from tests.comparing import assert_rows, collect_rows


def collect_price_changes(spark, *rows):
    history_df = build_price_history(make_staged_df(spark, *rows))
    sorted_df = history_df.orderBy(
        history_df.price_date.asc_nulls_last(), "product_name"
    )
    return collect_rows(
        sorted_df.select("avg_price", "prev_price", "price_change", "price_trend")
    )


def test_staging_computes_discount_pct(spark):
    cases = [(80.0, 67.86), (100.0, 110.0)]
    cases += [(0.0, 5.0), (None, 5.0), (10.0, math.nan), (math.inf, 1.0)]
    staged_df = make_staged_df(
        spark, *(make_observation(1, price, base_price=base) for base, price in cases)
    )
    assert [row.discount_pct for row in staged_df.collect()] == [
        15.18,
        -10.0,
        None,
        None,
        None,
        None,
    ]


def test_timestamps_are_timezone_naive(spark):
    # The first timestamp falls in a DST gap in the session time zone.
    timestamps = ["2024-03-10 02:30:00", "2024-02-29T23:59:59.5", "2024-01-01"]
    staged_df = make_staged_df(
        spark, *(make_observation(1, 1.0, scraped_at=text) for text in timestamps)
    )
    assert collect_rows(staged_df.select("scraped_at")) == [
        (datetime.fromisoformat(t),) for t in timestamps
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "text", ["pending", "2024-02-30", "2024", "2024-01-01 10:00:00Z", ""]
)
def test_staging_fails_on_invalid_timestamp(spark, text, ansi):
    with with_defaults(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            Exception, match=f"scraped_at is not a readable time: {text}"
        ):
            make_staged_df(spark, make_observation(1, 1.0, scraped_at=text)).collect()


def test_staging_fails_on_missing_source_or_column(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="raw_products"):
        stg_products(spark, str(tmp_path))
    raw_df = make_input_df(spark, "raw_products", [make_observation(1, 1.0)])
    raw_df.drop("rating").write.parquet(f"{tmp_path}/raw_products.parquet")
    with pytest.raises(SchemaMismatchError, match="lacks the columns rating"):
        stg_products(spark, str(tmp_path))


def test_price_change_uses_previous_observed_day(spark):
    prices = [(1, 10.0), (5, 7.0), (5, 9.0), (6, 9.0), (7, None), (8, 1.0), (None, 0.5)]
    assert collect_price_changes(
        spark, *(make_observation(*entry) for entry in prices)
    ) == [
        (10.0, None, None, "NO_CHANGE"),
        (8.0, 10.0, -2.0, "PRICE_DROP"),
        (9.0, 8.0, 1.0, "PRICE_INCREASE"),
        (None, 9.0, None, "NO_CHANGE"),
        (1.0, None, None, "NO_CHANGE"),
        (0.5, 1.0, -0.5, "PRICE_DROP"),
    ]


def test_equal_averages_have_no_floating_point_drift(spark):
    prices = [(1, 0.1), (1, 0.2), (1, 0.3), (2, 0.2), *[(3, 0.2)] * 7]
    assert (
        collect_price_changes(spark, *(make_observation(*entry) for entry in prices))[
            1:
        ]
        == [(0.2, 0.2, 0.0, "NO_CHANGE")] * 2
    )


def test_averages_stay_exact_over_billions_of_observations(spark):
    rows = [
        make_observation(1, 179.99),
        make_observation(2, 179.99),
        make_observation(3, 169.99),
    ]
    totals_df = aggregate_daily_totals(make_staged_df(spark, *rows))
    multiplier = "(30000000007 + day(price_date))"
    scaled_df = totals_df.selectExpr(
        "* EXCEPT (price_units, price_count)",
        f"price_units * {multiplier} AS price_units",
        f"price_count * {multiplier} AS price_count",
    )
    changes_df = (
        compare_days(scaled_df)
        .orderBy("price_date")
        .select("avg_price", "price_change")
    )
    assert collect_rows(changes_df) == [(179.99, None), (179.99, 0.0), (169.99, -10.0)]


def test_prev_price_follows_date_and_name_order_within_product_id(spark):
    names = sorted(
        f"{prefix}{n:02d}" for prefix in ("", "ab", "abc", "abd") for n in range(12)
    )
    rows = [
        make_observation(day, day * 100.0 + index, product_id=None, product_name=name)
        for day in (1, 2)
        for index, name in enumerate(names)
    ]
    changes = collect_price_changes(spark, *reversed(rows))
    assert [prev_price for _, prev_price, _, _ in changes] == [
        None,
        *(row["price"] for row in rows[:-1]),
    ]


def test_history_is_independent_of_partitioning(spark, small_dir):
    staged_df = stg_products(spark, small_dir)
    assert set(collect_rows(build_price_history(staged_df))) == set(
        collect_rows(build_price_history(staged_df.repartition(7)))
    )


@pytest.fixture
def database(spark, tmp_path):
    name = f"models_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


def test_views_reflect_reloaded_source(spark, database, odd_dir, tmp_path):
    # The catalog would resolve a relative path against its own directory.
    raw_table = Table(spark, os.path.relpath(tmp_path / "shop's raw data"))
    raw_table.replace(make_input_df(spark, "raw_products", [make_observation(1, 5.0)]))
    views.register_source(raw_table, database)
    views.publish_models(spark, database)
    views.publish_models(spark, database)
    history_view = f"{database}.{views.HISTORY_VIEW}"
    assert collect_rows(spark.table(history_view).select("price_date")) == [
        (date(2024, 1, 1),)
    ]

    raw_table.replace(read_input(spark, odd_dir, "raw_products"))
    assert_rows(spark.table(history_view), product_price_history(spark, odd_dir))
    assert_rows(
        spark.table(f"{database}.{views.STAGING_VIEW}"),
        stage_observations(raw_table.read()),
    )


def test_publish_models_fails_on_missing_source(spark, database):
    with pytest.raises(MissingSourceError, match=f"{database}.raw_products"):
        views.publish_models(spark, database)


def test_query_models_exposes_staging_and_history(spark):
    rows = [
        make_observation(1, 5.0),
        make_observation(1, 7.0),
        make_observation(2, 3.0),
    ]
    raw_df = make_input_df(spark, "raw_products", rows)
    query = """
        WITH seen AS (SELECT count(*) AS n FROM stg_products)
        SELECT avg_price, (SELECT n FROM seen) FROM product_price_history ORDER BY avg_price;
    """
    assert collect_rows(views.query_models(stage_observations(raw_df), query)) == [
        (3.0, 3),
        (6.0, 3),
    ]
    assert not spark.catalog.tableExists(views.HISTORY_VIEW)


@pytest.mark.parametrize(
    "text",
    ["DROP VIEW stg_products", "INSERT INTO t SELECT 1", "SELECT 1); DROP TABLE t; --"],
)
def test_query_models_rejects_non_query_statements(spark, text):
    with pytest.raises(PricetrailError, match="single SQL query"):
        views.query_models(make_staged_df(spark), text)
