"""Test approximate aggregates against exact results, and price levels against a dense OLS fit."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricetrail.analytics import estimates, queries, stores
from pricetrail.errors import NotConvergedError
from pricetrail.models.queries import stg_products
from pricetrail.quality.queries import raw_sample
from pricetrail.sources.tables import Table
from tests.building import read_input_rows, make_observation, make_staged_df
from tests.comparing import assert_rows, check_all_data_dirs, collect_rows


@pytest.fixture(scope="module")
def sketch_dirs(spark, data_dirs, tmp_path_factory):
    """Return data_dirs plus a dataset with too many IDs and prices for any sketch to be exact."""
    high_cardinality_dir = str(tmp_path_factory.mktemp("many"))
    spark.range(120_000, numPartitions=4).selectExpr(
        """CASE WHEN id % 1000 < 330 THEN 'a third'
                WHEN id % 1000 < 340 THEN 'one percent'
                WHEN id % 1000 < 347 THEN 'just too rare'
                ELSE string(id % 70000) END AS product_id""",
        "'name' AS product_name",
        "'all' AS category",
        *(
            f"pmod(hash(id), 1000000) / 100 AS {name}"
            for name in ("price", "base_price", "rating")
        ),
        "id AS review_count",
        "string(date_add(DATE'2024-01-01', pmod(hash(id), 6) * 2)) AS scraped_at",
        "'shop' AS source",
    ).write.parquet(f"{high_cardinality_dir}/raw_products.parquet")
    return [*data_dirs, high_cardinality_dir]


def test_approx_product_counts_are_within_five_percent(spark, sketch_dirs, tmp_path):
    def check(data_dir):
        ids = defaultdict(list)
        staged_df = stg_products(spark, data_dir).select(
            "category", "scraped_at", "product_id"
        )
        for category, scraped_at, product_id in collect_rows(staged_df):
            if scraped_at and product_id is not None:
                ids[category, scraped_at.date()].append(product_id)
        output_dir = f"{tmp_path}/{sketch_dirs.index(data_dir)}"
        actual = collect_rows(
            queries.approx_category_product_counts(spark, data_dir, output_dir)
        )
        assert {row[:2]: row[2] for row in actual} == {
            key: len(v) for key, v in ids.items()
        }
        for category, day, _, *counts in actual:
            for estimate, window_days in zip(counts, (1, 7, math.inf), strict=True):
                daily_ids = [
                    ids[c, d]
                    for c, d in ids
                    if c == category and 0 <= (day - d).days < window_days
                ]
                assert estimate == pytest.approx(
                    len(set().union(*daily_ids)), rel=0.05, abs=2
                )
        assert (
            Table(spark, output_dir).read().filter("length(sketch) > 17000").isEmpty()
        )

    check_all_data_dirs(spark, sketch_dirs, check)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, sketch_dirs):
    def check(data_dir):
        prices = defaultdict(list)
        for row in read_input_rows(data_dir, "raw_products"):
            if row["price"] and 0 < row["price"] < math.inf:
                prices[row["category"]].append(row["price"])
        actual = collect_rows(queries.approx_price_quantiles(spark, data_dir))
        assert {row[0]: row[1] for row in actual} == {
            c: len(v) for c, v in prices.items()
        }
        for category, count, *quantiles in actual:
            sorted_prices = sorted(prices[category])
            tolerance = 0.005 * count + 1
            assert quantiles == sorted(quantiles)
            for value, probability in zip(
                quantiles, estimates.QUANTILES.values(), strict=True
            ):
                min_rank = bisect_left(sorted_prices, value) + 1
                max_rank = bisect_right(sorted_prices, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= probability * count
                    <= max_rank + tolerance
                )

    check_all_data_dirs(spark, sketch_dirs, check)


def test_heavy_hitters_include_frequent_and_exclude_rare_products(spark, sketch_dirs):
    def check(data_dir):
        raw_rows = read_input_rows(data_dir, "raw_products")
        rows = [row for row in raw_rows if row["product_id"] is not None]
        source_totals = Counter(row["source"] for row in rows)
        counts = Counter((row["source"], row["product_id"]) for row in rows)
        actual = collect_rows(queries.approx_most_observed_products(spark, data_dir))
        frequent = {
            key for key, count in counts.items() if count * 100 >= source_totals[key[0]]
        }
        assert frequent <= {row[:2] for row in actual}
        for source, product_id, total, estimate in actual:
            assert (
                total == source_totals[source]
                and counts[source, product_id] >= 0.008 * total
            )
            assert abs(estimate - counts[source, product_id]) <= 0.002 * total

    check_all_data_dirs(spark, sketch_dirs, check)


def test_raw_sample_is_subset_of_input(spark, data_dirs):
    for data_dir in data_dirs:
        input_rows = Counter(
            repr(tuple(row.values()))
            for row in read_input_rows(data_dir, "raw_products")
        )
        sample_rows = Counter(map(repr, collect_rows(raw_sample(spark, data_dir))))
        assert sample_rows <= input_rows and sample_rows.total() == min(
            5, input_rows.total()
        )


def fit_dense_price_levels(staged_df):
    """Fit product and store fixed effects, then centre the store effects per connected component."""
    log_prices = defaultdict(list)
    for product, store, price in collect_rows(
        staged_df.select("product_id", "source", "price")
    ):
        if None not in (product, store, price) and price > 0:
            log_prices[product, store].append(math.log(price))
    if not log_prices:
        return []
    products, store_names = (
        sorted(set(keys)) for keys in zip(*log_prices, strict=True)
    )
    design_matrix = [
        [s == store for s in store_names] + [p == product for p in products]
        for product, store in log_prices
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, float), [np.mean(v) for v in log_prices.values()]
    )[0]
    effects = dict(zip(store_names, coefficients, strict=False))
    components = {store: {store} for store in store_names}
    for product in products:
        merged = set().union(
            *(components[store] for p, store in log_prices if p == product)
        )
        components |= dict.fromkeys(merged, merged)
    product_counts = Counter(store for _, store in log_prices)
    return [
        (
            s,
            product_counts[s],
            100
            * math.exp(
                effects[s] - np.mean([effects[other] for other in components[s]])
            ),
        )
        for s in store_names
    ]


def test_price_levels(spark, data_dirs):
    def check(data_dir):
        expected = fit_dense_price_levels(stg_products(spark, data_dir))
        assert_rows(queries.source_price_levels(spark, data_dir), expected)

    check_all_data_dirs(spark, data_dirs, check)


def test_price_levels_with_chained_disconnected_and_isolated_stores(spark):
    rng = random.Random(4)
    sellers_per_product = ["ab", "bc", "cd", "abc", "xy", "z"] * 4
    rows = [
        make_observation(1, rng.uniform(5, 9) * 10**n, product_id=str(n), source=store)
        for n, sellers in enumerate(sellers_per_product, start=-12)
        for store in sellers
    ]
    staged_df = make_staged_df(spark, *rows)
    assert_rows(stores.fit_price_levels(staged_df), fit_dense_price_levels(staged_df))
    with pytest.raises(NotConvergedError):
        stores.fit_price_levels(staged_df, max_steps=1)


def test_price_levels_with_100_stores(spark):
    rng = random.Random(5)
    rows = [
        make_observation(
            1, rng.uniform(5, 9), product_id=str(product), source=str(store)
        )
        for product in range(20)
        for store in rng.sample(range(100), 90)
    ]
    staged_df = make_staged_df(spark, *rows)
    assert_rows(stores.fit_price_levels(staged_df), fit_dense_price_levels(staged_df))
