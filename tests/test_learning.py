"""Tests for the ML models: independently computed holdout metrics and look-ahead leakage checks."""

import hashlib
import math
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from pricetrail.expected_sql import load_statement
from pricetrail.learning import (
    behaviour,
    categories,
    drop_chance,
    forecast,
    queries,
    resolution,
)
from pricetrail.learning.logistic import LogisticModel
from pricetrail.models.history import daily_prices
from pricetrail.models.queries import stg_products
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import Table
from tests.building import (
    make_input_df,
    read_input_rows,
    make_observation,
    make_staged_df,
    write_inputs,
)
from tests.comparing import (
    assert_rows,
    check_all_data_dirs,
    connect_duckdb,
    collect_rows,
)
from tests.page_tree import expected_records


def load_price_series(data_dir):
    """Return each product's daily prices in date order, and the latest date across products."""
    series = defaultdict(dict)
    for product, day, price in sorted(
        connect_duckdb(data_dir).sql(load_statement("daily_prices")).fetchall()
    ):
        series[product][day] = price
    return series, max(map(max, series.values()), default=date(2024, 1, 1))


def write_inputs_with_later_prices_changed(data_dir, start_date, output_dir):
    rows = read_input_rows(data_dir, "raw_products")
    for index, row in enumerate(rows):
        if row["price"] and (row["scraped_at"] or "") >= str(start_date):
            row["price"] *= 0.5 + index % 3
    return write_inputs(output_dir, raw_products=rows)


def test_forecast_covers_every_product_known_at_cutoff(spark, data_dirs):
    def check(data_dir):
        series, latest_date = load_price_series(data_dir)
        cutoff = latest_date - timedelta(7)
        expected = [
            (
                product,
                day,
                prices[max(d for d in prices if d <= cutoff)],
                prices.get(day),
            )
            for product, prices in series.items()
            if min(prices) <= cutoff
            for day in (latest_date - timedelta(offset) for offset in range(7))
        ]
        forecast_df = queries.price_forecast(spark, data_dir)
        assert_rows(forecast_df.drop("predicted_price"), expected)
        assert all(0 < row[-1] < math.inf for row in collect_rows(forecast_df))

    check_all_data_dirs(spark, data_dirs, check)


def test_forecast_outperforms_last_price_baseline(spark, medium_dir):
    forecast_df = queries.price_forecast(spark, medium_dir)
    baseline, actual, predicted = np.log(
        [row[2:] for row in collect_rows(forecast_df) if row[3]]
    ).T
    metrics = forecast.evaluate_forecast(forecast_df)
    assert metrics.error == pytest.approx(np.abs(predicted - actual).mean())
    assert metrics.last_price_error == pytest.approx(np.abs(baseline - actual).mean())
    assert metrics.error < 0.9 * metrics.last_price_error


def test_forecast_ignores_prices_after_cutoff(spark, small_dir, tmp_path):
    after_cutoff = load_price_series(small_dir)[1] - timedelta(6)
    modified_dir = write_inputs_with_later_prices_changed(
        small_dir, after_cutoff, tmp_path
    )
    forecast_dfs = (
        queries.price_forecast(spark, path) for path in (small_dir, modified_dir)
    )
    assert_rows(*(df.drop("actual_price") for df in forecast_dfs))


def test_drop_predictions_cover_last_two_weeks(spark, data_dirs):
    def check(data_dir):
        series, latest_date = load_price_series(data_dir)
        expected = [
            (product, day, prices[day] < prices[prev_day])
            for product, prices in series.items()
            for prev_day, day in pairwise(prices)
            if (latest_date - day).days < 14
        ]
        scored_df = queries.price_drop_prediction(spark, data_dir)
        assert_rows(scored_df.drop("drop_probability"), expected)
        assert all(0 <= row[-1] <= 1 for row in collect_rows(scored_df))

    check_all_data_dirs(spark, data_dirs, check)


def test_drop_model_outperforms_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    daily_df = daily_prices(stg_products(spark, medium_dir))
    model_table = Table(spark, str(tmp_path))
    scored_df, metrics = drop_chance.train_and_score(daily_df, model_table)
    labels, probs = (
        np.array(column)
        for column in list(zip(*collect_rows(scored_df), strict=True))[2:]
    )
    auc = np.mean(np.sign(probs[labels][:, None] - probs[~labels]) + 1) / 2
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3) and auc > 0.78
    assert metrics.squared_error == pytest.approx(np.mean((probs - labels) ** 2))
    assert metrics.squared_error < 0.85 * metrics.constant_squared_error

    rescored_df = drop_chance.score_drops(
        drop_chance.build_drop_examples(daily_df), LogisticModel.load(model_table)
    )
    assert_rows(
        rescored_df.join(scored_df, ["product_id", "price_date"], "left_semi"),
        scored_df,
    )


def test_drop_probability_ignores_same_day_and_future_prices(
    spark, small_dir, tmp_path
):
    day = load_price_series(small_dir)[1] - timedelta(13)
    modified_dir = write_inputs_with_later_prices_changed(small_dir, day, tmp_path)
    scored_dfs = (
        queries.price_drop_prediction(spark, path) for path in (small_dir, modified_dir)
    )
    assert_rows(*(df.where(df.price_date == day).drop("dropped") for df in scored_dfs))


@pytest.mark.parametrize(
    ("earlier", "lowest", "highest"),
    [([9], 0.5, 0.5), ([9, 8], 0.6, 0.7), ([9, 8, 8], 0, 1)],
)
def test_drop_probability_with_few_training_examples(
    spark, tmp_path, earlier, lowest, highest
):
    rows = [
        make_observation(day, float(price))
        for day, price in enumerate(earlier, start=1)
    ]
    daily_df = daily_prices(make_staged_df(spark, *rows, make_observation(30, 1.0)))
    scored_df, _ = drop_chance.train_and_score(daily_df, Table(spark, str(tmp_path)))
    assert lowest <= scored_df.first().drop_probability <= highest


def test_categories_are_predicted_for_all_unseen_texts(spark, data_dirs):
    def check(data_dir):
        labels_by_name = defaultdict(set)
        for row in read_input_rows(data_dir, "tracked_products"):
            if row["product_name"] is not None:
                labels_by_name[row["product_name"]] |= {row["category"]} - {None}
        titles = {row["title"] for row in read_input_rows(data_dir, "scraped_listings")}
        expected = [("listing", title, None) for title in titles]
        training_labels = set()
        for name, labels in labels_by_name.items():
            if not labels:
                expected.append(("unlabelled", name, None))
            elif hashlib.md5(name.encode()).hexdigest() < "3":
                expected.append(("held_out", name, min(labels)))
            else:
                training_labels.add(min(labels))
        predictions_df = queries.category_from_name(spark, data_dir)
        assert_rows(predictions_df.drop("predicted_category"), expected)
        predictions = {(row[1].lower(), row[3]) for row in collect_rows(predictions_df)}
        assert (
            len(predictions) == len(dict(predictions))
            and set(dict(predictions).values()) <= training_labels
        )

    check_all_data_dirs(spark, data_dirs, check)


def test_category_model_meets_holdout_accuracy_threshold(spark, medium_dir, tmp_path):
    predictions_df = queries.category_from_name(spark, medium_dir, str(tmp_path))
    accuracy = np.mean(
        [
            row[2] == row[3]
            for row in collect_rows(predictions_df)
            if row[0] == "held_out"
        ]
    )
    assert (
        categories.evaluate_held_out_accuracy(predictions_df) == pytest.approx(accuracy)
        and accuracy > 0.85
    )
    texts_df = predictions_df.drop("predicted_category")
    assert_rows(
        categories.predict_categories(texts_df, Table(spark, str(tmp_path)).read()),
        predictions_df,
    )


def test_clusters_are_compact_and_converged(spark, medium_dir, small_dir):
    def check(data_dir):
        clustered_df = queries.price_behaviour_clusters(spark, data_dir)
        profiles = (
            connect_duckdb(data_dir)
            .sql(load_statement("product_price_profile"))
            .fetchall()
        )
        assert_rows(
            clustered_df.drop("cluster_no"),
            [
                (p[0], p[4] / (p[1] - 1), p[5] / (p[1] - 1), p[7])
                for p in profiles
                if p[1] >= 10
            ],
        )
        matrix = np.array([row[1:] for row in collect_rows(clustered_df)])
        points = matrix[:, :3]
        cluster_ids = matrix[:, 3].astype(int)
        assert set(cluster_ids) == {0, 1, 2, 3}
        centroids = np.array(
            [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        assert np.allclose(
            [row[2:] for row in behaviour.describe_clusters(clustered_df)], centroids
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.98
        total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
        assert (
            (points - centroids[cluster_ids]) ** 2
        ).sum() <= 0.35 * total_sum_of_squares

    check_all_data_dirs(spark, [medium_dir, small_dir], check)


@pytest.mark.parametrize("distinct", [0, 1, 4, 5])
def test_cluster_count_matches_distinct_points_up_to_k(spark, distinct):
    max_falls = [0.0] * 200 * bool(distinct) + [0.9, 0.901, 0.001, 0.5][
        : max(distinct - 1, 0)
    ]
    schema = "drop_share double, rise_share double, max_fall double"
    points_df = spark.createDataFrame(
        [(0.0, 0.0, max_fall) for max_fall in max_falls], schema
    )
    clustered_df = behaviour.cluster_points(points_df)
    assignments = set(collect_rows(clustered_df.select("max_fall", "cluster_no")))
    assert len(assignments) == distinct
    assert {cluster_id for _, cluster_id in assignments} == set(range(min(distinct, 4)))


def test_every_listing_is_resolved_once(spark, data_dirs):
    def check(data_dir):
        listings = read_input_rows(data_dir, "scraped_listings") + expected_records(
            data_dir
        )
        resolved_df = queries.listing_product_resolution(spark, data_dir)
        assert_rows(
            resolved_df.select("asin"),
            {(row["asin"],) for row in listings if row["asin"]},
        )

    check_all_data_dirs(spark, data_dirs, check)


def test_resolves_listings_with_product_code_removed(spark, medium_dir, tmp_path):
    code_pattern = re.compile(r"[A-Z]{2}\d{5}")
    listings = read_input_rows(medium_dir, "scraped_listings")
    masked_codes = {}
    for row in listings:
        if (
            row["asin"]
            and (code_match := code_pattern.search(row["title"]))
            and code_match[0][-1] in "0123"
        ):
            masked_codes[row["asin"]], row["title"] = code_match[0], code_pattern.sub(
                "", row["title"]
            )
    resolved_df, metrics = resolution.resolve_listings(
        make_input_df(spark, "scraped_listings", listings),
        stg_products(spark, medium_dir),
        read_input(spark, medium_dir, "tracked_products"),
        Table(spark, str(tmp_path)),
    )
    names = pd.read_parquet(
        f"{medium_dir}/tracked_products.parquet"
    ).product_name.dropna()
    num_expected = sum(
        code in set(code_pattern.findall(" ".join(names)))
        for code in masked_codes.values()
    )
    matches = [
        row
        for row in resolved_df.collect()
        if row.asin in masked_codes and row.matched_by == "learned"
    ]
    num_correct = sum(
        masked_codes[row.asin] in row.product_name.upper() for row in matches
    )
    assert (
        num_expected > 50
        and num_correct > 0.9 * len(matches)
        and num_correct > 0.85 * num_expected
    )
    assert metrics.precision > 0.9 and metrics.recall > 0.85


def test_selects_best_match_among_all_name_variants(spark):
    offers = [
        {"price": 9.99 + n // 8, "rating": 3 + n % 8 / 16, "review_count": 50 + 3 * n}
        for n in range(40)
    ]
    products = [
        make_observation(1, product_name=f"Case PC{n:05d}", **o)
        for n, o in enumerate(offers)
    ]
    listings = [
        {"asin": f"{n:05d}", "title": "Case - new", **o} for n, o in enumerate(offers)
    ]
    empty_tracked_df = make_input_df(spark, "tracked_products", [])
    products_df = resolution.build_product_profiles(
        make_staged_df(spark, *products), empty_tracked_df
    )
    listings_df = resolution.build_listing_profiles(
        make_input_df(spark, "scraped_listings", listings), products_df
    )
    pairs_df = resolution.generate_candidate_pairs(listings_df, products_df)
    all_pairs = [
        (listing["asin"], product["product_name"])
        for listing in listings
        for product in products
    ]
    assert_rows(pairs_df.select("asin", "product_name").distinct(), all_pairs)

    model = LogisticModel(
        2.0, {"price_gap": -3.0, "rating_gap": -2.0, "reviews_gap": -1.0}
    )
    matches_df = resolution.predict_matches(pairs_df, model).select(
        "asin", "product_name"
    )
    assert_rows(matches_df, [(f"{n:05d}", f"Case PC{n:05d}") for n in range(40)])


def test_match_by_code_requires_unambiguous_product_code(spark):
    names = [
        "Acme Phone 128GB QS50063 USB30",
        "Zeta Stick 128GB ZT11111 USB30",
        "Lamp 1000W",
    ]
    titles = [
        names[1],
        "Stick USB30",
        "Heater 1000W",
        "QS50063 or ZT11111",
        "XX999 fits QS50063",
    ]
    staged_df = make_staged_df(
        spark, *(make_observation(1, 12.0, product_name=name) for name in names)
    )
    listings_df = make_input_df(
        spark, "scraped_listings", [{"asin": text, "title": text} for text in titles]
    )
    products_df = resolution.build_product_profiles(
        staged_df, make_input_df(spark, "tracked_products", [])
    )
    matches_df = resolution.match_by_code(
        resolution.build_listing_profiles(listings_df, products_df), products_df
    )
    assert_rows(matches_df.select("title", "product_name"), [(names[1], names[1])])
