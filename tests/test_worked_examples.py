"""Tests for reports, using small inputs and hand-computed expected rows."""

from datetime import date

from pricetrail.analytics.categories import compute_weekday_effects
from pricetrail.analytics.deals import audit_discount_claims
from pricetrail.catalog.queries import product_versions_snapshot, stitched_price_history
from pricetrail.dashboard.panels import category_stats, key_figures
from pricetrail.marketplace.matching import find_duplicate_groups
from pricetrail.models.history import build_price_history
from pricetrail.plans.queries import price_history_sorted_export
from pricetrail.quality.queries import model_data_tests, plausible_price_drops
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import get_current_folder
from tests.building import make_input_df, make_observation, make_staged_df, write_inputs
from tests.comparing import assert_rows


def test_discount_claims(spark):
    rows = [
        make_observation(1, 100.0),
        make_observation(1, 80.0, scraped_at="2024-02-25"),
        make_observation(1, 70.0, scraped_at="2024-02-26"),
        make_observation(1, 75.0, scraped_at="2024-02-27", base_price=120.0),
        make_observation(1, 100.0, source="never on sale"),
    ]
    expected = [("shop", 3, 1, 1, 1), ("never on sale", 0, 0, 0, 0)]
    assert_rows(audit_discount_claims(make_staged_df(spark, *rows)), expected)


def test_weekday_effects(spark):
    # Monday and Tuesday have a geometric mean of 6. The next Monday has no other day to compare with.
    staged_df = make_staged_df(
        spark,
        make_observation(1, 4.0),
        make_observation(2, 9.0),
        make_observation(8, 50.0),
    )
    assert_rows(
        compute_weekday_effects(staged_df),
        [("Kettles", 1, 1, -100 / 3), ("Kettles", 2, 1, 50.0)],
    )


def test_plausible_drops_ignore_placeholder_price(spark, tmp_path):
    rows = [
        make_observation(day, price)
        for day, price in enumerate([10.0, 9999.99, 8.0], start=1)
    ]
    drops_df = plausible_price_drops(spark, write_inputs(tmp_path, raw_products=rows))
    assert_rows(
        drops_df.select("price_date", "price_change"), [(date(2024, 1, 3), -2.0)]
    )


def test_duplicate_listings(spark):
    titles = {
        "A": "a b c d e f g h i",
        "B": "I H G F E D C B A new",
        "C": "a b",
        "D": "--",
    }
    listings_df = make_input_df(
        spark,
        "scraped_listings",
        [{"asin": asin, "title": titles[asin]} for asin in titles],
    )
    groups_df = find_duplicate_groups(listings_df).select(
        "asin", "group_asin", "group_size"
    )
    assert_rows(groups_df, [("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("D", "D", 1)])


def test_extreme_prices_are_averaged_without_overflow(spark):
    rows = [
        make_observation(1, 3e40),
        make_observation(1, 1e40),
        make_observation(2, 1e27),
        make_observation(3, 5.0),
    ]
    history_df = build_price_history(
        make_staged_df(spark, *rows, make_observation(4, 5.0))
    )
    expected_changes = [(2e40, None), (1e27, 1e27 - 2e40), (5.0, -1e27), (5.0, 0.0)]
    assert_rows(history_df.select("avg_price", "price_change"), expected_changes)
    assert_rows(category_stats(history_df), [("Kettles", 5e39, 5.0, 3e40, 1)])
    avg_drop_exprs = ("avg_price_drop", "double(substring(avg_price_drop_text, 2))")
    assert_rows(key_figures(history_df).selectExpr(*avg_drop_exprs), [(1e40, 1e40)])


def test_data_tests_persist_failing_rows(spark, tmp_path):
    rows = [
        make_observation(1, 5.0),
        make_observation(2, 6.0),
        make_observation(2, 7.0, product_name="Renamed"),
    ]
    model_data_tests(
        spark, write_inputs(tmp_path, raw_products=rows), f"{tmp_path}/out"
    )
    for model, price_col in (("staging", "price"), ("history", "avg_price")):
        failures_df = Table(spark, f"{tmp_path}/out/{model}_failures").read()
        assert_rows(failures_df.select(price_col), [(6.0,), (7.0,)])


def test_stitched_history_persists_id_mapping(spark, tmp_path):
    rows = [
        make_observation(1, 5.0, product_id="old"),
        make_observation(2, 4.0, product_id="new"),
    ]
    data_dir = write_inputs(tmp_path, raw_products=rows)
    history_df = stitched_price_history(spark, data_dir, data_dir)
    assert_rows(
        history_df.select("group_id", "price_change"), [("new", None), ("new", -1.0)]
    )
    assert_rows(
        Table(spark, f"{tmp_path}/groups").read(),
        [("new", "new", 2), ("old", "new", 2)],
    )


def test_rerun_replaces_snapshots_and_exports(spark, tmp_path):
    for row in (make_observation(1, 5.0), make_observation(3, 4.0, base_price=90.0)):
        data_dir = write_inputs(tmp_path, raw_products=[row])
        versions_df = product_versions_snapshot(spark, data_dir, f"{tmp_path}/versions")
        price_history_sorted_export(spark, data_dir, f"{tmp_path}/export")
    jan_1, jan_3 = date(2024, 1, 1), date(2024, 1, 3)
    assert_rows(
        versions_df.select("version_no", "base_price", "valid_from", "valid_to"),
        [(1, 100.0, jan_1, jan_3), (2, 90.0, jan_3, None)],
    )
    exported_df = spark.read.parquet(
        f"{get_current_folder(spark, f'{tmp_path}/export')}/by_product"
    )
    assert_rows(exported_df.select("price_date"), [(jan_1,), (jan_3,)])
