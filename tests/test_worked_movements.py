"""Tests for time-series reports, using small inputs and hand-computed expected rows.

1 January 2024 is a Monday, and the base price is 100 unless a test overrides it.
"""

from datetime import date, datetime

from pricetrail.analytics import categories, deals, movements
from pricetrail.catalog import coverage
from pricetrail.catalog.identity import build_identity_groups
from pricetrail.dashboard.series import get_prices_as_of_selection
from pricetrail.models.history import daily_prices, build_price_history
from tests.building import make_input_df, make_observation, make_staged_df
from tests.comparing import assert_rows


def january(day: int) -> date:
    return date(2024, 1, day)


def series(prices_by_day: dict[int, float], **overrides) -> list[dict]:
    return [
        make_observation(day, price, **overrides)
        for day, price in prices_by_day.items()
    ]


def test_forward_fills_days_without_valid_price(spark):
    daily_df = daily_prices(make_staged_df(spark, *series({1: 10.0, 2: 0.0, 4: 8.0})))
    expected = [
        (1, 10.0, 0, False),
        (2, 10.0, 1, True),
        (3, 10.0, 2, True),
        (4, 8.0, 0, False),
    ]
    filled_df = movements.forward_fill_prices(daily_df).drop("product_id")
    assert_rows(filled_df, [(january(day), *rest) for day, *rest in expected])


def test_rolling_windows_count_calendar_days(spark):
    daily_df = daily_prices(
        make_staged_df(spark, *series({1: 10.0, 7: 20.0, 8: 60.0, 31: 40.0}))
    )
    assert_rows(
        movements.compute_rolling_stats(daily_df).drop("product_id", "price"),
        [
            (january(1), 10.0, 10.0, 1, None, None),
            (january(7), 15.0, 15.0, 2, 10.0, 10.0),
            (january(8), 40.0, 30.0, 3, 10.0, 20.0),
            (january(31), 40.0, 40.0, 3, 10.0, 60.0),
        ],
    )


def test_record_lows_exclude_ties_and_report_first_date_of_previous_low(spark):
    daily_df = daily_prices(
        make_staged_df(spark, *series({1: 10.0, 2: 12.0, 3: 10.0, 4: 9.0}))
    )
    lows_df = movements.find_record_lows(daily_df).drop("product_id")
    assert_rows(lows_df, [(january(4), 9.0, 10.0, january(1))])


def test_price_profiles(spark):
    rows = series({1: 20.0, 2: 30.0, 3: 10.0}, product_id="A") + series(
        {1: 5.0}, product_id="B"
    )
    assert_rows(
        movements.build_price_profiles(daily_prices(make_staged_df(spark, *rows))),
        [("A", 3, 20.0, 0.5, 1, 1, -5.0, 2 / 3), ("B", 1, 5.0, None, 0, 0, None, 0.0)],
    )


def test_streak_continues_over_unobserved_days(spark):
    history_df = build_price_history(
        make_staged_df(spark, *series({1: 10.0, 2: 9.0, 5: 7.0, 6: 7.0, 7: 8.0}))
    )
    assert_rows(
        movements.trend_streaks(history_df).drop("product_id"),
        [
            (1, "NO_CHANGE", january(1), january(1), 1, None),
            (2, "PRICE_DROP", january(2), january(5), 2, -3.0),
            (3, "NO_CHANGE", january(6), january(6), 1, 0.0),
            (4, "PRICE_INCREASE", january(7), january(7), 1, 1.0),
        ],
    )


def test_weekly_reviews_use_last_valid_review_count(spark):
    reviews = [(1, 12, 4.0), (6, 11, 5.0), (7, -1, 1.0), (15, 20, 3.0)]
    rows = [
        make_observation(day, 1.0, review_count=count, rating=rating)
        for day, count, rating in reviews
    ]
    assert_rows(
        movements.aggregate_weekly_reviews(make_staged_df(spark, *rows)).drop(
            "product_id"
        ),
        [(january(1), 11, 4.5, None, None), (january(15), 20, 3.0, 9, 2)],
    )


def test_price_index_excludes_product_on_its_first_day(spark):
    rows = [
        *series({1: 10.0, 2: 5.0, 3: 10.0}, product_id="A"),
        *series({2: 100.0, 3: 800.0}, product_id="B"),
    ]
    assert_rows(
        categories.price_index(make_staged_df(spark, *rows)).drop("category"),
        [
            (january(1), 0, 1.0, 100.0),
            (january(2), 1, 0.5, 50.0),
            (january(3), 2, 4.0, 200.0),
        ],
    )


def test_discount_rollup_distinguishes_null_source_from_subtotal(spark):
    staged_df = make_staged_df(
        spark, make_observation(1, 70.0), make_observation(2, 110.0, source=None)
    )
    assert_rows(
        categories.aggregate_discounts(staged_df),
        [
            ("month", "Kettles", "shop", january(1), 1, 1, 30.0, 30.0),
            ("month", "Kettles", None, january(1), 1, 0, -10.0, -10.0),
            ("source", "Kettles", "shop", None, 1, 1, 30.0, 30.0),
            ("source", "Kettles", None, None, 1, 0, -10.0, -10.0),
            ("category", "Kettles", None, None, 2, 1, 10.0, 30.0),
            ("total", None, None, None, 2, 1, 10.0, 30.0),
        ],
    )


def test_top_discounts_are_current_and_drops_use_latest_date(spark):
    staged_df = make_staged_df(
        spark,
        *series({3: 10.0}, product_id="stale"),
        *series({4: 80.0}, product_id="week old"),
        *series({8: 20.0, 9: 100.0}, product_id="ended"),
        *series({2: 80.0, 10: 60.0}, product_id="today"),
    )
    top_discounts_df = deals.get_top_discounts(staged_df).select(
        "deal_rank", "product_id", "discount_pct"
    )
    assert_rows(top_discounts_df, [(1, "today", 40.0), (2, "week old", 20.0)])
    drops_df = deals.get_latest_drops(staged_df).select(
        "product_id", "price_change", "drop_pct"
    )
    assert_rows(drops_df, [("today", -20.0, 25.0)])


def test_date_spine_covers_every_tracked_product_and_day(spark):
    tracked_products = [
        {"product_name": name, "category": "Kettles"}
        for name in ("Kettle", "Urn", None)
    ]
    staged_df = make_staged_df(
        spark, *(make_observation(day, 1.0) for day in (1, 3, 3))
    )
    spine_df = coverage.build_date_spine(
        make_input_df(spark, "tracked_products", tracked_products * 2),
        staged_df,
        days=2,
    )
    assert_rows(
        spine_df.drop("category"),
        [
            ("Kettle", january(2), 0, 0),
            ("Kettle", january(3), 1, 2),
            ("Urn", january(2), 0, 0),
            ("Urn", january(3), 1, 0),
        ],
    )


def test_product_no_longer_observed_has_open_ended_gap(spark):
    rows = series({1: 1.0, 2: 1.0, 5: 1.0}, product_id="A") + series(
        {4: 1.0}, product_id="B"
    )
    assert_rows(
        coverage.find_date_gaps(make_staged_df(spark, *rows)),
        [
            ("A", january(3), january(4), 2, False),
            ("B", january(5), january(5), 1, True),
        ],
    )


def test_name_reconciliation_normalizes_case_and_whitespace(spark):
    tracked_products = [
        {"product_name": name} for name in (" KETTLE", "kettle", "Urn", " ")
    ]
    rows = [make_observation(1, 1.0), make_observation(2, 1.0, product_id="B")]
    staged_df = make_staged_df(
        spark, *rows, make_observation(3, 1.0, product_name="Mug")
    )
    assert_rows(
        coverage.reconcile_names(
            make_input_df(spark, "tracked_products", tracked_products), staged_df
        ),
        [
            ("kettle", "observed", 2, 2, 2, datetime(2024, 1, 2, 10)),
            ("urn", "never_observed", 1, 0, 0, None),
            ("mug", "untracked", 0, 1, 1, datetime(2024, 1, 3, 10)),
        ],
    )


def test_identity_groups_link_transitively_on_non_empty_names(spark):
    id_name_pairs = [
        ("C", "old"),
        ("B", "old"),
        ("B", "new"),
        ("A", "new"),
        ("A", ""),
        ("D", ""),
    ]
    rows = [
        make_observation(1, 1.0, product_id=product_id, product_name=name)
        for product_id, name in id_name_pairs
    ]
    expected = [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    assert_rows(build_identity_groups(make_staged_df(spark, *rows)), expected)


def test_as_of_lookup_returns_latest_price_at_or_before_selection_time(spark):
    first_scraped_at = datetime(2024, 1, 1, 10)
    second_scraped_at = datetime(2024, 1, 2, 10)
    selection_times = [
        datetime(2024, 1, 1, 9),
        datetime(2024, 1, 2, 9, 59, 59),
        second_scraped_at,
    ]
    selections = [
        {
            "selection_id": selection_id,
            "selected_at": selected_at,
            "product_names": ["Kettle", "Kettle"],
        }
        for selection_id, selected_at in enumerate(selection_times)
    ]
    staged_df = make_staged_df(
        spark,
        *series({1: 10.0, 2: 8.0, 3: 7.0}),
        make_observation(2, 9.0, source="dearer"),
    )
    prices_df = get_prices_as_of_selection(
        staged_df, make_input_df(spark, "product_selections", selections)
    )
    assert_rows(
        prices_df.drop("product_name"),
        [
            (0, None, None, 7.0, None),
            (1, first_scraped_at, 10.0, 7.0, -3.0),
            (2, second_scraped_at, 8.0, 7.0, -1.0),
        ],
    )
