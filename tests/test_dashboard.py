"""Test dashboard panel rounding, tie-breaking, column headings and atomic refresh."""

from pricetrail.dashboard import panels, queries
from pricetrail.dashboard.refresh import Dashboard
from pricetrail.models.history import build_price_history
from tests.building import make_observation, make_staged_df, stop_before_publishing
from tests.comparing import assert_rows, collect_rows


def history_of(spark, **prices_by_product):
    rows = [
        make_observation(day, price, product_id=product, product_name=product)
        for product, prices in prices_by_product.items()
        for day, price in enumerate(prices, start=1)
    ]
    return build_price_history(make_staged_df(spark, *rows))


def test_equal_drops_tie_regardless_of_starting_price(spark):
    prices = {f"P{n:02d}": [n * 7.77 + 0.3, n * 7.77 + 0.1] for n in range(12)}
    history_df = history_of(spark, **prices)
    drops_df = panels.biggest_drops(history_df).select(
        "drop_rank", "product_id", "price_change"
    )
    assert sorted(collect_rows(drops_df)) == [
        (n + 1, f"P{n:02d}", -0.2) for n in range(10)
    ]


def test_price_drop_table_rounds_half_to_even(spark):
    history_df = history_of(spark, a=[0.26, 0.125], b=[5.0, 2.675])
    formatted_df = panels.format_drop_table(panels.biggest_drops(history_df))
    assert formatted_df.columns == ["Product", "Date", "Current Price", "Price Drop"]
    assert collect_rows(formatted_df.drop("Date")) == [
        ("b", 2.68, -2.32),
        ("a", 0.12, -0.14),
    ]


def test_key_figures(spark):
    falling_prices_df = history_of(spark, a=[1.0, 0.99], b=[1.0, 0.98])
    assert collect_rows(panels.key_figures(falling_prices_df)) == [
        (2, 2, 0.015, "$0.02", 1)
    ]
    assert collect_rows(panels.key_figures(history_of(spark, a=[1.0, 2.0]))) == [
        (1, 0, None, None, 1)
    ]


def test_category_headings(spark, small_dir):
    stats_df = queries.category_price_stats(spark, small_dir, headings=True)
    assert stats_df.columns == [
        "Category",
        "Avg Price",
        "Lowest",
        "Highest",
        "Products",
    ]


def test_refresh_replaces_panels_atomically(spark, tmp_path):
    path = f"{tmp_path}/dashboard"
    old, new = (Dashboard.of(history_of(spark, a=[9.0, price])) for price in (8.0, 1.0))
    old.publish(path)
    with stop_before_publishing("dashboard", version=2):
        new.publish(path)
    assert_rows(Dashboard.read(spark, path).long_form(), old.long_form())
    new.publish(path)
    assert_rows(Dashboard.read(spark, path).drops, new.drops)
