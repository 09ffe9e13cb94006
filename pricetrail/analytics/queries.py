"""Price analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import categories, deals, estimates, movements, stores
from pricetrail.models.history import daily_prices
from pricetrail.models.queries import product_price_history, stg_products
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import new_job_folder, materialize


def latest_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offer for each product and store."""
    return deals.get_current_offers(stg_products(spark, data_dir))


def best_current_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten current offers by discount in each category."""
    return deals.get_top_discounts(stg_products(spark, data_dir))


def price_drops_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price drops on the latest date, as amounts and percentages."""
    return deals.get_latest_drops(stg_products(spark, data_dir))


def weekly_top_drops_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price drops per category and week."""
    return deals.weekly_top_drops(product_price_history(spark, data_dir))


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series for each product."""
    return movements.forward_fill_prices(daily_prices(stg_products(spark, data_dir)))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices with 7-day and 30-day moving averages and the recent price range."""
    return movements.compute_rolling_stats(daily_prices(stg_products(spark, data_dir)))


def record_low_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product's price hit a new all-time low."""
    return movements.find_record_lows(daily_prices(stg_products(spark, data_dir)))


def product_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price, volatility, change counts, trend and maximum drawdown per product."""
    return movements.build_price_profiles(daily_prices(stg_products(spark, data_dir)))


def price_trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's streaks of falling, rising and unchanged prices."""
    return movements.trend_streaks(materialize(product_price_history(spark, data_dir)))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly review counts, ratings and review growth per product."""
    return movements.aggregate_weekly_reviews(stg_products(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily like-for-like price index per category."""
    return categories.price_index(stg_products(spark, data_dir))


def discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up discount frequency and depth by category, store and month."""
    return categories.aggregate_discounts(stg_products(spark, data_dir))


def discount_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each store's advertised discounts undercut its own prior 30-day low."""
    return deals.audit_discount_claims(stg_products(spark, data_dir))


def weekday_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like-for-like day-of-week price effects per category."""
    return categories.compute_weekday_effects(stg_products(spark, data_dir))


def source_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest store and the price spread per product and day."""
    return stores.compute_daily_spreads(stg_products(spark, data_dir))


def source_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's like-for-like price level."""
    return stores.fit_price_levels(stg_products(spark, data_dir))


def approx_category_product_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct products per category and period."""
    sketches = Table(
        spark, output or new_job_folder(spark, "approx_category_product_counts")
    )
    sketches.replace(
        estimates.build_daily_product_sketches(stg_products(spark, data_dir))
    )
    return estimates.estimate_product_counts(sketches.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per category."""
    return estimates.estimate_price_quantiles(stg_products(spark, data_dir))


def approx_most_observed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for a large share of each store's observations."""
    return estimates.find_frequent_products(stg_products(spark, data_dir))
