"""Queries for the core models over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models.history import HISTORY_COLUMNS, build_price_history
from pricetrail.models.staging import stage_observations
from pricetrail.models.views import query_models
from pricetrail.sources.inputs import fingerprint_input, read_input
from pricetrail.sources.tables import Table

DAILY_TREND_SQL = """
SELECT price_date,
       category,
       count_if(price_trend = 'PRICE_DROP') AS drops,
       count_if(price_trend = 'PRICE_INCREASE') AS increases,
       count_if(price_trend = 'NO_CHANGE') AS unchanged,
       abs(avg(price_change) FILTER (WHERE price_trend = 'PRICE_DROP')) AS avg_drop
FROM product_price_history
GROUP BY price_date, category
"""


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw observation with a parsed timestamp and its discount from the base price.

    If a streaming feed or merge job maintains an `observations` table in `data_dir`, read that instead.
    """
    observations_table = Table(spark, f"{data_dir}/observations")
    return (
        observations_table.read()
        if observations_table.exists()
        else stage_observations(read_input(spark, data_dir, "raw_products"))
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily prices and rating, with the previous price, change and trend.

    The stored `history` table is reused if it is up to date with the observations.
    """
    history_table = Table(spark, f"{data_dir}/history")
    observations_table = Table(spark, f"{data_dir}/observations")
    source = "observations" if observations_table.exists() else "raw_products"
    if history_table.exists() and history_table.holds(
        fingerprint_input(spark, data_dir, source)
    ):
        return history_table.read().select(*HISTORY_COLUMNS)
    return build_price_history(stg_products(spark, data_dir))


def sql_daily_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drops, increases and unchanged prices per day and category using Spark SQL."""
    return query_models(stg_products(spark, data_dir), DAILY_TREND_SQL)
