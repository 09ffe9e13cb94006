"""Staging: parse timestamps, clean numeric columns and compute discounts for raw observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import finite_sql
from pricetrail.functions.times import date_of, parse_timestamp_strict_sql

_PRICE_SQL = finite_sql("price")
_BASE_PRICE_SQL = finite_sql("base_price")
_DISCOUNT_SQL = f"try_divide({_BASE_PRICE_SQL} - {_PRICE_SQL}, base_price) * 100"

STAGED_EXPRESSIONS = (
    "product_id",
    "product_name",
    "category",
    f"{_PRICE_SQL} AS price",
    f"{_BASE_PRICE_SQL} AS base_price",
    f"{finite_sql('rating')} AS rating",
    "review_count",
    f"{parse_timestamp_strict_sql('scraped_at')} AS scraped_at",
    "source",
    # Scaled before rounding: base 80 and price 67.86 give 15.18, where round(x, 2) gives 15.17.
    f"round({_DISCOUNT_SQL} * 100) / 100 AS discount_pct",
)


def stage_observations(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Stage each row of a raw batch or stream, placing any `passthrough_columns` first.

    NaN and infinite values become null, and an unparseable timestamp fails the job.
    `discount_pct` is negative above the base price, and null for a base price of 0.
    """
    return raw_df.selectExpr(*passthrough_columns, *STAGED_EXPRESSIONS)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all `columns` are non-null. Unlike `dropna`, it is pushed down."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_identified(staged_df: DataFrame) -> DataFrame:
    """Keep observations that have a product id and a timestamp, and add `price_date`."""
    dated_df = staged_df.withColumn("price_date", date_of("scraped_at"))
    return dated_df.filter(all_not_null("product_id", "scraped_at"))


def filter_valid_offers(staged_df: DataFrame) -> DataFrame:
    """Keep observations that have a product id, a timestamp and a positive price."""
    return filter_identified(staged_df).filter(F.col("price") > 0)


def latest_date(staged_df: DataFrame) -> Column:
    """Return the latest observed date as a scalar subquery. Reports use it as the current date."""
    return staged_df.select(F.max("scraped_at").cast("date")).scalar()
