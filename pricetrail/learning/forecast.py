"""Forecast prices one week ahead, selecting the best method per product by backtesting.

Each method targets one price pattern: constant until a markdown, noisy around a level, or weekly
seasonality. Every method forecasts each past week from the preceding weeks, and the method with
the lowest backtest error is used for the next week.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.amounts import FIXED_POINT_SCALE

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
LEVEL_WEEKS = 5
WEEKDAY_PRICES = 5
BACKTEST_WEEKS = 8
# The last price is an outlier if it differs from the rolling median by more than this factor.
IMPLAUSIBLE_FACTOR = 2
# Cap each day's log error so that one bad price cannot determine which method is selected.
MAX_DAILY_ERROR = 0.5

_FORECAST_METHODS = ("carry_on", "level", "same_weekday")


@dataclass(frozen=True)
class ForecastMetrics:
    """Mean absolute log error on observed prices for the forecast and a last-price baseline."""

    actual_prices: int
    error: float | None
    last_price_error: float | None


def last_week_cutoff(daily_prices: DataFrame) -> Column:
    """Return a scalar subquery for the cutoff date that holds out the last observed week."""
    return daily_prices.select(F.date_sub(F.max("price_date"), HORIZON_DAYS)).scalar()


def _with_forecast_horizon(daily_prices: DataFrame, cutoff: Column) -> DataFrame:
    """Index prices by `day` offset from the cutoff, adding null prices for missing horizon days."""
    days = F.array_union(
        F.map_keys("prices"), F.sequence(F.lit(1), F.lit(HORIZON_DAYS))
    )
    return (
        daily_prices.withColumn("day", F.datediff("price_date", cutoff))
        .filter(F.col("day") <= HORIZON_DAYS)
        .groupBy("product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "price"))).alias("prices")
        )
        .withColumn("day", F.explode(days))
        .select("product_id", "day", F.try_element_at("prices", "day").alias("price"))
        .withColumn("week", F.floor((F.col("day") - 1) / 7))
    )


def forecast_week(daily_prices: DataFrame, cutoff: Column) -> DataFrame:
    """Forecast the seven days after `cutoff` for each product with a price on or before that date.

    Later prices are returned as `actual_price` and do not affect the forecast.
    """
    price = F.col("price")
    week = F.col("week")
    level = F.col("level")
    last_price = F.col("last_price")
    product_window = Window.partitionBy("product_id")
    history_window = product_window.orderBy("week").rangeBetween(
        Window.unboundedPreceding, -1
    )
    recent_window = product_window.orderBy("week").rangeBetween(-LEVEL_WEEKS, -1)
    weekday_window = Window.partitionBy("product_id", F.pmod("day", F.lit(7))).orderBy(
        "week"
    )
    median = F.percentile(price, 0.5)
    is_plausible = (last_price <= level * IMPLAUSIBLE_FACTOR) & (
        last_price * IMPLAUSIBLE_FACTOR >= level
    )

    def backtest_method(rank: int, method: str) -> Column:
        daily_error = F.least(_log_error(F.col(method), price), F.lit(MAX_DAILY_ERROR))
        error = F.sum(F.when(week.between(-BACKTEST_WEEKS, -1), daily_error)).over(
            product_window
        )
        # Round so that equal errors tie regardless of summation order.
        return F.struct(
            F.rint(error * 1e9).alias("error"),
            F.lit(rank),
            F.col(method).alias("price"),
        )

    best_forecast = F.least(
        *(
            backtest_method(rank, method)
            for rank, method in enumerate(_FORECAST_METHODS)
        )
    )["price"]
    return (
        _with_forecast_horizon(daily_prices, cutoff)
        .withColumn("last_price", F.max_by(price, "day").over(history_window))
        .withColumn("level", F.coalesce(median.over(recent_window), last_price))
        .withColumns(
            {
                "carry_on": F.when(is_plausible, last_price).otherwise(level),
                "same_weekday": F.coalesce(
                    median.over(weekday_window.rowsBetween(-WEEKDAY_PRICES, -1)), level
                ),
            }
        )
        .filter(last_price.isNotNull())
        .withColumn(
            "predicted_price", F.greatest(best_forecast, F.lit(1 / FIXED_POINT_SCALE))
        )
        .filter(week == 0)
        .select(
            "product_id",
            F.date_add(cutoff, "day").alias("price_date"),
            "last_price",
            price.alias("actual_price"),
            "predicted_price",
        )
    )


def _log_error(predicted: Column, actual: Column) -> Column:
    return F.abs(F.log(F.try_divide(predicted, actual)))


def evaluate_forecast(forecast: DataFrame) -> ForecastMetrics:
    """Compute and log forecast error metrics for the days with an observed price."""
    actual = F.col("actual_price")
    errors = (
        F.avg(_log_error(F.col(name), actual))
        for name in ("predicted_price", "last_price")
    )
    metrics = ForecastMetrics(*forecast.agg(F.count(actual), *errors).first())
    log.info("Forecast: %s", metrics)
    return metrics
