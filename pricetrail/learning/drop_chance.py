"""Predict the probability that a product's next daily price is lower than its last."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.analytics.movements import product_date_window
from pricetrail.learning.logistic import LogisticModel
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import materialize

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 14
RECENT_PRICES = 20

_WEEKDAYS = (
    "on_tuesday",
    "on_wednesday",
    "on_thursday",
    "on_friday",
    "on_saturday",
    "on_sunday",
)
FEATURES = (
    "drop_odds",
    "rise_odds",
    "cheaper_odds",
    "dearer_odds",
    "cheaper_weekday_odds",
    "log_gap",
    "just_dropped",
    "just_rose",
    *_WEEKDAYS,
)


@dataclass(frozen=True)
class DropMetrics:
    """Held-out ROC AUC, and mean squared error for both the model and a constant baseline."""

    area_under_roc: float | None
    squared_error: float | None
    constant_squared_error: float | None


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def build_drop_examples(daily_prices: DataFrame) -> DataFrame:
    """Build the `dropped` label and `FEATURES` for each daily price after a product's first.

    Features use only the date and earlier prices: how often the price drops and rises, and how the
    last price compares with recent prices, overall and on the same weekday. To score a future day,
    add a row for it with a null price.
    """
    price = F.col("price")
    last_price = F.col("last")
    weekday = F.col("weekday")
    history_window = product_date_window().rowsBetween(Window.unboundedPreceding, -1)
    recent_window = product_date_window().rowsBetween(-RECENT_PRICES - 1, -2)

    def smoothed_transition_share(condition: Column) -> Column:
        return (F.count_if(condition).over(history_window) + 0.5) / (
            F.count(last_price).over(history_window) + 2
        )

    def smoothed_recent_share(prices: Column) -> Column:
        return (F.size(prices) + 0.25) / (F.size("recent") + 1)

    def count_same_weekday(prices_col: str) -> Column:
        return F.size(F.filter(prices_col, lambda day: day["weekday"] == weekday))

    cheaper_share = smoothed_recent_share(F.col("cheaper"))
    higher_prices = F.filter("recent", lambda day: day["price"] > last_price)
    features = {
        "drop_odds": _log_odds(F.col("drop_share")),
        "rise_odds": _log_odds(F.col("rise_share")),
        "cheaper_odds": _log_odds(cheaper_share),
        "dearer_odds": _log_odds(smoothed_recent_share(higher_prices)),
        "cheaper_weekday_odds": _log_odds(
            (count_same_weekday("cheaper") + cheaper_share)
            / (count_same_weekday("recent") + 1)
        ),
        "log_gap": F.log("gap"),
        "just_dropped": last_price < F.coalesce("second_last", last_price),
        "just_rose": last_price > F.coalesce("second_last", last_price),
        **{name: weekday == index for index, name in enumerate(_WEEKDAYS, start=1)},
    }
    return (
        daily_prices.withColumns(
            {
                "weekday": F.weekday("price_date"),
                "last": F.lag(price).over(product_date_window()),
                "second_last": F.lag(price, 2).over(product_date_window()),
                "gap": F.datediff(
                    "price_date", F.lag("price_date").over(product_date_window())
                ),
            }
        )
        .withColumns(
            {
                "recent": F.collect_list(F.struct(price, weekday)).over(recent_window),
                "drop_share": smoothed_transition_share(price < last_price),
                "rise_share": smoothed_transition_share(price > last_price),
            }
        )
        .filter(last_price.isNotNull())
        .withColumn(
            "cheaper", F.filter("recent", lambda day: day["price"] < last_price)
        )
        .select(
            "product_id",
            "price_date",
            (price < last_price).alias("dropped"),
            *(features[name].cast("double").alias(name) for name in FEATURES),
        )
    )


def score_drops(examples: DataFrame, model: LogisticModel) -> DataFrame:
    """Predict `drop_probability` for each row from `build_drop_examples`."""
    probability = model.probability().alias("drop_probability")
    return examples.select("product_id", "price_date", "dropped", probability)


def evaluate_drop_predictions(
    predictions: DataFrame, training: DataFrame
) -> DropMetrics:
    """Compute metrics for scored examples. ROC AUC uses probability bins of width 0.001."""
    label = F.col("dropped").cast("double")
    probability = F.col("drop_probability")
    base_rate = training.select(F.coalesce(F.avg(label), F.lit(0.5))).scalar()
    bins = predictions.groupBy(F.rint(probability * 1000).alias("bin")).agg(
        F.sum(label).alias("drops"),
        F.sum(1 - label).alias("others"),
        F.sum(F.pow(probability - label, 2)).alias("error"),
        F.sum(F.pow(base_rate - label, 2)).alias("constant_error"),
    )
    positives, negatives, error, baseline_error = np.reshape(
        sorted(bins.collect()), (-1, 5)
    ).T[1:]
    negatives_below = np.cumsum(negatives) - negatives / 2
    num_examples = positives.sum() + negatives.sum()
    num_pairs = positives.sum() * negatives.sum()
    return DropMetrics(
        area_under_roc=(
            float(positives @ negatives_below / num_pairs) if num_pairs else None
        ),
        squared_error=float(error.sum() / num_examples) if num_examples else None,
        constant_squared_error=(
            float(baseline_error.sum() / num_examples) if num_examples else None
        ),
    )


def train_and_score(
    daily_prices: DataFrame, model_table: Table
) -> tuple[DataFrame, DropMetrics]:
    """Train on all but the last `HELD_OUT_DAYS`, save the model, and score the held-out days."""
    daily_prices = materialize(daily_prices)
    last_training_day = daily_prices.select(
        F.date_sub(F.max("price_date"), HELD_OUT_DAYS)
    ).scalar()
    examples = materialize(
        build_drop_examples(daily_prices).withColumn(
            "held_out", F.col("price_date") > last_training_day
        )
    )
    training = examples.filter(~F.col("held_out"))
    model = LogisticModel.fit(training, FEATURES, "dropped")
    model.save(model_table)
    predictions = score_drops(examples.filter("held_out"), model)
    metrics = evaluate_drop_predictions(predictions, training)
    log.info("Drop model on the last %d days: %s", HELD_OUT_DAYS, metrics)
    return predictions, metrics
