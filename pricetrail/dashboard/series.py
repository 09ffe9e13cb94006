"""Product picker options and price series for the selected products."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.times import start_of_day
from pricetrail.models.staging import all_not_null
from pricetrail.operators.joins import tiled_join, semi_join_null_safe
from pricetrail.operators.ordered import (
    asc_nulls_last,
    add_row_number,
    so_far,
    text_chunk_key,
)
from pricetrail.sources.sorted_files import write_sorted
from pricetrail.sources.tables import MAX_PUSHED_VALUES
from pricetrail.sources.workspace import materialize, new_scratch_path

NUM_PRESELECTED = 3


def _get_distinct_names(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("product_name")).select("product_name").distinct()


def build_picker_options(df: DataFrame) -> DataFrame:
    """Return distinct product names numbered in code point order, with the defaults flagged."""
    path = new_scratch_path(df.sparkSession)
    options = write_sorted(
        _get_distinct_names(df), asc_nulls_last("product_name"), path, "option_no"
    )
    return options.withColumn("is_default", F.col("option_no") <= NUM_PRESELECTED)


def get_preselected_names(df: DataFrame) -> list[str]:
    """Return the first `NUM_PRESELECTED` picker names, the dashboard's default selection."""
    return [
        name
        for (name,) in _get_distinct_names(df)
        .orderBy("product_name")
        .take(NUM_PRESELECTED)
    ]


def _select_chart_points(history: DataFrame, *order_cols: str) -> DataFrame:
    return history.select(
        *order_cols,
        "product_name",
        "product_id",
        "category",
        start_of_day("price_date").alias("price_time"),
        "avg_price",
    )


def _number_chronologically(history: DataFrame) -> DataFrame:
    return add_row_number(
        history,
        keys=["product_name"],
        chunks=[F.col("price_date"), text_chunk_key("product_id")],
        order=asc_nulls_last("price_date", "product_id", "category"),
        name="point_no",
    )


def get_price_series(history: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return chart points for a few names. For many selections, use `get_selection_series`."""
    return _select_chart_points(history.filter(F.col("product_name").isin(*names)))


def get_ordered_series(history: DataFrame, names: Sequence[str | None]) -> DataFrame:
    """Return chart points for any number of names, sorted by position in `names`, then by time.

    `series_no` is a name's first position in the list and `point_no` is a point's position in its
    series, both 1-based. Names must match exactly; null and unknown names produce no rows. Points
    with a null date sort last.
    """
    positions: dict[str, int] = {}
    for position, name in enumerate(names, start=1):
        if name is not None:
            positions.setdefault(name, position)
    if len(positions) <= MAX_PUSHED_VALUES:
        # This filter only enables predicate pushdown; the join determines the result.
        history = history.filter(F.col("product_name").isin(*positions))
    selected_names = pa.table(
        {
            "product_name": pa.array(list(positions), pa.string()),
            "series_no": pa.array(list(positions.values()), pa.int32()),
        }
    )
    matched = history.join(
        history.sparkSession.createDataFrame(selected_names), "product_name"
    )
    order_cols = ("series_no", "point_no")
    return _select_chart_points(_number_chronologically(matched), *order_cols).orderBy(
        *order_cols
    )


def _explode_selected_names(selections: DataFrame) -> DataFrame:
    name = F.explode(F.array_distinct("product_names")).alias("product_name")
    return selections.select("selection_id", "selected_at", name).filter(
        all_not_null("product_name")
    )


def get_selection_series(history: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the price series for each name in each selection, numbered chronologically.

    Each series is numbered once, regardless of how many selections include it. A tiled join then
    spreads the output for popular names across tasks to avoid skew.
    """
    selected_names = _explode_selected_names(selections).drop("selected_at")
    points = _number_chronologically(
        semi_join_null_safe(history, selected_names, ["product_name"])
    )
    point_cols = ("product_name", "point_no", "product_id", "price_date", "avg_price")
    joined = tiled_join(
        selected_names, materialize(points.select(*point_cols)), ["product_name"]
    )
    return joined.select("selection_id", *point_cols)


def get_prices_as_of_selection(staged: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selected name's price at selection time and its latest price.

    This as-of join uses a union and windows to avoid a pairwise join. Selections and offers share
    one timeline per name, and each selection takes the last offer at or before its timestamp. The
    timeline is partitioned by minute: a selection checks its own minute first, and only the last
    row of each minute enters the per-name window that finds the last offer from earlier minutes.
    """
    selected_names = _explode_selected_names(selections).withColumnRenamed(
        "selected_at", "time"
    )
    offers = (
        semi_join_null_safe(staged, selected_names, ["product_name"])
        .filter(all_not_null("product_name", "scraped_at") & (F.col("price") > 0))
        .groupBy("product_name", F.col("scraped_at").alias("time"))
        .agg(F.min("price").alias("price"))
        .select("product_name", "time", F.struct("time", "price").alias("offer"))
    )
    minute_window = Window.partitionBy("product_name", "minute")
    ordered_minute_window = minute_window.orderBy(
        "time", F.asc_nulls_first("selection_id")
    )
    timeline = (
        offers.unionByName(selected_names, allowMissingColumns=True)
        .withColumn(
            "minute", F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01', time)")
        )
        .select(
            "product_name",
            "minute",
            "selection_id",
            F.last("offer", ignorenulls=True)
            .over(so_far(ordered_minute_window))
            .alias("offer"),
            F.lead(F.lit(False), 1, True).over(ordered_minute_window).alias("closes"),
        )
        .filter(F.col("closes") | all_not_null("selection_id"))
    )
    non_closing_key = F.when(~F.col("closes"), F.col("minute"))
    closing_window = Window.partitionBy("product_name", non_closing_key).orderBy(
        "minute"
    )

    def get_last_offer(frame_end: int) -> Column:
        frame = closing_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.when(F.col("closes"), F.last("offer", ignorenulls=True).over(frame))

    as_of_offer = F.coalesce(
        "offer", F.first("earlier", ignorenulls=True).over(minute_window)
    )
    return (
        timeline.withColumn("is_asked", F.count("selection_id").over(minute_window) > 0)
        .withColumns(
            {
                "earlier": get_last_offer(-1),
                "now": get_last_offer(Window.unboundedFollowing)["price"],
            }
        )
        .filter("is_asked")
        .withColumns(
            {"then": as_of_offer, "price_now": F.max("now").over(minute_window)}
        )
        .filter(all_not_null("selection_id"))
        .select(
            "selection_id",
            "product_name",
            F.col("then.time").alias("observed_at"),
            F.col("then.price").alias("price_then"),
            "price_now",
            (F.col("price_now") - F.col("then.price")).alias("change_since"),
        )
    )
