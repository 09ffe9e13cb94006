"""The price history: one row per product and day, compared with the product's previous row.

It is built in two steps that incremental jobs reuse. `aggregate_daily_totals` reduces observations
to sums and counts that can be updated incrementally. `compare_days` compares each row with the
previous one. The logic is written as SQL expressions so that `views` can publish it unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.amounts import change_sql, exact_mean, mean_sql, totals_sql
from pricetrail.models.staging import filter_valid_offers
from pricetrail.operators.ordered import CHUNK_PREFIX_LENGTH, apply_by_key

PRICE_DROP = "PRICE_DROP"
PRICE_INCREASE = "PRICE_INCREASE"
NO_CHANGE = "NO_CHANGE"

HISTORY_KEY = ("product_id", "product_name", "category", "price_date")
SUMMARY_COLUMNS = ("avg_price", "min_price", "max_price", "avg_rating")
COMPARISON_COLUMNS = ("prev_price", "price_change", "price_trend")
HISTORY_COLUMNS = (*HISTORY_KEY, *SUMMARY_COLUMNS, *COMPARISON_COLUMNS)

KEY_EXPRESSIONS = (*HISTORY_KEY[:3], "CAST(scraped_at AS DATE) AS price_date")

PRICE_TOTAL_COLUMNS = tuple(totals_sql("price"))

# Maps each daily total to its aggregate expression and the function that merges partial results.
_TOTAL_AGGREGATES = {
    "observation_count": ("count(*)", "sum"),
    **{name: (aggregate, "sum") for name, aggregate in totals_sql("price").items()},
    "min_price": ("min(price)", "min"),
    "max_price": ("max(price)", "max"),
    **{name: (aggregate, "sum") for name, aggregate in totals_sql("rating").items()},
}
TOTAL_EXPRESSIONS = tuple(
    f"{aggregate} AS {name}" for name, (aggregate, _) in _TOTAL_AGGREGATES.items()
)

_AVG_PRICE = f"{mean_sql(*PRICE_TOTAL_COLUMNS)} AS avg_price"
_AVG_RATING = f"{mean_sql(*totals_sql('rating'))} AS avg_rating"
_PREVIOUS_TOTAL_COLUMNS = tuple(f"_previous_{name}" for name in PRICE_TOTAL_COLUMNS)

# Derive the comparison columns from the previous row's `PRICE_TOTAL_COLUMNS` (`_previous_...`).
CHANGE_STEPS = (
    (
        _AVG_PRICE,
        f"{mean_sql(*_PREVIOUS_TOTAL_COLUMNS)} AS prev_price",
        f"{change_sql(PRICE_TOTAL_COLUMNS, _PREVIOUS_TOTAL_COLUMNS)} AS price_change",
    ),
    (
        f"CASE WHEN price_change < 0 THEN '{PRICE_DROP}' "
        f"WHEN price_change > 0 THEN '{PRICE_INCREASE}' ELSE '{NO_CHANGE}' END AS price_trend",
    ),
)

# A null or placeholder id is a hot key that spans too many product names for one task. The lag is
# therefore computed within chunks first, by id, day and name prefix. Only the first and last row of
# each chunk then share the id's window partition; interior rows are salted into other partitions.
_ORDER_BY = (
    "ORDER BY price_date NULLS LAST, product_name NULLS LAST, category NULLS LAST"
)
_WITHIN_CHUNK_WINDOW = (
    f"OVER (PARTITION BY product_id, price_date, _name_start {_ORDER_BY})"
)
_ACROSS_CHUNKS_WINDOW = f"OVER (PARTITION BY product_id, _apart {_ORDER_BY})"

# Each step adds columns to the output of the previous step.
COMPARISON_STEPS = (
    (f"left(product_name, {CHUNK_PREFIX_LENGTH}) AS _name_start", _AVG_RATING),
    (
        *(
            f"lag({name}) {_WITHIN_CHUNK_WINDOW} AS _near_{name}"
            for name in PRICE_TOTAL_COLUMNS
        ),
        f"IF(lag(true) {_WITHIN_CHUNK_WINDOW} AND lead(true) {_WITHIN_CHUNK_WINDOW}, "
        "hash(price_date, _name_start), NULL) AS _apart",
    ),
    tuple(
        f"nvl2(_near_price_count, _near_{name}, lag({name}) {_ACROSS_CHUNKS_WINDOW}) AS _previous_{name}"
        for name in PRICE_TOTAL_COLUMNS
    ),
    *CHANGE_STEPS,
)


def add_columns(df: DataFrame, steps: tuple[tuple[str, ...], ...]) -> DataFrame:
    """Add SQL expressions as columns, step by step. A step may use columns from earlier steps."""
    for step in steps:
        df = df.selectExpr("*", *step)
    return df


def aggregate_daily_totals(staged_df: DataFrame) -> DataFrame:
    """Compute sums, counts, min and max per history key. Partial aggregation limits skew."""
    return staged_df.groupBy(*map(F.expr, KEY_EXPRESSIONS)).agg(
        *map(F.expr, TOTAL_EXPRESSIONS)
    )


def merge_totals(left: DataFrame, right: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge two sets of daily totals by history key, computing any extra `aggregates`."""
    merge_exprs = (
        F.expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _TOTAL_AGGREGATES.items()
    )
    union_df = left.unionByName(right, allowMissingColumns=True)
    return union_df.groupBy(*HISTORY_KEY).agg(*merge_exprs, *aggregates)


def select_daily_totals(history_df: DataFrame) -> DataFrame:
    """Select the history key and daily totals from the output of `compare_days`."""
    return history_df.select(*HISTORY_KEY, *_TOTAL_AGGREGATES)


def add_averages(totals: DataFrame) -> DataFrame:
    """Add `avg_price` and `avg_rating` to daily totals."""
    return totals.selectExpr("*", _AVG_PRICE, _AVG_RATING)


def compare_days(totals: DataFrame) -> DataFrame:
    """Add all history columns to daily totals, keeping the totals for incremental updates."""
    compared_df = add_columns(totals, COMPARISON_STEPS)
    return compared_df.selectExpr(*dict.fromkeys([*HISTORY_COLUMNS, *totals.columns]))


def build_history_with_totals(
    staged_df: DataFrame, superset_df: DataFrame | None = None
) -> DataFrame:
    """Build the history with its daily totals, in one shuffle except for hot ids (`apply_by_key`)."""
    dated_df = staged_df.withColumn("scraped_at", F.col("scraped_at").cast("date"))
    return apply_by_key(
        dated_df,
        "product_id",
        lambda df: compare_days(aggregate_daily_totals(df)),
        superset_df,
    )


def build_price_history(staged_df: DataFrame) -> DataFrame:
    """Build each product's daily prices and rating, with the previous price, change and trend.

    There is one row per id, name, category and date, with null treated as a distinct key value. An
    id's rows are ordered by date, name and category, nulls last. The previous price comes from the
    previous row, regardless of date gaps. Equal means always give NO_CHANGE, as does a null price
    on either side. `staged_df` is read more than once, so it should be cheap to compute.
    """
    return build_history_with_totals(staged_df).select(*HISTORY_COLUMNS)


def price_drops(history_df: DataFrame) -> DataFrame:
    """Return the history rows where the price decreased."""
    return history_df.filter(F.col("price_change") < 0)


def daily_prices(staged_df: DataFrame) -> DataFrame:
    """Return one `price` per product id and date: the exact mean of that day's positive prices.

    Names and categories are ignored, so a product has at most one row per day and a plain window
    partitioned by product is safe from skew.
    """
    daily_groups = filter_valid_offers(staged_df).groupBy("product_id", "price_date")
    return daily_groups.agg(exact_mean("price").alias("price"))
