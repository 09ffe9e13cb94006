"""Skew-resistant ranking, running totals and run numbering within groups.

A plain window sends a whole group to one task. Operators here that must process every row instead
take `chunks`: expressions that split a group into contiguous ranges of its sort order, such as the
date for rows ordered by time. Each chunk is processed independently, and only boundary rows are
combined across chunks. This costs several shuffles, which `apply_by_key` limits to hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Length of the prefix used as the chunk key for rows ordered by a string column.
CHUNK_PREFIX_LENGTH = 3

# A key with more rows than this is hot. Above `MAX_CROWDS` hot keys, all keys are treated as hot.
CROWD_ROWS = 100_000
MAX_CROWDS = 1_000
# The rows one task can group and sort in memory, and the minimum that justifies a separate task.
ROWS_PER_TASK = 500_000
_SMALL_ROW_COUNT = 25_000


def apply_by_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    superset_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform`, which must process each value of the string column `key` independently.

    Regular keys are repartitioned once, and all aggregations and windows that include the key reuse
    that shuffle. Hot keys are left to the shuffles in `transform`, which spread them across tasks.

    `rows` is read up to three times, first to count rows per key. If it is expensive to compute,
    pass a cheaper `superset_df` to count instead.
    """
    key_counts_df = (
        (rows if superset_df is None else superset_df)
        .groupBy(key)
        .agg(F.count("*").alias("_rows"))
    )
    exceeds_threshold = F.col("_rows") > CROWD_ROWS
    regular_row_count, hot_key_hashes = key_counts_df.agg(
        F.zeroifnull(F.sum(F.when(~exceeds_threshold, F.col("_rows")))),
        F.slice(
            F.collect_list(F.when(exceeds_threshold, F.xxhash64(key))),
            1,
            MAX_CROWDS + 1,
        ),
    ).first()
    if len(hot_key_hashes) > MAX_CROWDS:
        return transform(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions, or Spark would run all later aggregations and windows in one task.
    num_partitions = 1 + max(
        1,
        regular_row_count // ROWS_PER_TASK,
        min(regular_row_count // _SMALL_ROW_COUNT, parallelism - 1),
    )
    if not hot_key_hashes:
        return transform(rows.repartition(num_partitions, key))
    is_hot_key = F.xxhash64(key).isin(hot_key_hashes)
    regular_df = rows.filter(~is_hot_key).repartition(num_partitions, key)
    return transform(regular_df).unionByName(transform(rows.filter(is_hot_key)))


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort orders with nulls last, the library's convention. Spark puts them first."""
    return [F.asc_nulls_last(column) for column in columns]


def text_chunk_key(column: str) -> Column:
    """Return a string column's prefix, for use as an order-preserving chunk key."""
    return F.substring(column, 1, CHUNK_PREFIX_LENGTH)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return `window` with a cumulative frame, from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_n(rows: DataFrame, order: Sequence[str], n: int, rank_column: str) -> DataFrame:
    """Return the first `n` rows by `asc_nulls_last`, ranked in `rank_column` after the limit."""
    sort_key = ", ".join(f"isnull({column}), {column}" for column in order)
    return (
        rows.orderBy(*asc_nulls_last(*order))
        .limit(n)
        .selectExpr(f"struct({sort_key}) AS sort_key", "struct(*) AS row")
        .selectExpr("sort_array(collect_list(struct(sort_key, row))).row AS leaders")
        .selectExpr("posexplode(leaders) AS (place, row)")
        .selectExpr(f"place + 1 AS {rank_column}", "row.*")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered in `rank_column`.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so a hot group
    contributes at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


class _ChunkedWindows:
    """Window specs for chunked processing: within a chunk, and across a group's `_boundary` rows."""

    def __init__(
        self, keys: Sequence[str], chunks: Sequence[Column], order: Sequence[Column]
    ):
        self.columns = {f"_chunk{i}": chunk for i, chunk in enumerate(chunks)}
        self.whole = Window.partitionBy(*keys, *self.columns)
        self.within = self.whole.orderBy(*order)
        # Salt non-boundary rows by chunk to keep them distributed; their window results are ignored.
        salt = F.when(~F.col("_boundary"), F.hash(*self.columns))
        self.boundaries = Window.partitionBy(*keys, salt)
        self.across = self.boundaries.orderBy(*order)


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[Column],
    order: Sequence[Column],
    weight: Column,
) -> DataFrame:
    """Add each group's cumulative sum of `weight` as `running`, and its total as `overall`."""
    windows = _ChunkedWindows(keys, chunks, order)
    chunked_df = rows.withColumns(windows.columns).withColumns(
        {
            "_local": F.sum(weight).over(so_far(windows.within)),
            "_boundary": F.lead(F.lit(False), 1, True).over(windows.within),
        }
    )
    unbounded_window = windows.across.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = F.struct(
        (F.sum("_local").over(so_far(windows.across)) - F.col("_local")).alias(
            "before"
        ),
        F.sum("_local").over(unbounded_window).alias("overall"),
    )
    return (
        chunked_df.withColumn("_totals", F.when(F.col("_boundary"), totals))
        .withColumn("_totals", F.first("_totals", ignorenulls=True).over(windows.whole))
        .select(
            *rows.columns,
            (F.col("_totals.before") + F.col("_local")).alias("running"),
            F.col("_totals.overall").alias("overall"),
        )
    )


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[Column],
    order: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column `name`."""
    numbered_df = add_running_total(rows, keys, chunks, order, F.lit(1))
    return numbered_df.drop("overall").withColumnRenamed("running", name)


def add_run_number(
    rows: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[Column],
    order: Sequence[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Number each group's runs of consecutive equal `value` from 1. `order` must have no ties."""
    windows = _ChunkedWindows(keys, chunks, order)

    def differs_from_previous(window: WindowSpec) -> Column:
        return (~F.struct(value).eqNullSafe(F.lag(F.struct(value)).over(window))).cast(
            "int"
        )

    is_chunk_start = F.lag(F.lit(False), 1, True).over(windows.within)
    is_chunk_end = F.lead(F.lit(False), 1, True).over(windows.within)
    chunked_df = (
        rows.withColumns(windows.columns)
        .withColumns(
            {
                "_opens": is_chunk_start,
                "_boundary": is_chunk_start | is_chunk_end,
                "_starts": differs_from_previous(windows.within),
            }
        )
        .withColumn("_later_runs", F.sum("_starts").over(so_far(windows.within)) - 1)
    )
    # A chunk's first row may continue the previous run; its last row adds the remaining run count.
    run_increment = F.when(F.col("_opens"), differs_from_previous(windows.across))
    first_run_number = F.when(
        F.col("_opens"), F.sum("_added").over(so_far(windows.across))
    )
    run_number = F.max("_opening_run").over(windows.whole) + F.col("_later_runs")
    return (
        chunked_df.withColumn("_added", run_increment.otherwise(F.col("_later_runs")))
        .withColumn("_opening_run", first_run_number)
        .select(*rows.columns, run_number.alias(name))
    )
