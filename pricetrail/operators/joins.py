"""Null-safe and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.sources.workspace import materialize

# Target number of rows from each side in one tile of `tiled_join`.
TILE_ROWS = 1_000

# Maximum size of the `bloom_might_contain` bitmap, in 64-bit words (64 MB).
MAX_BITMAP_WORDS = 1 << 23


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys` using null-safe equality. The key columns come from `left`.

    Spark shuffles this join on expressions derived from the keys, so adjacent operators can't share
    its partitioning. Spark can therefore split a hot key even if an aggregate on that key follows.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.expr(
            " AND ".join(
                f"{key} <=> {right_key}" for key, right_key in right_keys.items()
            )
        )
    ]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key occurs in `right`, using null-safe equality.

    Spark can split a hot key only on the left of a semi join, so the right side is deduplicated.
    """
    return join_null_safe(left, right.select(*keys).distinct(), keys, "left_semi")


def bloom_might_contain(value: Column, keys_df: DataFrame) -> Column:
    """Test `value` against a Bloom filter built from the single column of `keys_df`, including null.

    Use it to prefilter wide rows before the shuffle of a selective join. There are no false negatives.
    The filter size is capped, so false positives increase beyond roughly a hundred million values.
    `keys_df` is read twice, and its column must have the same type as `value`.
    """
    num_words = min(MAX_BITMAP_WORDS, 1 + keys_df.count() // 4)

    def hash_to_bits(column: Column) -> tuple[Column, Column]:
        """Hash a value to a bitmap word index and a mask of three bits in that word."""
        digest = F.xxhash64(column)
        shifts = (F.shiftright(digest, 40 + 6 * i).cast("int") for i in range(3))
        bit1, bit2, bit3 = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return F.pmod(digest, F.lit(num_words)).cast("int"), bit1.bitwiseOR(
            bit2
        ).bitwiseOR(bit3)

    empty_bitmap_df = keys_df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bitmap_df = (
        empty_bitmap_df.union(keys_df.select(*hash_to_bits(keys_df[0])))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    word_index, mask = hash_to_bits(value)
    return F.get(bitmap_df.scalar(), word_index).bitwiseAND(mask).eqNullSafe(mask)


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Rows with a null key are dropped. Grouping by a struct forces a separate shuffle between the
    aggregate and the join; if the join reused that partitioning, Spark couldn't split a hot key.
    """
    aggregated_df = df.groupBy(F.struct(*keys).alias("_group")).agg(*aggregates)
    return df.join(aggregated_df.select("_group.*", "*").drop("_group"), list(keys))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting high-fanout keys to spread them across tasks.

    Adaptive execution detects skew by input size and misses keys with a small input but a huge
    output. Such keys are salted on both sides into a grid, so every pair falls in exactly one
    tile. Both sides are read twice, so they should be cheap to compute.
    """
    keys = list(keys)
    tagged_keys_df = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    grid_height = F.count_if(F.col("is_left")) / tile_rows
    grid_width = F.count_if(~F.col("is_left")) / tile_rows
    grid_sizes_df = materialize(
        tagged_keys_df.groupBy(*keys)
        .agg(grid_height.alias("_row"), grid_width.alias("_column"))
        .filter(F.col("_row") * F.col("_column") > 1)
    )
    if grid_sizes_df.isEmpty():
        return left.join(right, keys)
    salted_keys = [*keys, "_row", "_column"]
    # Fix the partition count, or adaptive execution would coalesce the small tiles again.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        tile_counts = {
            axis: F.coalesce(F.ceil(axis), F.lit(1))
            for axis in (salt_axis, replica_axis)
        }
        return (
            df.join(grid_sizes_df, keys, "left")
            .withColumn(
                salt_axis, F.pmod(F.xxhash64(*df.columns), tile_counts[salt_axis])
            )
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), tile_counts[replica_axis] - 1)),
            )
            .repartition(num_partitions, *salted_keys)
        )

    joined_df = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), salted_keys
    )
    return joined_df.drop("_row", "_column")
