"""Helpers to apply vectorized functions to Spark columns and add the results to any DataFrame."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectorized functions use tens of bytes of memory per byte of text, so their input is sliced to
# this size regardless of Spark's batch size. A larger value gets its own slice.
SLICE_BYTES = 2 * 1024 * 1024

# Number of tasks across which `salted_lookup_join` spreads the rows of one key. Adaptive query
# execution can split them further.
NUM_SALTS = 128


def slices(batch, limit: int = SLICE_BYTES) -> Iterator:
    """Split an Arrow array or record batch into consecutive slices of at most `limit` bytes."""
    if len(batch) > 1 and batch.nbytes > limit:
        yield from slices(batch.slice(0, len(batch) // 2), limit)
        yield from slices(batch.slice(len(batch) // 2), limit)
    elif len(batch):
        yield batch


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to slices of a column as an Arrow UDF. It must return one result per value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))

    return F.arrow_udf(process_batches, return_type)(column)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, overwriting any column with the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def compute_salt(*columns: Column | str) -> Column:
    """Compute a salt in `[0, NUM_SALTS)` by hashing columns that vary within a join key."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def salted_lookup_join(
    df: DataFrame, key: Column, salt: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join `lookup_df` on a salted key, so that a skewed key isn't sent to a single task.

    `lookup_df` has one row per `key`, with the `salts` used by that key's rows and the columns to
    add. Lookup rows are replicated only for those salts, so rare keys add no overhead.
    """
    join_key_col = unique_column_name(df, "slot")
    payload_col = unique_column_name(df, "answer")
    value_cols = [name for name in lookup_df.columns if name not in ("key", "salts")]
    replicated_df = lookup_df.withColumn("salt", F.explode("salts")).select(
        F.struct("key", "salt").alias(join_key_col),
        F.struct(*value_cols).alias(payload_col),
    )
    salted_df = df.withColumn(
        join_key_col, F.struct(key.alias("key"), salt.alias("salt"))
    )
    return with_struct_fields(
        salted_df.join(replicated_df, join_key_col, "left"), F.col(payload_col)
    ).drop(join_key_col, payload_col)
