"""Read input tables by name.

Each input is stored in the data folder either as `<name>.parquet`, a file or folder written by an
external tool, or as the `Table` `<name>`, which is how a feed load writes `raw_products`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.errors import MissingSourceError, SchemaMismatchError
from pricetrail.schemas import INPUT_SCHEMAS
from pricetrail.sources.files import Location
from pricetrail.sources.tables import Table

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the Parquet path of a named input, raising if it doesn't exist."""
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).exists():
        raise MissingSourceError(f"The source {name} was not found at {path}.")
    return path


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform `df` to the named input's schema, raising if a column is missing or can't be cast."""
    schema = INPUT_SCHEMAS[name]
    actual_columns = set(df.columns)
    if missing := [
        column for column in schema.fieldNames() if column not in actual_columns
    ]:
        raise SchemaMismatchError(
            f"The source {name} lacks the columns {', '.join(missing)}."
        )
    return df.to(schema)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if its files at `path` are too small to use them all.

    This pays off for rows that are expensive to process, such as pages, which compress about 20x.
    Large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        2 * Location(df.sparkSession, path).size() < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a named input and enforce its schema. If `spread`, apply `repartition_if_small`."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        path, df = table.path, table.read()
    else:
        path = input_path(spark, data_dir, name)
        df = spark.read.parquet(path)
    return conform_to_schema(repartition_if_small(df, path) if spread else df, name)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at `path` without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.select(F.hex(F.zeroifnull(digest))).first()[0]


def fingerprint_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever the named input is overwritten or appended to."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.state()
    return f"files-{fingerprint_files(spark, input_path(spark, data_dir, name))}"
