"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results are written there rather than kept on executors, so losing an executor
costs only the tasks that were running on it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pricetrail.errors import PricetrailError
from pricetrail.session import DEFAULT_SPARK_CONF
from pricetrail.sources.files import TemporaryFolder

_active_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise PricetrailError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetrail-"))
    return sc.getCheckpointDir()


def new_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output path for a job. It is not cleaned up afterwards."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new temp path, deleted when the enclosing `scratch_scope` or application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if (scope := _active_scratch_scope.get()) is not None:
        scope.append(folder)
    return f"{folder.path}/rows"


def compressing_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec, or the library default if unset."""
    codec_key = "spark.sql.parquet.compression.codec"
    return df.write.option(
        "compression",
        df.sparkSession.conf.get(codec_key, DEFAULT_SPARK_CONF[codec_key]),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back.

    This truncates lineage, avoids recomputation, and gives the planner accurate size statistics.
    In a join, the result is broadcast only below Spark's size threshold; above it both sides are
    plain shuffles, which is the plan shape that adaptive execution needs to split a skewed key.
    """
    path = new_scratch_path(df.sparkSession)
    compressing_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Results to keep must be written elsewhere."""
    folders: list[TemporaryFolder] = []
    token = _active_scratch_scope.set(folders)
    try:
        yield
    finally:
        _active_scratch_scope.reset(token)
        for folder in folders:
            folder.remove()
