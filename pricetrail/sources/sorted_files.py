"""Parquet datasets that are globally sorted when their files are read in name order."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark pads part file numbers to five digits, so any more files would break the name ordering.
# This also bounds the per-file row counts that are collected and broadcast below.
MAX_FILES = 100_000


def write_sorted(
    df: DataFrame, order: Sequence[Column], path: str, row_num_col: str
) -> DataFrame:
    """Write `df` globally sorted, and read it back with a 1-based row number in `row_num_col`.

    Each task sorts and writes one range partition. Row numbers come from the index within a file
    plus the row counts of earlier files, so only per-file counts are needed and no single task
    processes all rows.
    """
    spark = df.sparkSession
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if int(partitions or spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
        partitioned = df.repartitionByRange(MAX_FILES, *order)
    else:
        partitioned = df.repartitionByRange(*order)
    partitioned.sortWithinPartitions(*order).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)

    stored = spark.read.schema(df.schema).parquet(path)
    stored = stored.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    counts = stored.groupBy("_file").count().toArrow().sort_by("_file")
    rows_before = pc.subtract(pc.cumulative_sum(counts["count"]), counts["count"])
    offsets = spark.createDataFrame(
        counts.select(["_file"]).append_column("_before", rows_before)
    )
    return stored.join(F.broadcast(offsets), "_file").select(
        *df.columns, (F.col("_before") + F.col("_index") + 1).alias(row_num_col)
    )
