"""Streaming input readers and an exactly-once table writer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pricetrail.schemas import INPUT_SCHEMAS
from pricetrail.session import with_defaults
from pricetrail.sources.files import Location
from pricetrail.sources.inputs import input_path, read_input
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import scratch_scope

# Micro-batch size limit per core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit changelogs instead of snapshots, and skip the key lookups needed only for row counts.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that limits micro-batches by file count if given, otherwise by bytes."""
    # By default, Spark ignores new files over a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and future files of a named input, using its declared schema.

    For a loaded table, the stream reads the files from the latest load. Loads overwrite rather
    than append, so start a new stream with a new output after each subsequent load.
    """
    # The declared schema would read missing columns as null, so validate with a batch read first.
    read_input(spark, data_dir, name)
    table = Table(spark, f"{data_dir}/{name}")
    path = table.sole_folder() if table.exists() else input_path(spark, data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a single file.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        stream_reader(spark, files_per_batch).schema(INPUT_SCHEMAS[name]).parquet(path)
    )


class TableStream:
    """Applies each micro-batch of a stream to a table exactly once.

    `apply(rows, batch)` must write `table` last and pass `batch` to every write, so that a batch
    replayed after a restart performs only the missing writes. The checkpoint is stored in the
    table directory because neither is usable without the other.
    """

    def __init__(
        self, rows: DataFrame, table: Table, apply: Callable[[DataFrame, str], None]
    ):
        self._rows = rows
        self.table = table
        self._apply = apply

    def _apply_once(self, rows: DataFrame, batch_id: int | str) -> None:
        # The prefix avoids collisions with numbered deliveries a batch job may apply to this table.
        batch_key = f"stream-{batch_id}"
        if self.table.holds(batch_key):
            # A stateful query commits its state only when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self._apply(rows, batch_key)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._rows.writeStream.outputMode("update").foreachBatch(
            self._apply_once
        )
        writer = writer.option("checkpointLocation", f"{self.table.path}/_checkpoint")
        with with_defaults(self._rows.sparkSession, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> Table:
        """Process all available data, then stop and return the table."""
        self.start().awaitTermination()
        if not self.table.exists():
            # No data yet. Create the tables by applying an empty batch before the stream's first.
            empty_df = self._rows.sparkSession.createDataFrame([], self._rows.schema)
            self._apply_once(empty_df, "start")
        return self.table
