"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write creates one Parquet folder, called a layer, which is committed with its batch ID. Batches
are therefore atomic and replays are detected. Upserts are merge-on-read: they write only the
incoming rows, and reads drop superseded rows with one anti join. This matters because late-arriving
rows affect nearly every day and product, so rewriting affected partitions would rewrite the table.
For large tables, a Bloom filter lets rows unaffected by any upsert bypass that join.

Tables used for lookups are *clustered*: each layer is partitioned into hash buckets on one column
and sorted within each bucket, so a batch can skip data that doesn't contain its keys.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetrail.errors import PricetrailError, VerificationError
from pricetrail.operators.joins import join_null_safe, bloom_might_contain
from pricetrail.sources.files import Location
from pricetrail.sources.versions import Batch, BatchLog, Version, list_published_batches
from pricetrail.sources.workspace import compressing_writer

NUM_BUCKETS = 16
# Maximum number of values pushed down to a clustered table scan. More would hit every bucket.
MAX_PUSHED_VALUES = 1_000
# Below this size, shuffling the whole table is cheaper than pre-filtering it with a Bloom filter.
MIN_FILTERED_BYTES = 8 * 1024 * 1024


def _bucket_id(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(NUM_BUCKETS)).cast("int")


def _parse_layer_number(layer: dict) -> int:
    return int(layer["name"].partition("-")[0])


@dataclasses.dataclass(frozen=True)
class Table:
    """A versioned table at `path`. The newest layers are compacted when it exceeds `max_layers`."""

    spark: SparkSession
    path: str
    max_layers: int = 16
    scan_filter: Column | None = dataclasses.field(default=None, compare=False)

    def exists(self) -> bool:
        return Version.latest(self.spark, self.path).number > 0

    def batches(self) -> list[Batch]:
        """Return the batch IDs in the current version, oldest first."""
        return list_published_batches(self.spark, self.path)

    def holds(self, batch: Batch) -> bool:
        """Return whether `batch` has been committed."""
        return batch in BatchLog(Version.latest(self.spark, self.path).note)

    def origin(self) -> str:
        """Return the ID of the last `replace` or `retain`. Compaction doesn't change it."""
        metadata = Version.required(self.spark, self.path).note
        return metadata.get("origin", "initial")

    def state(self) -> str:
        """Return the current snapshot ID, which a downstream table can record as its batch ID."""
        layers = Version.required(self.spark, self.path).note["layers"]
        return f"{layers[0]['name']}-{_parse_layer_number(layers[-1])}"

    def written_since(self, snapshot_id: str) -> DataFrame | None:
        """Return a superset of the rows appended or upserted since `snapshot_id` (see `state`).

        Return None if the table has been fully rewritten since then.
        """
        metadata = Version.required(self.spark, self.path).note
        base_layer_name, _, number = snapshot_id.rpartition("-")
        if base_layer_name != metadata["layers"][0]["name"]:
            return None
        deltas = [
            layer
            for layer in metadata["layers"]
            if _parse_layer_number(layer) > int(number)
        ]
        return self._scan(metadata, deltas).drop("_layer")

    def around(self, rows: DataFrame) -> "Table":
        """Return a view for reading whose scans may be pruned to the clustering keys in `rows`."""
        clustered_by = Version.required(self.spark, self.path).note.get("clustered_by")
        if not clustered_by:
            return self
        column = clustered_by[0]
        values = rows.select(column, _bucket_id(column)).distinct()
        if (
            len(bucket_by_value := dict(values.take(MAX_PUSHED_VALUES + 1)))
            > MAX_PUSHED_VALUES
        ):
            return self
        value_filter = F.col(column).isin(*bucket_by_value.keys() - {None})
        if None in bucket_by_value:
            value_filter |= F.isnull(column)
        bucket_filter = F.col("_bucket").isin(*set(bucket_by_value.values()))
        return dataclasses.replace(self, scan_filter=bucket_filter & value_filter)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        metadata = Version.required(self.spark, self.path).note
        return self._visible_rows(metadata, metadata["layers"])

    def look_up(
        self, lookup_df: DataFrame, on: Sequence[str], key: Sequence[str]
    ) -> DataFrame:
        """Join `lookup_df`, unique by `on`, with this table, which must have one row per `key`.

        `on` is a subset of `key`. Superseded rows are dropped after the join to avoid shuffling the
        table twice. For large tables, a Bloom filter also removes most rows before the remaining
        shuffle; `lookup_df` is then read three times.
        """
        metadata = Version.required(self.spark, self.path).note
        rows = self._scan(metadata, metadata["layers"])
        if self._is_worth_filtering(metadata["layers"]):
            join_keys = lookup_df.to(rows.select(*on).schema)
            rows = rows.filter(
                bloom_might_contain(F.struct(*on), join_keys.select(F.struct(*on)))
            )
        row_versions = join_null_safe(rows, lookup_df, on)
        latest_layer = F.max("_layer").over(Window.partitionBy(*key))
        latest_rows = row_versions.withColumn("_newest", latest_layer).filter(
            "_layer = _newest"
        )
        return latest_rows.drop("_layer", "_newest")

    def key_values(self, *columns: str) -> DataFrame:
        """Return key columns, with duplicates. Upserts never remove keys, so a raw scan works."""
        metadata = Version.required(self.spark, self.path).note
        return self._scan(metadata, metadata["layers"]).select(*columns)

    def sole_folder(self) -> str:
        """Return the Parquet folder of a single-layer table, for use by external tools."""
        base_layer, *deltas = Version.required(self.spark, self.path).note["layers"]
        if deltas:
            raise PricetrailError(
                f"{self.path} has been added to; `replace` it by its rows first."
            )
        return Location(self.spark, self._folder(base_layer)).absolute()

    def register(self, name: str) -> None:
        """Register the table in the catalog as `name`. Each `replace` then updates its location."""
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name, self.sole_folder(), "parquet", self.read().schema
            )
        version = Version.required(self.spark, self.path)
        if name not in (names := version.note.get("catalog_names", [])):
            version.publish_next({**version.note, "catalog_names": [*names, name]})
        self.update_catalog()

    def catalog_names(self) -> list[str]:
        """Return the catalog names recorded by `register`."""
        return Version.latest(self.spark, self.path).note.get("catalog_names", [])

    def update_catalog(self) -> None:
        """Update the location of each registered name that exists in this session's catalog."""
        for name in self.catalog_names():
            if self.spark.catalog.tableExists(name):
                location = self.sole_folder().replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        expected_rows: int | None = None,
        clustered_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the table, checking the written row count against `expected_rows` if given.

        A count mismatch aborts the commit. With `clustered_by`, this and later writes are bucketed
        by the first column and sorted by all of them. Set `gathered` to skip the shuffle when
        `rows` is already partitioned by the first column.
        """
        version = Version.latest(self.spark, self.path)
        metadata = {
            "schema": rows.schema.toNullable().jsonValue(),
            "batches": [] if batch is None else [batch],
            "clustered_by": list(clustered_by),
            "catalog_names": version.note.get("catalog_names", []),
        }
        self._write_whole(version, metadata, rows, expected_rows, gathered)

    def retain(self, condition: Column, expected_rows: int | None = None) -> None:
        """Rewrite the table with only the rows matching `condition`, preserving its batch log."""
        version = Version.required(self.spark, self.path)
        rows = self._visible_rows(version.note, version.note["layers"]).filter(
            condition
        )
        self._write_whole(version, version.note, rows, expected_rows, gathered=True)

    def _write_whole(
        self,
        version: Version,
        metadata: dict,
        rows: DataFrame,
        expected_rows: int | None,
        gathered: bool = False,
    ) -> None:
        layer = self._write_layer(
            version, rows, False, metadata.get("clustered_by"), gathered
        )
        if expected_rows is not None:
            row_count = self._scan(metadata, [layer]).count()
            if row_count != expected_rows:
                raise VerificationError(
                    f"{self.path}: wrote {row_count} of {expected_rows} rows."
                )
        version.publish_next({**metadata, "layers": [layer], "origin": layer["name"]})
        if metadata.get("catalog_names"):
            self.update_catalog()

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. This is a no-op if `batch` is already committed."""
        self._add(rows, batch, key=None)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key. Key matching is null-safe."""
        self._add(rows, batch, key=list(key))

    def _add(self, rows: DataFrame, batch: Batch | None, key: list[str] | None) -> None:
        version = Version.latest(self.spark, self.path)
        if not version.number:
            self.replace(rows, batch)
            return
        metadata = dict(version.note)
        if batch in BatchLog(metadata):
            return
        if metadata.get("catalog_names"):
            raise PricetrailError(
                f"{self.path} is in the catalog, so it can only be replaced."
            )
        if key and metadata.setdefault("key", key) != key:
            raise PricetrailError(
                f"{self.path} is merged on {metadata['key']}, not on {key}."
            )
        schema = StructType.fromJson(metadata["schema"])
        rows = rows.select(*schema.names).to(schema)
        layer = self._write_layer(
            version, rows, bool(key), metadata.get("clustered_by")
        )
        metadata["layers"] = [*metadata["layers"], layer]
        metadata["batches"] = BatchLog(metadata).plus(batch)
        version = version.publish_next(metadata)
        if len(metadata["layers"]) > self.max_layers:
            self._compact(version)

    def _compact(self, version: Version) -> None:
        """Compact the newest layers, deferring a large one until later ones add up to its size."""
        layers = version.note["layers"]
        sizes = [self._size(layer) for layer in layers]
        candidates = (
            i for i in range(len(layers) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(layers) - 2)
        if len({layer["replaces"] for layer in layers[start:]}) > 1:
            start = 0
        rows = self._visible_rows(version.note, layers[start:])
        replaces = start > 0 and layers[-1]["replaces"]
        compacted = self._write_layer(
            version, rows, replaces, version.note.get("clustered_by")
        )
        version.publish_next({**version.note, "layers": [*layers[:start], compacted]})

    def _folder(self, layer: dict) -> str:
        return f"{self.path}/_layer={layer['name']}"

    def _size(self, layer: dict) -> int:
        return Location(self.spark, self._folder(layer)).size()

    def _is_worth_filtering(self, layers: list[dict]) -> bool:
        return sum(map(self._size, layers)) >= MIN_FILTERED_BYTES

    def _gather(self, rows: DataFrame, column: str) -> DataFrame:
        """Hash-partition by `column` into sub-buckets, roughly one per shuffle partition."""
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        part_id = F.pmod(
            F.xxhash64(column), F.lit(NUM_BUCKETS * (1 + partitions // NUM_BUCKETS))
        )
        # Unlike a plain repartition, the rebalance hint lets Spark split skewed partitions.
        return (
            rows.withColumn("_part", part_id).hint("rebalance", "_part").drop("_part")
        )

    def _write_layer(
        self,
        version: Version,
        rows: DataFrame,
        replaces: bool,
        order: Sequence[str] | None,
        gathered: bool = False,
    ) -> dict:
        layer = {"name": version.draft_name(), "replaces": replaces}
        if order:
            rows = rows if gathered else self._gather(rows, order[0])
            bucketed_rows = rows.withColumn("_bucket", _bucket_id(order[0]))
            sorted_rows = bucketed_rows.sortWithinPartitions("_bucket", *order)
            writer = compressing_writer(sorted_rows).partitionBy("_bucket")
        else:
            writer = compressing_writer(rows)
        writer.parquet(self._folder(layer))
        return layer

    def _scan(self, metadata: dict, layers: list[dict]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"]).add("_layer", "string")
        if metadata.get("clustered_by"):
            schema.add("_bucket", "integer")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*map(self._folder, layers))
        return (
            rows if self.scan_filter is None else rows.filter(self.scan_filter)
        ).drop("_bucket")

    def _visible_rows(self, metadata: dict, layers: list[dict]) -> DataFrame:
        rows = self._scan(metadata, layers)
        upserts = [layer for layer in layers[1:] if layer["replaces"]]
        if not upserts:
            return rows.drop("_layer")
        keys = self._scan(metadata, upserts).select(
            *metadata["key"], F.col("_layer").alias("_newer")
        )

        def drop_stale(rows: DataFrame) -> DataFrame:
            is_newer = F.col("_newer") > F.col("_layer")
            return join_null_safe(
                rows, keys.distinct(), metadata["key"], "left_anti", also=is_newer
            )

        if not self._is_worth_filtering(layers):
            return drop_stale(rows).drop("_layer")
        key = F.struct(*metadata["key"])
        bloom_hit = bloom_might_contain(key, keys.select(key))
        return (
            rows.filter(~bloom_hit)
            .unionByName(drop_stale(rows.filter(bloom_hit)))
            .drop("_layer")
        )
