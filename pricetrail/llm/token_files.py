"""Store a tokenized corpus as binary files that support full scans and per-document reads.

A directory contains `frames/*.zst` files, each holding a range of documents in the `seekable`
format, and a Parquet `manifest` table that lists them in order. Tasks read and write the files
directly, so the file system must be supported by Arrow: a shared mount, HDFS, S3, GCS or Azure.

Each task attempt writes to a unique file name. The manifest is written last and lists only the
attempts that Spark committed, so a lost executor leaves at most an orphaned file.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.errors import ConcurrentWriteError, MissingSourceError
from pricetrail.llm.columns import slices, sanitize_text
from pricetrail.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from pricetrail.llm.seekable import FrameReader, FrameWriter
from pricetrail.llm.word_encoder import WordEncoder
from pricetrail.operators.ordered import add_running_total
from pricetrail.sources.files import Location
from pricetrail.sources.workspace import materialize

COMPRESSION_LEVEL = 3

_MANIFEST_ROW_SCHEMA = "number long, file string, n_documents long, n_tokens long, least long, greatest long"
_FILES_PER_CHUNK = 1_000
_TOKENS_PER_BATCH = 1 << 20


def _resolve_frames_folder(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and frames directory for an absolute Hadoop path."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path) + "/frames", safe=":/@")
    )


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and write to a new directory sorted by integer `id_col`.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are kept. A null
    or empty text is encoded as just `eos_id`. Token ids use two bytes if the vocabulary allows.
    Texts are range-partitioned in one shuffle, with one file per partition. A frequent document id
    may span several partitions.

    Returns the manifest: each file's `number`, name, counts, `least` and `greatest` document id,
    and `start`, the total token count of all preceding files.
    """
    spark = documents.sparkSession
    if Location(spark, f"{path}/manifest").exists():
        raise ConcurrentWriteError(f"There are token files at {path} already.")
    path, encoder = Location(spark, path).absolute(), WordEncoder(tokenizer_path)
    id_bytes = 2 if max(encoder.vocabulary_size - 1, eos_id) < 2**16 else 4
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = chain.from_iterable(map(slices, batches))
        if (first_slice := next(batch_slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name, (fs, frames_dir) = (
            f"part-{partition_id:06d}-{uuid4().hex}.zst",
            _resolve_frames_folder(path),
        )
        fs.create_dir(frames_dir)
        min_doc_id = max_doc_id = first_slice["doc_id"][0].as_py()
        with fs.open_output_stream(
            f"{frames_dir}/{file_name}", None, buffer_size=1 << 20
        ) as sink:
            writer = FrameWriter(sink, id_bytes, compression_level)
            for batch in chain([first_slice], batch_slices):
                token_ids, offsets = flatten_list_array(
                    broadcast_encoder.value.encode(batch["text"])
                )
                for doc_id, start, end in zip(
                    batch["doc_id"].to_pylist(), offsets, offsets[1:]
                ):
                    writer.add(doc_id, np.append(token_ids[start:end], eos_id))
                    max_doc_id = max_doc_id if doc_id is None else doc_id
            writer.finish()
        stats = (writer.n_documents, writer.n_tokens, min_doc_id, max_doc_id)
        columns = [
            [partition_id],
            [file_name],
            *(pa.array([stat], pa.int64()) for stat in stats),
        ]
        yield pa.record_batch(columns, re.findall(r"(\w+) \w+", _MANIFEST_ROW_SCHEMA))

    input_df = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = input_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    files_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_ROW_SCHEMA))
    chunk = F.floor(F.col("number") / _FILES_PER_CHUNK)
    cumulative_df = add_running_total(
        files_df, [], [chunk], [F.col("number")], F.col("n_tokens")
    )
    start = (F.col("running") - F.col("n_tokens")).alias("start")
    cumulative_df.select(*files_df.columns, start).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest at `path`. Raises `MissingSourceError` unless the write completed."""
    if not Location(spark, f"{path}/manifest/_SUCCESS").exists():
        raise MissingSourceError(f"There are no finished token files at {path}.")
    return spark.read.schema(f"{_MANIFEST_ROW_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id, start, n_tokens, ids` for each document, optionally filtered by `doc_ids`.

    `start` is the token offset in the full corpus, regardless of the filter. Files are pruned by
    document id range, and only matching frames are fetched and decompressed. A corrupt frame fails
    the job. `ids` is an array, or little-endian 32-bit integers as binary if `packed` is set.
    """
    manifest, path = read_manifest(spark, path), Location(spark, path).absolute()
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def should_read_file(entry: dict) -> bool:
        if requested_ids is None or entry["least"] is None:
            return requested_ids is None
        return requested_ids.searchsorted(entry["least"]) < requested_ids.searchsorted(
            entry["greatest"], "right"
        )

    def read_documents(
        reader: FrameReader, file_start: int
    ) -> Iterator[pa.RecordBatch]:
        doc_indices = np.arange(len(reader.doc_ids))
        lengths = np.diff(reader.starts)
        if requested_ids is not None:
            doc_indices = doc_indices[
                np.asarray(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
            ]
        batch_ids = np.cumsum(lengths[doc_indices]) // _TOKENS_PER_BATCH
        for indices in filter(
            len, np.split(doc_indices, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            token_arrays = [
                token_ids.astype("<i4") for token_ids in reader.read(indices)
            ]
            if packed:
                token_ids = pa.array(map(np.ndarray.tobytes, token_arrays), pa.binary())
            else:
                token_ids = build_list_array(
                    np.concatenate(token_arrays), lengths_to_offsets(lengths[indices])
                )
            starts = file_start + reader.starts[indices]
            columns = [
                reader.doc_ids.take(indices),
                starts,
                lengths[indices],
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, frames_dir = _resolve_frames_folder(path)
        for entry in filter(
            should_read_file, chain.from_iterable(b.to_pylist() for b in batches)
        ):
            with fs.open_input_file(f"{frames_dir}/{entry['file']}") as source:
                yield from read_documents(FrameReader(source), entry["start"])

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, schema
    )
