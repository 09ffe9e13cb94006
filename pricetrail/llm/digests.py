"""Counts and checksums of operator outputs, for comparing results across runs and tools."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail.llm.secret_scan import BASE_RULES


def list_digest(values: Column, separator: str) -> Column:
    """Return the hex SHA-256 of an array's values, cast to strings and joined by `separator`."""
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def piece_summary() -> list[Column]:
    """Compute `n_tokens`, `ids_sha256` and `decoded_sha256` from `ids` and `decoded`."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        list_digest(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def secret_summary() -> list[Column]:
    """Summarise `secrets` as a count per base rule, a digest of base rule spans, and all `spans`."""
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        list_digest(format_spans(filter_by_kind(*kinds)), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    ]


def chat_summary(decoded_df: DataFrame) -> DataFrame:
    """Summarise the output of `ChatFormat.read` as one row of sizes and digests per conversation.

    `turns_sha256` hashes each role and text, followed by a newline. Partial digests can't be
    merged, so the parts of a large conversation are streamed sequentially through one task.
    """
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts_df = decoded_df.select(
        "conv_id",
        "whole",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.col("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    digest_cols = ("turns_sha256", "loss_sha256")
    size_cols = ("n_turns", "loss_chars", "formatted_chars")
    single_part_df = parts_df.where("whole").drop("whole", "part")
    schema = to_arrow_schema(single_part_df.schema)

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            hashes, summary = {name: sha256() for name in digest_cols}, dict.fromkeys(
                size_cols, 0
            )
            for row in conv_rows:
                summary = {name: summary[name] + row[name] for name in size_cols}
                for name in digest_cols:
                    hashes[name].update(row[name].encode())
            summary |= {name: hashes[name].hexdigest() for name in digest_cols}
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **summary}], schema)

    multipart_df = parts_df.where("NOT whole").repartition("conv_id")
    return single_part_df.withColumns(
        {name: F.sha2(name, 256) for name in digest_cols}
    ).unionByName(
        multipart_df.sortWithinPartitions("conv_id", "part").mapInArrow(
            aggregate_parts, single_part_df.schema
        )
    )
