"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Fingerprints are deduplicated before the search, so exact duplicates add no
search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.columns import (
    salted_lookup_join,
    apply_in_slices,
    compute_salt,
    unique_column_name,
    sanitize_text,
)
from pricetrail.llm.vantage_trees import SHARD_SIZE, find_hamming_edges
from pricetrail.operators.components import find_connected_components
from pricetrail.operators.joins import bloom_might_contain, add_group_aggregates
from pricetrail.operators.ordered import top_n_per_group
from pricetrail.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a bigint.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. Text shorter than `shingle_words`
    words forms a single shingle, and text with no words has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(_simhash(text, shingle_words) for text in encoded)
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_in_slices(hash_texts, sanitize_text(text_col), "long")


def _add_component_root(
    distinct_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add `root`, the minimum fingerprint in each row's component. `fingerprint` must be unique."""
    distinct_df = materialize(distinct_df)
    roots_df = find_connected_components(
        find_hamming_edges(distinct_df, max_distance, shard_size)
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) for each row.

    Blank texts are linked like any other. Rows with the same id are grouped independently by their
    text. Null ids are ignored when choosing `component_id`, so it is null only if every id in the
    group is null.
    """
    fingerprints_df = materialize(
        documents.select(
            F.col(id_col).alias("doc_id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"),
        F.collect_set(compute_salt("doc_id")).alias("salts"),
    )
    components_df = materialize(
        _add_component_root(distinct_df, max_distance, shard_size)
    )
    labeled_df = add_group_aggregates(
        components_df, ["root"], F.min("least").alias("component_id")
    )
    lookup_df = labeled_df.select(
        F.col("fingerprint").alias("key"), "salts", "component_id"
    )
    return salted_lookup_join(
        fingerprints_df, F.col("fingerprint"), compute_salt("doc_id"), lookup_df
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the lowest id, with nulls last.

    Ties, such as between duplicate rows, are broken by row hashes. Rows are selected using only
    ids and hashes. Text is shuffled only for rows that may be dropped, after each task has
    deduplicated locally.
    """
    key_col, rank_col, drop_all_col = (
        unique_column_name(documents, prefix)
        for prefix in ("member", "place", "beaten")
    )
    dedup_key = F.concat(
        F.unhex(F.md5(sanitize_text(text_col))), sanitize_text(id_col).cast("binary")
    )
    sort_key = F.struct(
        F.isnull(id_col), F.col(id_col).alias("id"), dedup_key.alias(key_col)
    )
    fingerprint_expr = fingerprint(text_col, shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(sort_key.alias("entry"), fingerprint_expr)
    )
    min_entry = F.min("entry").alias("entry")
    components_df = _add_component_root(
        fingerprints_df.groupBy("fingerprint").agg(min_entry), max_distance, shard_size
    )
    canonical_df = (
        components_df.groupBy("root")
        .agg(min_entry)
        .select("entry", F.lit(-1).alias("rows"))
    )
    duplicates_df = materialize(
        canonical_df.union(fingerprints_df.select("entry", F.lit(1)))
        .groupBy("entry.id", f"entry.{key_col}")
        .agg(F.sum("rows").alias("rows"), (F.min("rows") > 0).alias(drop_all_col))
        .filter(F.col("rows") > 0)
    )

    may_be_duplicate = bloom_might_contain(F.col(id_col), duplicates_df.select("id"))
    candidates_df = documents.filter(may_be_duplicate).withColumn(key_col, dedup_key)
    tiebreaker = F.xxhash64(F.to_json(F.struct("*").dropFields(text_col)))
    deduplicated_df = (
        top_n_per_group(candidates_df, [key_col], [tiebreaker], 1, rank_col)
        .join(duplicates_df.select(key_col, drop_all_col), key_col, "left")
        .filter(~F.col(drop_all_col).eqNullSafe(True))
    )
    return documents.filter(~may_be_duplicate).union(
        deduplicated_df.drop(key_col, rank_col, drop_all_col)
    )
