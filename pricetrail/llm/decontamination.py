"""Detect benchmark contamination in training documents by exact n-gram matching.

The benchmark items' word n-grams are broadcast, and each task runs a Wu-Manber search over its
documents, with words as the symbols. Documents are never shuffled, so a passage shared by many of
them causes no skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.columns import (
    apply_in_slices,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from pricetrail.llm.ragged import (
    build_list_array,
    factorize_tuples,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
)
from pricetrail.llm.words import Words, split_words
from pricetrail.llm.wu_manber import WuManber
from pricetrail.sources.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Maximum benchmark text per broadcast, unless a single item is larger. The search index takes about
# ten times as much memory as the text.
BENCHMARK_BYTES_PER_PASS = 8 * 1024 * 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OVERLAP_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, items array<string>"
)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


class _NgramIndex:
    """Inverted index from distinct n-grams of one length to the items that contain them."""

    def __init__(self, words: Words, items: np.ndarray, ngram_size: int):
        counts = words.counts[items] - ngram_size + 1
        starts = concat_ranges(words.offsets[items], counts)
        ngram_ids = factorize_tuples(
            *(words.ids[starts + offset] for offset in range(ngram_size))
        )
        _, first_indices = np.unique(ngram_ids, return_index=True)
        self._patterns = WuManber(words.ids, starts[first_indices], ngram_size)
        postings = np.unique(ngram_ids * np.int64(2**32) + items.repeat(counts))
        ngram_ids, self._items = np.divmod(postings, 2**32)
        self._item_offsets = lengths_to_offsets(np.bincount(ngram_ids))

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the starts and ends of all matches, and the packed `(text, item)` index pairs."""
        starts, ngram_ids = self._patterns.search(symbols)
        ends = starts + self._patterns.length
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        text_indices, ngram_ids = np.divmod(
            np.unique(text_indices[in_bounds] * 2**32 + ngram_ids[in_bounds]), 2**32
        )
        posting_starts = self._item_offsets[ngram_ids]
        counts = self._item_offsets[ngram_ids + 1] - posting_starts
        pairs = np.unique(
            text_indices.repeat(counts) * 2**32
            + self._items[concat_ranges(posting_starts, counts)]
        )
        return starts[in_bounds], ends[in_bounds], pairs


class BenchmarkIndex:
    """Indexes a batch of items. Short items are indexed separately to keep Wu-Manber shifts long."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = _words(texts)
        lengths = np.minimum(words.counts, ngram_size)
        self._item_ids = item_ids
        self._vocabulary = words.distinct
        self._tables = [
            _NgramIndex(words, np.flatnonzero(lengths == length), length)
            for length in sorted({ngram_size, *lengths[lengths > 0].tolist()})
        ]

    def overlap(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        symbols = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        matches = [table.search(symbols, words.offsets) for table in self._tables]
        starts, ends, pairs = map(np.concatenate, zip(*matches))

        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = starts >= np.append(0, max_ends)[:-1]
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        hit_offsets = np.searchsorted(starts, words.offsets)
        text_starts = words.offsets[:-1].repeat(np.diff(hit_offsets))
        hits = build_struct_array(start=starts - text_starts, end=ends - text_starts)

        text_indices, item_indices = np.divmod(np.sort(pairs), 2**32)
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        items = build_list_array(self._item_ids.take(item_indices), item_offsets)
        return build_struct_array(
            n_words=words.counts, hits=build_list_array(hits, hit_offsets), items=items
        )


def _iter_benchmark_batches(
    items: DataFrame, limit: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield at least one batch of item ids and texts, fetching one partition at a time."""
    ids, texts, batch_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + len(item_id or "") + 1
        if ids and batch_bytes + item_bytes > limit:
            yield pa.array(ids, pa.string()), pa.array(texts, pa.string())
            ids, texts, batch_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        batch_bytes += item_bytes
    yield pa.array(ids, pa.string()), pa.array(texts, pa.string())


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by a sorted array of possibly overlapping spans."""

    def merge_span(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc[1], hit.end)
        return F.array(acc[0] + max_end - F.greatest(acc[1], hit.start), max_end)

    return F.aggregate(hits, F.lit([0, 0]).cast("array<long>"), merge_span)[0]


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Measure benchmark overlap, adding `n_words`, `n_hit`, `hits`, `items` and `contaminated`.

    Words are split on non-alphanumeric ASCII characters, and A to Z are lowercased. Each item
    contributes its n-grams of `ngram_size` words; a shorter item is a single n-gram, and an item
    without words has none. `hits` holds the `(start, end)` word spans covered by matching n-grams,
    `n_hit` counts those words, and `items` lists the matching item ids as sorted distinct strings.
    An item with a null id produces hits but isn't listed. A document is `contaminated` if it has
    hits covering at least `threshold_pct` percent of its words.

    A benchmark over `bytes_per_pass` takes several passes over the documents, with the same result.
    """
    sc = documents_df.sparkSession.sparkContext
    items_df = benchmark_df.select(
        F.col(item_id_col).cast("string"), sanitize_text(item_text_col)
    )
    results_col = unique_column_name(documents_df, "so_far")
    current_col = unique_column_name(documents_df, "latest")

    def find_overlap(index: BenchmarkIndex) -> Column:
        broadcast_index = sc.broadcast(index)
        return apply_in_slices(
            lambda texts: broadcast_index.value.overlap(texts),
            sanitize_text(text_col),
            _OVERLAP_SCHEMA,
        )

    df = documents_df.withColumn(results_col, F.array())
    for pass_index, (ids, texts) in enumerate(
        _iter_benchmark_batches(items_df, bytes_per_pass)
    ):
        # Materialize between passes so that a task holds only one batch's index at a time.
        df = (
            (materialize(df) if pass_index else df)
            .withColumn(
                current_col, find_overlap(BenchmarkIndex(ids, texts, ngram_size))
            )
            .withColumn(results_col, F.concat(results_col, F.array(current_col)))
            .drop(current_col)
        )
    pass_results = F.col(results_col)
    hits = F.sort_array(F.flatten(pass_results["hits"]))
    result = F.struct(
        pass_results[0]["n_words"].alias("n_words"),
        _count_covered_words(hits).alias("n_hit"),
        hits.alias("hits"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(pass_results["items"])))
        ).alias("items"),
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_pct * F.col("n_words")
    )
    return (
        with_struct_fields(df, result)
        .drop(results_col)
        .withColumn("contaminated", is_contaminated)
    )
