"""Test multi-pattern search and benchmark overlap against brute-force references."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from pricetrail.llm import queries
from pricetrail.llm.decontamination import find_contamination
from pricetrail.llm.wu_manber import WuManber
from tests.llm.texts import (
    assert_same_rows,
    write_data_dir,
    documents,
    build_edge_case_rows,
    generate_prose,
    table,
)

PASSAGE = generate_prose(7, 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[10:25])),
    (11, "B, c; A"),
    (12, "two"),
    (13, None),
    (14, "..."),
    (None, "one"),
]
ROWS = build_edge_case_rows(
    " ".join(PASSAGE[:12]),
    " ".join(PASSAGE[12:20]),
    "-".join(PASSAGE) * 2,
    " ".join(PASSAGE[:13]) + " w" * 247,
    " ".join(PASSAGE[:13]) + " w" * 248,
)


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def overlap(text: str | None) -> tuple[int, int, list[str]]:
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = words(item)
        ngram_size = min(13, len(item))
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if doc_words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def make_benchmark_table(items) -> pa.Table:
    return table(items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 2, 3_000)
    symbols = rng.integers(0, 2, 60)
    starts = np.arange(len(symbols) - length + 1)
    windows = [
        np.lib.stride_tricks.sliding_window_view(seq, length) for seq in (text, symbols)
    ]
    expected = np.nonzero((windows[0][:, None] == windows[1]).all(axis=2))
    assert sorted(zip(*WuManber(symbols, starts, length).search(text))) == sorted(
        zip(*expected)
    )


def test_overlap_matches_reference_on_edge_cases(spark, tmp_path):
    def expected_summary(text):
        n_words, n_hit, items = overlap(text)
        digest = sha256(",".join(items).encode()).hexdigest()
        return n_words, n_hit, len(items), digest, 0 < n_hit and 20 * n_hit >= n_words

    data_dir = write_data_dir(
        tmp_path, documents=table(ROWS), benchmark=make_benchmark_table(BENCHMARK_ITEMS)
    )
    expected = [(doc_id, *expected_summary(text)) for doc_id, text in ROWS]
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_multi_pass_search_matches_reference(spark):
    docs_df = documents(spark, ROWS, "items", "_so_far")
    benchmark_df = spark.createDataFrame(make_benchmark_table(BENCHMARK_ITEMS))
    result = find_contamination(docs_df, benchmark_df, bytes_per_pass=250)
    expected = [(*overlap(text), "mine") for _, text in ROWS]
    assert_same_rows(result.select("n_words", "n_hit", "items", "_so_far"), expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark_df = spark.createDataFrame(make_benchmark_table([]))
    result = find_contamination(
        documents(spark, [(1, generate_prose(1)), (2, None)]), empty_benchmark_df
    )
    assert_same_rows(
        result.select("n_words", "contaminated"), [(120, False), (0, False)]
    )
    assert find_contamination(documents(spark, []), empty_benchmark_df).collect() == []
