"""Test token IDs against the SentencePiece library and unigram counts against a naive search."""

from functools import cache
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricetrail.llm import queries
from pricetrail.llm.piece_codec import PieceCodec, PieceVocabulary
from pricetrail.llm.token_counts import (
    UNKNOWN_PENALTY,
    PrefixTrie,
    UnigramCounter,
    count_tokens,
    load_unigram_scores,
)
from tests.llm.texts import (
    PIECE_MODEL,
    assert_same_rows,
    write_data_dir,
    documents,
    build_edge_case_rows,
    generate_prose,
    table,
)

REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=PIECE_MODEL)
FRAGMENTS = st.sampled_from(
    [" ", "a", "ab", "the", "-", "=", "\n", "é", "▁", "in", "0", "."]
)
RUNS = st.builds(str.__mul__, FRAGMENTS, st.sampled_from([1, 1, 2, 3, 5, 17, 130, 300]))
TEXTS = st.lists(RUNS | st.text(max_size=4), max_size=12).map("".join)


@cache
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(PIECE_MODEL)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(texts):
    assert vocabulary().encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts, add_eos=True)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([229, 153, 132, 2])
    )
)
def test_decode_matches_sentencepiece(ids):
    decoded = vocabulary().decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_PROCESSOR.decode(ids)]


def test_encode_matches_sentencepiece_on_very_long_words():
    texts = [
        "a" * 100_001,
        " " * 100_095 + "hello",
        "".join(generate_prose(3, 10_000).split()),
    ]
    assert vocabulary().encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts, add_eos=True)


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, tmp_path):
    def expected_summary(text):
        ids = REFERENCE_PROCESSOR.encode(text or "", add_eos=True)
        digest_inputs = (" ".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        return len(ids), *(
            sha256(value.encode()).hexdigest() for value in digest_inputs
        )

    rows = build_edge_case_rows()
    result = queries.piece_round_trip(
        spark, write_data_dir(tmp_path, documents=table(rows))
    )
    assert_same_rows(
        result, [(doc_id, *expected_summary(text)) for doc_id, text in rows]
    )


def test_encodes_and_decodes_as_separate_columns(spark):
    codec = PieceCodec(spark, PIECE_MODEL)
    for rows, expected in (
        ([(1, None), (2, " two  words")], [("",), (" two  words",)]),
        ([], []),
    ):
        encoded_df = documents(spark, rows, "ids").withColumn("ids", codec.encode())
        assert_same_rows(encoded_df.select(codec.decode()), expected)


def reference_best_split(
    text: str | None, scores: dict[str, float]
) -> tuple[float, int]:
    """Return the best segmentation's cost and token count, using Viterbi over the whole text."""
    text = " " + text.replace("▁", " ") if text else ""
    best = [(0.0, 0)]
    unknown_cost = UNKNOWN_PENALTY - min(scores.values())
    for end in range(1, len(text) + 1):
        candidates = [
            (best[-1][0] + unknown_cost, best[-1][1] + len(text[end - 1].encode()))
        ]
        for start in range(max(0, end - 16), end):
            if text[start:end] in scores:
                candidates.append(
                    (best[start][0] - scores[text[start:end]], best[start][1] + 1)
                )
        best.append(min(candidates))
    return best[-1]


def test_trie_shares_nodes_for_common_prefixes():
    trie = PrefixTrie.of(pa.array(["cart", "car", "do", "cat"]))
    assert "".join(map(chr, trie.character[1:])) == "cdaortt"
    assert trie.parent.tolist() == [0, 0, 0, 1, 2, 3, 3, 5]
    assert trie.terminal.tolist() == [7, 5, 4, 6]


@settings(deadline=None, database=None)
@given(st.lists(st.text(" abcé", max_size=12), min_size=1, max_size=6))
def test_token_counts_match_reference_on_tied_segmentations(texts):
    scores = {
        " ": -1.0,
        "a": -1.0,
        "b": -2.0,
        "ab": -3.0,
        " a": -1.0,
        "bcé": -4.0,
        "aaa": -3.0,
    }
    counts = UnigramCounter(scores).count(pa.array(texts)).to_pylist()
    actual = [(-row["log_probability"], row["n_tokens"]) for row in counts]
    assert actual == [reference_best_split(text, scores) for text in texts]


def test_token_counts_match_reference_on_edge_cases(spark, tmp_path):
    rows = build_edge_case_rows()
    scores = load_unigram_scores(PIECE_MODEL)
    result = queries.unigram_token_counts(
        spark, write_data_dir(tmp_path, documents=table(rows))
    )
    expected = [
        (doc_id, reference_best_split(text, scores)[1]) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_tokens"), expected)


def test_count_tokens_overwrites_conflicting_columns_and_handles_empty_input(spark):
    for rows, expected in (([(1, "a a")], [(1, "a a", 2, "mine", 2, -2.0)]), ([], [])):
        result = count_tokens(
            documents(spark, rows, "n_tokens", "_record"), {" a": -1.0}
        )
        assert_same_rows(result, expected)
