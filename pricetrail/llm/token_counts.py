"""Count tokens per document under a unigram model, without materializing the tokens.

A unigram tokenizer (Kudo, 2018) segments each pre-token into its most likely sequence of pieces.
The forward score of a prefix depends only on that prefix, so each task builds a trie of its
distinct pre-tokens and scores every node once, however many pre-tokens share it. A pre-token's
terminal node holds its token count, and these counts are summed per document. No shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pricetrail.llm.columns import apply_in_slices, sanitize_text, with_struct_fields
from pricetrail.llm.piece_models import split_with_prefix_space, get_text_pieces
from pricetrail.llm.ragged import (
    IntegerHashMap,
    strings_to_code_points,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    build_struct_array,
    utf8_widths,
)

# Out-of-vocabulary characters score this much below the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

# Quantize scores to this step so that sums are exact and rounding errors can't break ties.
_SCORE_STEP = 2.0**-20


def load_unigram_scores(model_file: str) -> dict[str, float]:
    """Load the log probability of each piece in a SentencePiece model.

    Unigram models store these directly. BPE scores are integers that only rank pieces by
    frequency, so the ranks are converted to probabilities using Zipf's law. The resulting counts
    are those of a unigram tokenizer with the same vocabulary and only approximate the BPE counts.
    """
    pieces = get_text_pieces(SentencePieceProcessor(model_file=model_file))
    if not all(piece.score.is_integer() for piece in pieces):
        return {piece.text: piece.score for piece in pieces}
    pieces.sort(key=lambda piece: -piece.score)
    weights = 1 / np.arange(1, len(pieces) + 1)
    return dict(
        zip((piece.text for piece in pieces), np.log(weights / weights.sum()).tolist())
    )


@dataclass(frozen=True)
class PrefixTrie:
    """An array-backed trie. Node 0 is the root (empty prefix), and nodes are ordered by depth."""

    parent: np.ndarray
    character: np.ndarray
    level_offsets: np.ndarray
    terminal: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "PrefixTrie":
        """Build a trie from distinct, non-empty words, sorting to make shared prefixes adjacent."""
        order = pc.sort_indices(words).to_numpy()
        chars, offsets = strings_to_code_points(words.take(order))
        word_idx = row_indices(offsets)
        depth = positions_in_row(offsets) + 1
        prev_word_length = np.append(0, np.diff(offsets))[word_idx]
        prev_word_chars = chars[np.arange(len(chars)) - prev_word_length]
        mismatch_cumsum = lengths_to_offsets(
            (depth > prev_word_length) | (chars != prev_word_chars)
        )
        node_positions = np.flatnonzero(
            mismatch_cumsum[1:] > mismatch_cumsum[offsets[word_idx]]
        )
        node_positions = node_positions[
            np.argsort(depth[node_positions], kind="stable")
        ]

        # A word's prefix maps to the last node created at that depth by it or an earlier word.
        node_keys = depth[node_positions] << 32 | word_idx[node_positions]
        parent = np.searchsorted(node_keys, node_keys - (1 << 32), side="right")
        terminal = np.empty(len(words), np.int64)
        terminal_keys = np.diff(offsets) << 32 | np.arange(len(words))
        terminal[order] = np.searchsorted(node_keys, terminal_keys, side="right")
        level_offsets = 1 + lengths_to_offsets(np.bincount(depth[node_positions])[1:])
        return cls(
            np.append(0, parent),
            np.append(0, chars[node_positions]),
            level_offsets,
            terminal,
        )


class UnigramCounter:
    """Counts tokens in the Viterbi segmentation for given piece scores. Ties favor fewer tokens.

    Costs are complex numbers: the negative log probability plus `1j` per token. NumPy compares
    complex numbers by real part first, so a single minimum yields both the score and the count.
    """

    def __init__(self, scores: Mapping[str, float]):
        suffixes = sorted(
            {piece[start:] for piece in scores for start in range(len(piece) + 1)}
        )
        state_ids = {suffix: i for i, suffix in enumerate(suffixes)}
        self._longer_ending = IntegerHashMap(
            {
                state_ids[suffix[1:]] << 32 | ord(suffix[0]): state_ids[suffix]
                for suffix in suffixes[1:]
            },
            0,
        )
        unk_score = min(scores.values()) - UNKNOWN_PENALTY
        state_scores = np.array(
            [unk_score, *(scores.get(suffix, unk_score) for suffix in suffixes[1:])]
        )
        self._cost = np.round(-state_scores / _SCORE_STEP) * _SCORE_STEP + 1j
        self._is_piece = np.array(
            [False, *(suffix in scores for suffix in suffixes[1:])]
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens = split_with_prefix_space(texts)
        trie = PrefixTrie.of(pretokens.distinct)
        total_costs = pretokens.total(self._forward(trie)[trie.terminal])
        return build_struct_array(
            n_pretokens=pretokens.counts,
            n_tokens=total_costs.imag.astype(np.int64),
            log_probability=0.0 - total_costs.real,
        )

    def _last_pieces(
        self, trie: PrefixTrie
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, start node and cost of every piece that ends at a trie node."""
        end_node = np.arange(1, len(trie.parent))
        start_node = trie.parent[end_node]
        state = self._longer_ending[trie.character[end_node]]
        # Byte fallback: an out-of-vocabulary character takes one token per UTF-8 byte.
        extra_tokens = np.where(
            self._is_piece[state], 0, utf8_widths(trie.character[end_node]) - 1
        )
        edges = [(end_node, start_node, self._cost[state] + 1j * extra_tokens)]
        while len(active := np.flatnonzero((state != 0) & (start_node != 0))):
            end_node = end_node[active]
            start_node = start_node[active]
            state = state[active].astype(np.int64)
            state = self._longer_ending[state << 32 | trie.character[start_node]]
            start_node = trie.parent[start_node]
            is_piece = self._is_piece[state]
            edges.append(
                (end_node[is_piece], start_node[is_piece], self._cost[state[is_piece]])
            )
        return tuple(map(np.concatenate, zip(*edges)))

    def _forward(self, trie: PrefixTrie) -> np.ndarray:
        """Compute the minimum cost of each prefix, one trie level at a time."""
        end_node, start_node, cost = self._last_pieces(trie)
        order = np.argsort(end_node, kind="stable")
        start_node = start_node[order]
        cost = cost[order]
        offsets = lengths_to_offsets(np.bincount(end_node))
        min_cost = np.zeros(len(trie.parent), complex)
        for level_start, level_end in zip(
            trie.level_offsets[:-1], trie.level_offsets[1:]
        ):
            edges = slice(offsets[level_start], offsets[level_end])
            candidates = min_cost[start_node[edges]] + cost[edges]
            min_cost[level_start:level_end] = np.minimum.reduceat(
                candidates, offsets[level_start:level_end] - edges.start
            )
        return min_cost


def count_tokens(
    documents: DataFrame, scores: Mapping[str, float], text_col: str = "text"
) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and `log_probability` for each text's most likely segmentation.

    `scores` maps each piece, written with literal spaces, to its log probability. A pre-token is a
    word with its leading spaces, and a space is prepended to the first word. Text is not normalized
    and BOS/EOS tokens are not counted, so all three columns are 0 for null or empty text.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        UnigramCounter(scores)
    )
    counts = apply_in_slices(
        lambda texts: broadcast_counter.value.count(texts),
        sanitize_text(text_col),
        "n_pretokens long, n_tokens long, log_probability double",
    )
    return with_struct_fields(documents, counts)
