"""Vectorised byte-pair encoding (BPE) merges for batches of words, stored as flat symbol arrays."""

from collections.abc import Sequence

import numpy as np

from pricetrail.llm.piece_models import Piece
from pricetrail.llm.ragged import (
    IntegerHashMap,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    concat_ranges,
)

# Marks a character that has been merged into the preceding piece.
ABSORBED = -1

# Longer words are merged in segments of this many characters, provided the result is the same.
_SEGMENT_SIZE = 128


class MergeTable:
    """Maps pairs of adjacent symbols to their merged piece and its merge rank.

    A symbol is a piece id. Values from `first_unknown` upwards are out-of-vocabulary characters.
    """

    def __init__(self, pieces: Sequence[Piece], first_unknown: int):
        symbols = {piece.text: piece.id for piece in pieces}
        unknown_chars = sorted(
            {character for piece in pieces for character in piece.text} - set(symbols)
        )
        symbols |= {
            character: first_unknown + i for i, character in enumerate(unknown_chars)
        }
        self.first_unknown = first_unknown
        self._nothing = first_unknown + len(unknown_chars)
        self._characters = IntegerHashMap(
            {ord(text): symbol for text, symbol in symbols.items() if len(text) == 1},
            self._nothing,
        )
        pairs = [
            (symbols[piece.text[:split]], symbols[piece.text[split:]], piece.id)
            for piece in pieces
            for split in range(1, len(piece.text))
            if piece.text[:split] in symbols and piece.text[split:] in symbols
        ]
        self._pairs = IntegerHashMap(
            {a << 32 | b: merged_id for a, b, merged_id in pairs}, self._nothing
        )

        # Equal scores share a rank, and ties go to the leftmost pair.
        self._rank = np.full(self._nothing + 1, self._nothing, np.int32)
        _, ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)
        self._rank[[piece.id for piece in pieces]] = ranks

        # All pairs of the same rank in a word can be merged in one step, unless the first merge
        # could create a pair with equal or higher priority than the rest.
        self._together = np.ones(self._nothing + 1, bool)
        *operand_ranks, merged_rank = self._rank[
            np.array(pairs, np.int64).reshape(-1, 3).T
        ]
        for operand_rank in operand_ranks:
            self._together[operand_rank[merged_rank <= operand_rank]] = False

    def place(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the merges and return the symbol starting at each character, or `ABSORBED`."""
        symbols = self._characters[code_points]
        word_ids = row_indices(offsets).astype(np.int32)
        in_long_word = (np.diff(offsets) > _SEGMENT_SIZE)[word_ids]
        result = np.empty_like(symbols)
        result[~in_long_word] = self._merge(
            symbols[~in_long_word], word_ids[~in_long_word]
        )
        if in_long_word.any():
            result[in_long_word] = self._merge_long(
                symbols[in_long_word], positions_in_row(offsets)[in_long_word]
            )
        return result

    def _joined(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Look up the piece formed by merging each symbol at `idx` with its right neighbour."""
        pieces = self._pairs[symbols[idx].astype(np.int64) << 32 | symbols[idx + 1]]
        return np.where(word_ids[idx] == word_ids[idx + 1], pieces, self._nothing)

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Merge each word's highest-priority pair and compact the arrays, until no merges remain."""
        result = np.full(len(symbols), ABSORBED, np.int32)
        symbols, original_idx = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
        merged_ids = np.full(len(symbols), self._nothing, np.int32)
        stale = np.ones(len(symbols), bool)
        while len(symbols):
            idx = np.flatnonzero(stale[:-1])
            merged_ids[idx] = self._joined(symbols, word_ids, idx)
            rank = self._rank[merged_ids]
            starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            best_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word_ids))
            )
            is_active = best_rank != self._nothing
            finished_idx = np.flatnonzero(~is_active)
            result[original_idx[finished_idx]] = symbols[finished_idx]

            idx = self._leftmost(
                np.flatnonzero(is_active & (rank == best_rank)), word_ids, rank
            )
            symbols[idx] = merged_ids[idx]
            is_active[idx + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[idx] = True
            active_idx = np.flatnonzero(is_active)
            symbols, word_ids, original_idx, merged_ids, stale = (
                values[active_idx]
                for values in (symbols, word_ids, original_idx, merged_ids, stale)
            )
            stale[:-1] |= stale[1:]
            merged_ids[-1:] = self._nothing
        return result

    def _leftmost(
        self, idx: np.ndarray, word_ids: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Select each word's first top-ranked pair or, if safe, all non-overlapping ones from the left."""
        is_first = np.diff(word_ids[idx], prepend=-1) != 0
        run_start = np.maximum.accumulate(
            np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
        )
        return idx[is_first | self._together[rank[idx]] & ((idx - run_start) & 1 == 0)]

    def _merge_long(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Merge long words in segments, since each merge step scans the whole word.

        The result is correct if and only if any two adjacent pieces stay separate when re-encoded
        alone. A split that fails this check is dropped, with a growing window of its word's next splits.
        """
        splits = np.flatnonzero((positions > 0) & (positions % _SEGMENT_SIZE == 0))
        drop_window = _SEGMENT_SIZE
        while True:
            is_segment_start = positions == 0
            is_segment_start[splits] = True
            result = self._merge(symbols, np.cumsum(is_segment_start, dtype=np.int32))
            starts = np.append(np.flatnonzero(result != ABSORBED), len(result))
            right_idx = np.searchsorted(starts, splits)
            pair_starts = starts[right_idx - 1]
            lengths = starts[right_idx + 1] - starts[right_idx - 1]
            offsets = lengths_to_offsets(lengths)
            merged_pairs = self._merge(
                symbols[concat_ranges(pair_starts, lengths)], row_indices(offsets)
            )
            failed = merged_pairs[offsets[:-1] + splits - pair_starts] == ABSORBED
            if not failed.any():
                return result
            last_failed = np.maximum.accumulate(np.where(failed, splits, -1))
            splits = splits[
                (last_failed < splits - positions[splits])
                | (splits - last_failed >= drop_window)
            ]
            drop_window *= 4
