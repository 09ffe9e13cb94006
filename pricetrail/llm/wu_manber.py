"""Wu-Manber multi-pattern matching (1994) over arrays of integer symbols."""

import numpy as np

from pricetrail.llm.ragged import fibonacci_hash

# The text is split into lanes of this many symbols. Each has a cursor, and all advance in lockstep.
_LANE_SIZE = 512


class WuManber:
    """Matches the patterns `symbols[start : start + length]` for each start in `starts`."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._symbols, self._starts = symbols, starts
        self._block = min(3, (length + 1) // 2)
        self._bits = max(16, (8 * len(starts)).bit_length())

        # Shift table for the block ending at the cursor: advance to align the block with its
        # rightmost occurrence in any pattern, or just past the block if no pattern contains it.
        self._shift = np.full(
            2**self._bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for block_end in range(self._block - 1, length):
            self._shift[self._block_hash(symbols, starts + block_end)] = (
                length - 1 - block_end
            )

        keys = self._bucket_key(symbols, starts)
        self._by_bucket = np.argsort(keys, kind="stable")
        self._bucket_keys = keys[self._by_bucket]

    def _block_hash(self, symbols: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(block_ends), np.int64)
        for offset in range(self._block):
            hashes = hashes * 0x1000193 + symbols[block_ends - offset]
        return fibonacci_hash(hashes, self._bits)

    def _bucket_key(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with the prefix hash to narrow it."""
        suffix_hash = self._block_hash(symbols, starts + self.length - 1)
        return suffix_hash << 32 | self._block_hash(symbols, starts + self._block - 1)

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table can't rule out."""
        cursors = np.arange(self.length - 1, len(text), _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shift[self._block_hash(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_ends) - (self.length - 1)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping ones."""
        positions = self.candidates(text)
        keys = self._bucket_key(text, positions)
        bucket_cursors = np.searchsorted(self._bucket_keys, keys, side="left")
        bucket_ends = np.searchsorted(self._bucket_keys, keys, side="right")
        matches = [(positions[:0], positions[:0])]
        while len(active := np.flatnonzero(bucket_cursors < bucket_ends)):
            positions = positions[active]
            bucket_cursors = bucket_cursors[active]
            bucket_ends = bucket_ends[active]
            pattern_ids = self._by_bucket[bucket_cursors]
            pattern_starts = self._starts[pattern_ids]
            is_match = np.ones(len(positions), bool)
            for offset in range(self.length):
                is_match &= (
                    text[positions + offset] == self._symbols[pattern_starts + offset]
                )
            matches.append((positions[is_match], pattern_ids[is_match]))
            bucket_cursors = bucket_cursors + 1
        return tuple(map(np.concatenate, zip(*matches)))
