"""Split texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa

from pricetrail.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    row_sums,
    utf8_to_strings,
    strings_to_utf8,
)

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_WHITESPACE_BYTES = b"\x80\x81\x9a\xc2"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values) -> np.ndarray:
        """Given one value per distinct word, sum the values over each text's words."""
        return row_sums(np.asarray(word_values)[self.ids], self.offsets)

    def concatenate(self, word_values: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        gathered = word_values.take(self.ids)
        return build_list_array(
            gathered.values, gathered.offsets.to_numpy()[self.offsets]
        )


def split_words(texts: pa.Array, separators: bytes = ASCII_WHITESPACE) -> Words:
    """Split texts on runs of the ASCII `separators`, discarding the separators."""
    utf8, offsets = strings_to_utf8(texts)
    is_word_byte = ~_byte_membership_mask(utf8, separators)
    is_word_start = _text_start_mask(utf8, offsets)
    is_word_start[1:] |= ~is_word_byte[:-1]
    is_word_start &= is_word_byte
    return _dictionary_encode_words(
        utf8[is_word_byte],
        is_word_start[is_word_byte],
        row_sums(is_word_start, offsets),
    )


def split_before_spaces(texts: pa.Array, spaces: bytes) -> Words:
    """Split texts before each run of the ASCII `spaces`. Each word keeps its leading spaces."""
    utf8, offsets = strings_to_utf8(texts)
    is_space = _byte_membership_mask(utf8, spaces)
    is_word_start = _text_start_mask(utf8, offsets)
    is_word_start[1:] |= is_space[1:] & ~is_space[:-1]
    return _dictionary_encode_words(
        utf8, is_word_start, row_sums(is_word_start, offsets)
    )


def split_at_word_ends(texts: pa.Array, punctuation: bytes = b"") -> Words:
    """Split like `split_before_spaces` on ASCII whitespace, keeping Unicode whitespace runs intact.

    Also splits between an ASCII letter and a following character from the ASCII `punctuation`.
    """
    utf8, offsets = strings_to_utf8(texts)
    is_space = _byte_membership_mask(utf8, ASCII_WHITESPACE)
    is_word_start = np.zeros(len(utf8), bool)
    is_word_start[1:] = is_space[1:] & ~is_space[:-1]
    is_word_start[2:] &= ~_byte_membership_mask(utf8[:-2], _UNICODE_WHITESPACE_BYTES)
    before_punctuation = np.flatnonzero(_byte_membership_mask(utf8[1:], punctuation))
    is_word_start[before_punctuation + 1] = _byte_membership_mask(
        utf8[before_punctuation], ascii_letters.encode()
    )
    is_word_start |= _text_start_mask(utf8, offsets)
    return _dictionary_encode_words(
        utf8, is_word_start, row_sums(is_word_start, offsets)
    )


def count_matching_chars(strings: pa.Array, characters: bytes) -> np.ndarray:
    """Count occurrences of the ASCII `characters` in each string."""
    utf8, offsets = strings_to_utf8(strings)
    return row_sums(_byte_membership_mask(utf8, characters), offsets)


def _byte_membership_mask(utf8: np.ndarray, byte_set: bytes) -> np.ndarray:
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(utf8.tobytes().translate(lookup_table), bool)


def _text_start_mask(utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_text_start = np.zeros(len(utf8) + 1, bool)
    is_text_start[offsets] = True
    return is_text_start[:-1]


def _dictionary_encode_words(
    utf8: np.ndarray, is_word_start: np.ndarray, word_counts: np.ndarray
) -> Words:
    words = utf8_to_strings(
        utf8, np.append(np.flatnonzero(is_word_start), len(utf8))
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(word_counts)
    )
