"""Encode texts with a `tokenizers` file, caching the token ids of common words."""

import os
from functools import cached_property
from itertools import chain, compress, islice, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from pricetrail.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    strings_to_utf8,
    flatten_list_array,
)
from pricetrail.llm.words import split_at_word_ends

# Limit the cache to about 80 MB per worker.
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_WORD_BATCH_SIZE = 200

# Delimits the words in one tokenizer call. Unicode reserves this noncharacter for internal use.
_SEPARATOR = "\ufdd0"

# Used to check whether a tokenizer encodes each word, with its leading space, independently.
PROBE_TEXT = (
    " It's  one CAFÉ,\n\n\tof the  12345 (naive) ones.\r\nIn New York\u00a0  漢字 \n"
)


def _find_boundary_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return the ASCII punctuation that the tokenizer never merges with a preceding letter."""
    if tokenizer.pre_tokenizer is None:
        return b""
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def is_word_boundary(char: str) -> bool:
        _, first_span = tokenizer.pre_tokenizer.pre_tokenize_str(f"it{char}s")[0]
        return first_span == (0, 2) and char not in added_token_chars

    return "".join(filter(is_word_boundary, punctuation)).encode()


class WordEncoder:
    """A caching `Tokenizer.encode(text, add_special_tokens=False)` with no truncation or padding.

    With `plain_specials`, special token strings are treated as ordinary text. Falls back to
    encoding whole texts if the tokenizer uses context across whitespace or inserts whitespace.
    Broadcast the encoder so that each worker reuses its word cache across tasks.
    """

    def __init__(self, tokenizer_path: str, plain_specials: bool = False):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        self.vocabulary_size = 1 + max(self.tokenizer.get_vocab().values())
        self._marks = _find_boundary_punctuation(self.tokenizer)
        self._known: dict[str, bytes] = {}
        probe = pa.array([PROBE_TEXT])
        self._by_word = self._encode_by_word(probe) == self._encode_each([PROBE_TEXT])

    def __getstate__(self) -> dict:
        """Exclude loaded tokenizers from pickling, so a worker loads only the one it needs."""
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, Tokenizer)
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating(self) -> Tokenizer:
        """A tokenizer with `_SEPARATOR` as an added token, so each segment is encoded separately."""
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._encode_by_word(texts)
        return self._encode_each(texts.to_pylist())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids, offsets = flatten_list_array(id_lists)
        sequences = [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        return self.tokenizer.decode_batch(sequences, skip_special_tokens=False)

    def _load(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_at_word_ends(texts, self._marks)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            packed_ids[indices] = self._encode_joined(distinct_words[indices].tolist())
        is_cacheable = (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            for word in distinct_words[cache_misses]
        )
        free_slots = _WORD_CACHE_SIZE - len(self._known)
        self._known.update(
            islice(
                compress(
                    zip(distinct_words[cache_misses], packed_ids[cache_misses]),
                    is_cacheable,
                ),
                free_slots,
            )
        )
        data, offsets = strings_to_utf8(pa.array(packed_ids, pa.large_binary()))
        return words.concatenate(build_list_array(data.view(np.int32), offsets // 4))

    def _encode_joined(self, words: list[str]) -> np.ndarray:
        """Return each word's token ids as bytes, in one call unless a word contains the separator."""
        tokenizer = self._separating
        (encoding,) = tokenizer.encode_batch_fast(
            [_SEPARATOR.join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        separator_indices = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
        if len(separator_indices) == len(words) - 1:
            offsets = lengths_to_offsets(
                np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
            )
            ids = np.delete(ids, separator_indices)
        else:
            ids, offsets = flatten_list_array(self._encode_each(words))
        data = ids.tobytes()
        return np.array(
            [data[start:end] for start, end in pairwise((4 * offsets).tolist())], object
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return build_list_array(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        )
