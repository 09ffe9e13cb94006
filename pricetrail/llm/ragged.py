"""Utilities for ragged arrays: variable-length rows stored as flat NumPy arrays.

Row `i` is `values[offsets[i]:offsets[i + 1]]`. Arrow uses the same layout for strings and lists, so
a batch can be processed without creating a Python object per element.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return concat_ranges(0, np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently, so rounding errors don't cross rows. Empty rows sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def strings_to_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_strings(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `strings_to_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8)
    )


def strings_to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array, which must not contain nulls."""
    utf8, offsets = strings_to_utf8(strings)
    code_points = np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points, lengths_to_offsets(row_sums(utf8 & 0xC0 != 0x80, offsets))


def utf8_widths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right")


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize_tuples(*columns: np.ndarray) -> np.ndarray:
    """Encode tuples of int32 column values as zero-based codes, in order of first appearance."""
    tuples = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(tuples), [None, pa.py_buffer(tuples.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def fibonacci_hash(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash integers to `bits` bits, using 2**64 divided by the golden ratio as the multiplier."""
    product = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (product >> np.uint64(64 - bits)).view(np.int64)


class IntegerHashMap:
    """A linear-probing hash map of non-negative integer keys and values, with vectorized lookup."""

    def __init__(self, entries: Mapping[int, int], default: int):
        self._bits = (4 * len(entries) + 1).bit_length()
        keys = [-1] * (2**self._bits + len(entries))
        values = [default] * len(keys)
        slots = fibonacci_hash(np.array([*entries], np.int64), self._bits)
        for key, slot in zip(entries, slots.tolist()):
            slot = keys.index(-1, slot)
            keys[slot], values[slot] = key, entries[key]
        self._keys = np.array(keys, np.int64)
        self._values = np.array(values, np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = fibonacci_hash(keys, self._bits)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._values[slots]
