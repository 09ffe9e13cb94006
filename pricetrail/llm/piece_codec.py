"""SentencePiece encoding and decoding of text columns, matching the library's output exactly.

No shuffle is needed. Each task splits its texts into words, runs vectorised BPE on the distinct
words (`piece_merges`), and uses byte fallback for out-of-vocabulary characters. The `sentencepiece`
library is only used to load the model, so executors need neither the library nor the model file.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricetrail.llm.columns import apply_in_slices, sanitize_text
from pricetrail.llm.piece_merges import ABSORBED, MergeTable
from pricetrail.llm.piece_models import (
    UnsupportedTokenizerError,
    split_with_prefix_space,
    get_text_pieces,
)
from pricetrail.llm.ragged import (
    strings_to_code_points,
    build_list_array,
    lengths_to_offsets,
    build_struct_array,
    strings_to_utf8,
    utf8_widths,
    flatten_list_array,
)

# Detects unsupported models: those that normalise text, trim spaces, lack byte pieces or aren't BPE.
_PROBE_TEXT = "  Tokenization\tof ﬁne  cafés, Ａ\u0301 \U000e0041 12345 unbeknownst\n "

# Placeholder for control ids during decoding. Neither 0xFF nor 0xFE occurs in valid UTF-8.
_EMPTY_PIECE_MARKER = b"\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcfe]")


class PieceVocabulary:
    """Encodes and decodes Arrow arrays using a BPE model with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        pieces = get_text_pieces(model)
        vocab_size = model.get_piece_size()
        self._merges = MergeTable(pieces, vocab_size)
        self._end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        surfaces = {
            piece_id: bytes([min(byte, 0xFE)])
            for byte, piece_id in enumerate(self._byte_ids)
        }
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        surfaces |= {piece.id: piece.text.encode() for piece in pieces}
        surfaces_by_id = [
            surfaces.get(piece_id, _EMPTY_PIECE_MARKER)
            for piece_id in range(vocab_size)
        ]
        self._surfaces = pa.array(surfaces_by_id, pa.large_binary())
        self._spaced = frozenset(
            piece.id for piece in pieces if piece.text.startswith(" ")
        )

        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            [*model.encode(_PROBE_TEXT), self._end_id]
        ]:
            raise UnsupportedTokenizerError(
                f"{model_file} is not a BPE model with byte fallback and without normalisation."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, followed by the EOS id."""
        words = split_with_prefix_space(texts)
        ids, offsets = flatten_list_array(
            words.concatenate(self._encode_words(words.distinct))
        )
        ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
        return build_list_array(ids_with_eos, offsets + np.arange(len(offsets)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = strings_to_code_points(words)
        symbols = self._merges.place(code_points, offsets)
        is_unknown = symbols >= self._merges.first_unknown
        token_counts = (symbols != ABSORBED).astype(np.int64)
        token_counts[is_unknown] = utf8_widths(code_points[is_unknown])
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids >= self._merges.first_unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return build_list_array(ids, lengths_to_offsets(token_counts)[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_list_array(id_lists)
        utf8, byte_offsets = strings_to_utf8(self._surfaces.take(ids))
        return pa.array(
            [
                self._text(
                    utf8[byte_offsets[start] : byte_offsets[end]].tobytes(),
                    ids[start:end],
                )
                for start, end in zip(offsets[:-1], offsets[1:])
            ],
            pa.string(),
        )

    def _text(self, surface: bytes, ids: np.ndarray) -> str:
        """Strip the prefix space added during encoding and replace each invalid UTF-8 byte."""
        stripped = surface.lstrip(_EMPTY_PIECE_MARKER)
        if stripped and ids[len(surface) - len(stripped)] in self._spaced:
            stripped = stripped[1:]
        try:
            return stripped.rstrip(_EMPTY_PIECE_MARKER).decode()
        except UnicodeDecodeError:
            parts = (
                part.decode(errors="surrogateescape")
                for part in stripped.split(_EMPTY_PIECE_MARKER)
            )
            return _INVALID_BYTE_PATTERN.sub("\ufffd", "".join(parts))


class PieceCodec:
    """Column expressions for one model. Broadcasts its lookup tables, bounded by vocabulary size."""

    def __init__(self, spark: SparkSession, model_file: str):
        self._vocabulary = spark.sparkContext.broadcast(PieceVocabulary(model_file))

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token ids plus EOS. Null or empty text yields only the EOS id."""
        vocab_bc = self._vocabulary
        return apply_in_slices(
            lambda texts: vocab_bc.value.encode(texts),
            sanitize_text(text_col),
            "array<int>",
        )

    def decode(self, ids_col: str = "ids") -> Column:
        """Decode a column of token ids. Nulls produce no text; out-of-range ids raise an error."""
        vocab_bc = self._vocabulary
        return apply_in_slices(
            lambda id_lists: vocab_bc.value.decode(id_lists),
            F.array_compact(ids_col),
            "string",
        )

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode in a single Python UDF, returning a struct of `ids` and `decoded`."""
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocab_bc.value.encode(texts)
            return build_struct_array(ids=ids, decoded=vocab_bc.value.decode(ids))

        return apply_in_slices(
            encode_and_decode, sanitize_text(text_col), "ids array<int>, decoded string"
        )
