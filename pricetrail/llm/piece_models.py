"""Read a SentencePiece vocabulary and pre-tokenize text at word boundaries, which no piece spans."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pricetrail.errors import PricetrailError
from pricetrail.llm.words import Words, split_before_spaces

# SentencePiece's space marker. It is also treated as a space when it appears in input text.
SPACE_MARK = "\u2581"


class UnsupportedTokenizerError(PricetrailError):
    """Raised when a tokenizer's settings would make an operator's ids differ from its library's."""


@dataclass(frozen=True)
class Piece:
    id: int
    text: str
    score: float


def get_text_pieces(model: SentencePieceProcessor) -> list[Piece]:
    """Return text pieces with spaces restored, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        Piece(
            piece_id,
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "),
            model.get_score(piece_id),
        )
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    if any(" " in piece.text.lstrip(" ") for piece in pieces):
        raise UnsupportedTokenizerError("The model has pieces that span several words.")
    return pieces


def split_with_prefix_space(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text, then split before each run of spaces."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    return split_before_spaces(pc.if_else(pc.equal(texts, ""), texts, prefixed), b" ")
