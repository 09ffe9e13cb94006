"""Document quality filtering with weak supervision.

Each heuristic rule votes on a document or abstains. Rule accuracies are estimated from the whole
corpus (`label_model`), and a document is kept if it is more likely to be good than bad, so the
other rules can outweigh a single negative vote. The rules apply to any language with
space-delimited words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.columns import apply_in_slices, sanitize_text, with_struct_fields
from pricetrail.llm.label_model import LabelModel
from pricetrail.llm.ragged import (
    factorize_tuples,
    row_indices,
    row_sums,
    build_struct_array,
)
from pricetrail.llm.words import (
    ASCII_WHITESPACE,
    Words,
    count_matching_chars,
    split_words,
)
from pricetrail.sources.workspace import materialize

# Hard limits: documents outside them are rejected regardless of the rule votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = b"#*$%&|<>"

QUALITY_SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that occurs more than once",
    "n_lines": "lines with a word",
    "n_prose_lines": "lines that end like a sentence and have hardly any symbols",
    "n_plain_words": "words of letters, with no more than ordinary punctuation",
    "n_short_words": "plain words of up to three characters, as most function words are",
    "n_upper_words": "words of several characters whose letters are all capitals",
    "n_digits": "ASCII digits",
}

_PLAIN_WORD_PATTERN = r"""^[("'“„‘«¿¡]?\pL[\pL\pM'’-]*[)"”»]?[.,;:!?…]?[)"'”’»]?$"""
_TERMINAL_PUNCTUATION_PATTERN = r"""[\pL\pM\pN)][.!?…][)"'”’»]?\s*$"""


@dataclass(frozen=True)
class QualityRule:
    """A labeling function: votes -1 if SQL predicate `bad` holds, else 1 if `good` does, else 0."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Single-defect rules never vote positive: the absence of one defect doesn't imply quality.
RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    QualityRule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.17 * n_words",
    ),
    QualityRule(
        "sentences", "n_prose_lines < 0.12 * n_lines", "n_prose_lines > 0.9 * n_lines"
    ),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4.5 * n_words AND word_chars < 6.5 * n_words",
    ),
    QualityRule("capitals", "n_upper_words > 0.3 * n_words"),
    QualityRule("digits", "n_digits > 0.25 * word_chars"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", "n_repeat_words > 0.3 * n_words"),
)


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    doc_idx = row_indices(words.offsets)
    ids = words.ids
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigram_ids = factorize_tuples(
        doc_idx[starts], ids[starts], ids[starts + 1], ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return row_sums(is_repeated, words.offsets)


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    is_plain_word = np.asarray(
        pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
    )
    line_bytes = pc.binary_length(lines.distinct).to_numpy()
    is_nonblank = count_matching_chars(lines.distinct, ASCII_WHITESPACE) < line_bytes
    ends_sentence = np.asarray(
        pc.match_substring_regex(lines.distinct, _TERMINAL_PUNCTUATION_PATTERN)
    )
    has_few_symbols = 25 * count_matching_chars(lines.distinct, SYMBOLS) < line_bytes
    # Codes are assigned in order of first appearance, so duplicates don't increase the running max.
    running_max = np.maximum.accumulate(
        factorize_tuples(row_indices(lines.offsets), lines.ids)
    )
    is_duplicate = np.diff(running_max, prepend=-1) == 0
    return build_struct_array(
        n_words=words.counts,
        word_chars=words.total(word_lengths),
        n_symbols=words.total(count_matching_chars(words.distinct, SYMBOLS)),
        n_dup_lines=row_sums(is_duplicate & is_nonblank[lines.ids], lines.offsets),
        n_repeat_words=_count_repeated_ngram_words(words),
        n_lines=lines.total(is_nonblank),
        n_prose_lines=lines.total(ends_sentence & has_few_symbols),
        n_plain_words=words.total(is_plain_word),
        n_short_words=words.total(is_plain_word & (word_lengths <= 3)),
        n_upper_words=words.total(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (word_lengths > 1)
        ),
        n_digits=words.total(count_matching_chars(words.distinct, b"0123456789")),
    )


def add_quality_signals(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a count column for each entry in `QUALITY_SIGNALS`. All are 0 for null or blank text."""
    schema = ", ".join(f"{name} long" for name in QUALITY_SIGNALS)
    return with_struct_fields(
        documents, apply_in_slices(_compute_signals, sanitize_text(text_col), schema)
    )


def score_quality(
    signals_df: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Add `base_failed`, the `quality` probability and `kept` to `add_quality_signals` output.

    A document is kept if it is within the hard limits and its quality is at least `threshold`. The
    label model is fit on all rows, including duplicates. The input is materialized because both
    fitting and scoring read it, so drop the text column first if it isn't needed downstream.
    """
    signals_df = materialize(signals_df)
    votes = [rule.vote() for rule in rules]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    quality = LabelModel.fit(signals_df, votes).probability(votes)
    return signals_df.withColumns(
        {"base_failed": base_failed, "quality": quality}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
