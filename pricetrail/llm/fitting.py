"""Shared training utilities for the small NumPy models: bounded sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.columns import sanitize_text


def sample_texts(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> pa.Array:
    """Collect a hash-based sample of distinct, untruncated texts, up to `max_rows` or `max_bytes`.

    The sample is independent of partitioning, and duplicates don't make a text more likely to be
    selected. Texts larger than a sixteenth of `max_bytes` are excluded. Only hashes and sizes are
    shuffled to select the sample.
    """
    candidates_df = (
        df.select(sanitize_text(text_col).alias("text"))
        .withColumns({"draw": F.xxhash64("text"), "size": F.octet_length("text")})
        .filter(F.col("size") <= max_bytes // 16)
    )
    lowest_hashes = (
        candidates_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = lowest_hashes["draw"].to_numpy()[
        np.cumsum(lowest_hashes["size"].to_numpy()) <= max_bytes
    ]
    if not len(selected_hashes):
        return pa.array([], pa.string())
    sample = (
        candidates_df.filter(F.col("draw") <= int(selected_hashes[-1]))
        .distinct()
        .toArrow()
    )
    return sample.sort_by("draw")["text"].combine_chunks().cast(pa.string())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float = 1e-8):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._floor = epsilon
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._floor
            param -= learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
