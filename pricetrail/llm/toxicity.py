"""Toxicity scoring with a bag-of-subwords model (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented by itself and its character n-grams. A text's embedding is the mean of
these subword embeddings and is fed to a linear softmax classifier. The embeddings and classifier
are trained jointly. An unseen misspelling shares most n-grams with the original word, so it keeps
most of its weight.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.columns import apply_in_slices, sanitize_text
from pricetrail.llm.fitting import Adam, sample_texts, sigmoid
from pricetrail.llm.ragged import (
    strings_to_code_points,
    row_indices,
    positions_in_row,
    fibonacci_hash,
)
from pricetrail.llm.words import split_words

# Per-class limits on the training sample.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 4 * 1024 * 1024

NGRAM_LENGTHS = range(3, 6)
BUCKET_BITS = 20
EMBEDDING_DIM = 8

_TRAINING_STEPS = 60
_LEARNING_RATE = 0.1
_HALF_PENALTY_AT = 10.0
# The mean of thousands of mostly zero embeddings is tiny, so scale it up before the softmax.
_GAIN = 30.0

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HASH_MULTIPLIER = np.uint64(0x100000001B3)


class SubwordBags:
    """Hashed subword features: a sparse matrix of texts by `buckets` whose rows sum to 1.

    The matrix is stored as two factors: words per text and subwords per distinct word.
    """

    def __init__(self, texts: pa.Array):
        self._words = split_words(pc.utf8_lower(texts), _SEPARATORS)
        padded_words = pc.binary_join_element_wise(
            "<", self._words.distinct.cast(pa.string()), ">", ""
        )
        code_points, offsets = strings_to_code_points(padded_words)
        char_word_ids = row_indices(offsets)
        code_points = code_points.astype(np.uint64)
        powers = np.cumprod(np.full(64, _HASH_MULTIPLIER))[
            positions_in_row(offsets) % 64
        ]
        word_hashes = np.add.reduceat(code_points * powers, offsets[:-1])
        hashes = [fibonacci_hash(word_hashes, BUCKET_BITS)]
        word_ids = [np.arange(len(padded_words))]
        rolling_hashes = code_points
        for length in range(2, NGRAM_LENGTHS.stop):
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
            )
            if length in NGRAM_LENGTHS:
                ngram_starts = np.flatnonzero(
                    char_word_ids[: len(rolling_hashes)] == char_word_ids[length - 1 :]
                )
                hashes.append(fibonacci_hash(rolling_hashes[ngram_starts], BUCKET_BITS))
                word_ids.append(char_word_ids[ngram_starts])
        self.buckets = np.concatenate(hashes)
        self._holders = np.concatenate(word_ids)
        self.sizes = np.maximum(1, self._words.total(np.bincount(self._holders)))

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's subwords. A text with no words gets 0."""
        return (
            self._words.total(np.bincount(self._holders, bucket_values[self.buckets]))
            / self.sizes
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Distribute each text's value across its buckets (the transpose of `mean`)."""
        occurrence_weights = np.repeat(text_values / self.sizes, self._words.counts)
        word_weights = np.bincount(self._words.ids, occurrence_weights)
        return np.bincount(self.buckets, word_weights[self._holders], 2**BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with an embedding in `vectors` for each of `buckets`, and 0 for other buckets.

    `weights` and `biases` produce the logits of the clean and toxic classes.
    """

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def leanings(self) -> tuple[np.ndarray, float]:
        """Return the contributions of each bucket and of the bias to the toxic-minus-clean logit.

        Averaging commutes with the linear layer, and a two-class softmax depends only on the logit
        difference. Scoring therefore needs one scalar per subword instead of its full embedding.
        """
        bucket_logits = np.zeros(2**BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = (
            _GAIN * self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        )
        return bucket_logits, float(self.biases[1] - self.biases[0])

    @classmethod
    def fit(cls, clean_texts: pa.Array, toxic_texts: pa.Array) -> "ToxicityModel":
        """Minimise class-balanced cross-entropy. If either class is empty, all scores are equal.

        A few insults barely move the mean of a long text, and thousands of harmless subwords can
        overfit a small sample. Two constraints address this. Subword contributions to the toxic
        logit must be non-negative, so padding can't outweigh an insult. A sparsity penalty keeps
        an embedding at 0 unless its gradient exceeds the noise level, and decays as it grows.
        """
        weights = (
            np.random.default_rng(0)
            .normal(0, 0.3, (EMBEDDING_DIM, 2))
            .astype(np.float32)
        )
        class_counts = np.array([len(clean_texts), len(toxic_texts)])
        if not class_counts.all():
            log_prior = np.log(class_counts + np.array([9.0, 1.0]))
            return cls(
                np.zeros(0, np.int64), np.zeros((0, EMBEDDING_DIM)), weights, log_prior
            )
        bags = SubwordBags(pa.concat_arrays([clean_texts, toxic_texts]))
        labels = np.repeat([0, 1], class_counts)
        sample_weights = np.repeat(0.5 / class_counts, class_counts)
        buckets = np.flatnonzero(np.bincount(bags.buckets))
        model = cls(
            buckets,
            np.zeros((len(buckets), EMBEDDING_DIM), np.float32),
            weights,
            np.zeros(2),
        )
        optimiser = Adam([model.vectors, model.weights, model.biases])
        noise_level = np.sqrt(bags.spread(sample_weights**2 / bags.sizes)[buckets])
        class_signs = np.array([-1, 1], np.float32)
        for step in range(_TRAINING_STEPS):
            bucket_logits, bias = model.leanings()
            errors = sample_weights * (
                sigmoid(bags.mean(bucket_logits) + bias) - labels
            )
            active_logits = bucket_logits[buckets]
            bucket_grad = bags.spread(errors)[buckets] + noise_level / (
                1 + active_logits / _HALF_PENALTY_AT
            )
            bucket_grad[(active_logits == 0) & (bucket_grad > 0)] = 0
            logit_grad = np.outer(_GAIN * bucket_grad.astype(np.float32), class_signs)
            bias_grad = errors.sum() * class_signs
            gradients = [
                logit_grad @ weights.T,
                model.vectors.T @ logit_grad,
                bias_grad,
            ]
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
            model.vectors[model.vectors @ (weights @ class_signs) < 0] = 0
        return model


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train on whole texts, sampling up to `max_examples` and `max_example_bytes` per class.

    `labels` assigns 0 or 1 to a subset of ids. Null ids and labels are ignored, and an id with both
    labels is treated as toxic. Ids are sampled first, so the broadcast is bounded and only sampled
    texts are shuffled. If there are no labels, every text scores 0.1.
    """
    max_label = F.max(label_col).cast("int").alias("label")
    resolved_labels = labels.groupBy(F.col(id_col).alias("id")).agg(max_label)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sample_class(label: int) -> pa.Array:
        ids = (
            resolved_labels.filter(F.col("label") == label)
            .orderBy(F.xxhash64("id"))
            .limit(max_examples)
        )
        sampled_df = texts.join(F.broadcast(ids), "id", "left_semi")
        return sample_texts(sampled_df, "text", max_examples, max_example_bytes)

    return ToxicityModel.fit(sample_class(0), sample_class(1))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the toxic class probability. A text with no words is scored on the bias alone."""
    broadcast_logits = documents.sparkSession.sparkContext.broadcast(model.leanings())

    def score_batch(texts: pa.Array) -> pa.Array:
        bucket_logits, bias = broadcast_logits.value
        return pa.array(sigmoid(SubwordBags(texts).mean(bucket_logits) + bias))

    return documents.withColumn(
        "score", apply_in_slices(score_batch, sanitize_text(text_col), "double")
    )
