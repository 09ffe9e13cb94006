"""Extract the main text of web pages by labelling each block in the context of its page.

Following Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020), a
page is a sequence of leaf blocks, each represented by its tag path and words. A bidirectional LSTM
classifies each block as content or boilerplate. Extraction requires no shuffle.
"""

from collections.abc import Sequence
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.llm.columns import apply_in_slices, sanitize_text
from pricetrail.llm.fitting import sample_texts
from pricetrail.llm.html_blocks import PATH_BITS, Block, extract_leaf_blocks
from pricetrail.llm.lstm import SequenceLabeller
from pricetrail.llm.page_labels import labels_from_markup, generate_synthetic_pages
from pricetrail.llm.ragged import (
    factorize_tuples,
    lengths_to_offsets,
    row_indices,
    row_sums,
)
from pricetrail.llm.words import split_words

# Training sample limits. Pages over MAX_TRAINING_BLOCKS are not used as training examples.
MAX_PAGES = 400
MAX_PAGE_BYTES = 32 * 1024 * 1024
MAX_TRAINING_BLOCKS = 1_000

WORD_BUCKETS = 32

_NUM_SYNTHETIC_PAGES = 800
_PAGES_PER_BATCH = 24
_HIDDEN_SIZE = 16
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.02


def build_block_features(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block, and the page offsets. At least one page must be non-empty.

    Features are the tag path, the innermost tag, hashed term frequencies and a few block statistics.
    """
    offsets = lengths_to_offsets([len(blocks) for blocks in pages])
    texts, *numeric_fields = zip(*chain.from_iterable(pages))
    path, own, link_share, climbed, descended, container = map(np.array, numeric_fields)
    tags = (np.stack([path, own], axis=1)[..., None] >> np.arange(PATH_BITS)) & 1

    words = split_words(pa.array(texts, pa.large_string()), b" ")
    lowercase_words = map(
        bytes.lower, words.distinct.cast(pa.large_binary()).to_pylist()
    )
    buckets = np.fromiter(map(crc32, lowercase_words), np.int64) % WORD_BUCKETS
    flat_idx = row_indices(words.offsets) * WORD_BUCKETS + buckets[words.ids]
    term_counts = np.bincount(flat_idx, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    page_ids = row_indices(offsets)
    non_link_words = words.counts * (1 - link_share)
    parent_ids = factorize_tuples(page_ids, container)
    stats = [
        np.minimum(np.log(words.counts), 5) / 2.5 - 1,
        link_share,
        [text[-1] in ".!?" for text in texts],
        np.minimum(climbed, 3) / 2,
        np.minimum(descended, 3) / 2,
        np.bincount(parent_ids, non_link_words)[parent_ids]
        / (1 + row_sums(non_link_words, offsets))[page_ids],
    ]
    parts = [
        tags.reshape(len(texts), -1),
        term_counts / words.counts[:, None],
        np.transpose(stats),
    ]
    return np.concatenate(parts, axis=1, dtype=np.float32), offsets


def fit_labeller(htmls: Sequence[str]) -> SequenceLabeller:
    """Train on pages with content markup, plus synthetic pages generated from the input's words."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    words = [
        word for blocks in pages for block in blocks for word in block.text.split()
    ]
    labelled_pages = generate_synthetic_pages(words, _NUM_SYNTHETIC_PAGES) + [
        (blocks, labels)
        for blocks in pages
        if len(blocks) <= MAX_TRAINING_BLOCKS and (labels := labels_from_markup(blocks))
    ]
    labelled_pages.sort(key=lambda page: len(page[0]))
    batches = []
    for start in range(0, len(labelled_pages), _PAGES_PER_BATCH):
        blocks, labels = zip(*labelled_pages[start : start + _PAGES_PER_BATCH])
        batches.append((*build_block_features(blocks), np.concatenate(labels)))
    labeller = SequenceLabeller(batches[0][0].shape[1], _HIDDEN_SIZE)
    labeller.fit(batches, _TRAINING_STEPS, _LEARNING_RATE)
    return labeller


def predict_main_texts(htmls: Sequence[str], labeller: SequenceLabeller) -> list[str]:
    """Return the text of each page's blocks that are classified as content, joined by spaces."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    if not any(pages):
        return [""] * len(pages)
    features, offsets = build_block_features(pages)
    content_masks = np.split(
        labeller.probabilities(features, offsets) >= 0.5, offsets[1:-1]
    )
    return [
        " ".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(pages, content_masks)
    ]


def train_labeller(
    pages_df: DataFrame,
    html_col: str = "html",
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
) -> SequenceLabeller:
    """Fit on a sample of at most `max_pages` whole pages and `max_page_bytes` bytes in total."""
    return fit_labeller(
        sample_texts(pages_df, html_col, max_pages, max_page_bytes).to_pylist()
    )


def extract_main_text(
    pages_df: DataFrame, labeller: SequenceLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the article and its headings, excluding menus, ads, comments, etc.

    HTML entities are decoded and whitespace is collapsed. Null pages and pages without content
    yield an empty string. Malformed or truncated markup never raises an error.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(htmls.to_pylist(), labeller), pa.string())

    return pages_df.withColumn(
        "text", apply_in_slices(extract, sanitize_text(html_col), "string")
    )
