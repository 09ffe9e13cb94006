"""Test quality signals against a brute-force reference and verdicts on known low-quality text."""

import re
from collections import Counter

import numpy as np
import pytest

from pricetrail.llm import queries
from pricetrail.llm.label_model import LabelModel
from pricetrail.llm.quality import score_quality, add_quality_signals
from tests.llm.texts import (
    assert_same_rows,
    write_data_dir,
    documents,
    build_edge_case_rows,
    generate_prose,
    table,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_base_counts_match_reference_on_edge_cases(spark, tmp_path):
    rows = build_edge_case_rows(
        generate_prose(3, 49),
        generate_prose(3, 50),
        "a a a a",
        f"{generate_prose(4, 30)}\n" * 2 + generate_prose(5, 60),
    )
    result = queries.quality_verdicts(
        spark, write_data_dir(tmp_path, documents=table(rows))
    )
    expected = [(doc_id, *reference_base_counts(text)) for doc_id, text in rows]
    assert_same_rows(result.drop("quality"), [(*row, not row[-1]) for row in expected])


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.from_patterns(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    good_texts = [generate_prose(seed) for seed in range(20)] + [
        generate_prose(20) + "\nkilo." * 6
    ]
    # Deliberately corrupted prose.
    bad_texts = [
        generate_prose(21).replace(" ", " | "),
        generate_prose(22).replace(" ", "$$$ "),
    ]
    bad_texts.append(" ".join(str(7**power % 10**8) for power in range(9, 90)))
    scored_df = score_quality(
        add_quality_signals(
            documents(
                spark, enumerate(good_texts + bad_texts), "kept", "n_words", "votes"
            )
        )
    )
    expected = [
        (n, n < len(good_texts), "mine") for n in range(len(good_texts + bad_texts))
    ]
    assert_same_rows(scored_df.select("doc_id", "kept", "votes"), expected)


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").selectExpr(
        "doc_id", "quality good"
    )
    verdicts_df = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    correct = [
        row.kept == row.good for row in verdicts_df.join(labels_df, "doc_id").collect()
    ]
    assert sum(correct) > 0.95 * len(correct)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(add_quality_signals(documents(spark, []))).collect() == []
