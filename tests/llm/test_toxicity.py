"""Test toxicity scoring accuracy on held-out data. The insults are invented words."""

from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from pricetrail.llm import queries
from pricetrail.llm.fitting import sample_texts
from pricetrail.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.texts import (
    write_data_dir,
    documents,
    build_edge_case_rows,
    generate_prose,
    table,
)

INSULTS = ["grumblewit", "zonkface", "flarghead"]
MISSPELLED_INSULTS = ["grumbblewit", "ZONKFACES", "fllarghead"]


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return f"{generate_prose(seed)} {' '.join(Random(seed).choices(insults, k=3))}!"


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def build_label_table(rows) -> pa.Table:
    return table(rows, doc_id=pa.int64(), toxic=pa.int32())


def test_detects_unseen_misspellings_and_ignores_held_out_labels(spark, tmp_path):
    true_labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(100, 400)}
    rows = build_edge_case_rows() + [
        (
            n,
            (
                generate_toxic_text(n, MISSPELLED_INSULTS if held_out(n) else INSULTS)
                if true_labels[n]
                else generate_prose(n)
            ),
        )
        for n in true_labels
    ]
    # Flip every held-out label to expose any leakage into training.
    labels = [(n, true_labels[n] ^ held_out(n)) for n in true_labels] + [
        (None, 1),
        (101, None),
        (104, 1),
    ]
    data_dir = write_data_dir(
        tmp_path, documents=table(rows), labels=build_label_table(labels)
    )
    result = queries.toxicity_scores(spark, data_dir).collect()

    assert len(result) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert all(
        row.held_out == (row.doc_id is not None and held_out(row.doc_id))
        for row in result
    )
    assert [row.predicted for row in result] == [
        true_labels.get(row.doc_id, 0) for row in result
    ]


def test_held_out_recall_meets_per_class_thresholds(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    predictions = scored_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).collect()
    for label, min_recall in ((0, 0.95), (1, 0.75)):
        correct = [row.predicted == label for row in predictions if row.toxic == label]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(
        documents(spark, []), spark.createDataFrame(build_label_table([]))
    )
    scored_df = score_toxicity(
        documents(spark, [(1, None), (2, "zonkface")], "score"), model
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.1, 0.1])
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, f"{n % 100:010d}") for n in range(300)])
    assert len(sample_texts(docs_df, "text", 7, 1_000)) == 7
    byte_limited_sample = sample_texts(docs_df, "text", 50, 205).to_pylist()
    assert len(set(byte_limited_sample)) == 20
    assert (
        sample_texts(docs_df.repartition(5), "text", 50, 205).to_pylist()
        == byte_limited_sample
    )
