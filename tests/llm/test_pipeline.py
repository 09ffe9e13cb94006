"""Test the corpus pipeline on hand-crafted cases. The credential is fake."""

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from pricetrail.sources.workspace import materialize
from tests.llm.texts import (
    PIECE_MODEL,
    assert_same_rows,
    write_data_dir,
    generate_prose,
    table,
)

LONG = generate_prose(1, 5_000)
QUOTED = generate_prose(2, 40)
LEAKING = f"{generate_prose(3)} token=madeupmadeup1 kilo."
ROWS = [
    (1, None),
    (2, ""),
    (3, generate_prose(4).replace(" ", " | ")),
    (5, LONG + " kilo."),
    (4, LONG),
    (4, LONG),
    (6, f"{generate_prose(5)} {QUOTED}"),
    (7, LEAKING),
    (None, generate_prose(6)),
]
EXPECTED_TEXTS = {
    4: LONG,
    7: LEAKING.replace("madeupmadeup1", "[REDACTED]"),
    None: generate_prose(6),
}
CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "rest",
    "fingerprint",
    "contaminated",
    "secrets",
    "ids",
    "a.b",
]


def folder(path, rows) -> str:
    columns = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    doc_rows = [
        (doc_id, text, len(text or ""), *["mine"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in rows
    ]
    return write_data_dir(
        path,
        documents=table(
            doc_rows, **columns, **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
        ),
        benchmark=table([(1, QUOTED)], item_id=pa.int64(), text=pa.string()),
    )


def test_stages_produce_expected_rows_and_preserve_columns(spark, tmp_path):
    data_dir = folder(tmp_path, ROWS)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [4, 4, 5, 6, 7, None],
        [4, 6, 7, None],
        [4, 7, None],
        [4, 7, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
    sentinels = ["mine"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        docs_df,
        [
            (doc_id, text, len(text), *sentinels)
            for doc_id, text in EXPECTED_TEXTS.items()
        ],
    )

    tokenizer = SentencePieceProcessor(model_file=PIECE_MODEL)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "ids"
    )
    expected = [
        (doc_id, tokenizer.encode(text, add_eos=True))
        for doc_id, text in EXPECTED_TEXTS.items()
    ]
    assert_same_rows(encoded_df, expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(tmp_path, [])).collect() == []
