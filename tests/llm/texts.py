"""Helpers for building small test corpora. All text is synthetic."""

import os
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

PIECE_MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
WORD_TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
BYTE_TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"

_SYLLABLES = "ba de ki lo mu na pe ri so tu ver sch ing é ñu".split()
_FUNCTION_WORDS = "the of and a to in".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    rng, parts = Random(seed), []
    for position in range(1, num_words + 1):
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else content_word
        parts.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS ",
    "ÉCOLE école İ ß\u00a0ﬁn\u2003 e\u0301 ▁mark \ufeff\x00\x1f 漢字かな 😀\U000e0041",
    "a b c a b c a b c\na b c\n\n \na b c\r\na b c\n \n",
    "<s></s><unk><0x41> <|endoftext|> it's 1234567",
    "x" * 3_000,
    generate_prose(0, 20_000),
]


def build_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Build rows of edge-case and extra texts, plus a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts], start=-2))
    return [*rows, rows[4], (rows[5][0], generate_prose(1)), (None, generate_prose(2))]


def table(rows, **columns: pa.DataType) -> pa.Table:
    columns = columns or {"doc_id": pa.int64(), "text": pa.string()}
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def documents(spark, rows, *extra_columns: str):
    """Build a DataFrame of `doc_id` and `text`, with extra columns set to the sentinel "mine"."""
    arrow_table = table(rows)
    for name in extra_columns:
        arrow_table = arrow_table.append_column(
            name, pa.array(["mine"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_data_dir(path, **tables: pa.Table) -> str:
    path.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(rows, path / f"{name}.parquet")
    return str(path)


def assert_same_rows(df, expected) -> None:
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)
