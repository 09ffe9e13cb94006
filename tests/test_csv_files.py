"""Test reading CSV records across input split and Arrow batch boundaries.

The malformed lines are intentional.
"""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from pricetrail.session import with_defaults
from pricetrail.sources import csv_files
from tests.comparing import collect_rows


def read_lines(spark, input_dir, split_bytes=1 << 27, batch_rows=10_000):
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    text_df = csv_files.read_text_lines(spark.read, str(input_dir))
    with with_defaults(spark, conf), csv_files.csv_lines(text_df) as (
        lines_df,
        headers_df,
    ):
        return sorted(collect_rows(lines_df.select("line_no", "line"))), collect_rows(
            headers_df.select("line")
        )


def generate_random_records(count):
    rng = random.Random(3)
    fragments = ["a", "é", ",", '"', "\n", "\r\n", "\\", " ", "plain text"]
    fields = [
        "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3 * count)
    ]
    rows = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    rows[count // 2][1] = "a field longer than several splits\n" * 60

    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    return rows, [to_csv_line(row) for row in rows]


@pytest.mark.parametrize(
    ("line_end", "split_bytes", "batch_rows"),
    [
        ("\n", 1 << 27, 10_000),
        ("\r\n", 1 << 27, 3),
        ("\n", 400, 10_000),
        ("\r\n", 777, 1),
    ],
)
def test_reads_records_across_split_and_batch_boundaries(
    spark, tmp_path, line_end, split_bytes, batch_rows
):
    lines = ["x,y,z", *generate_random_records(200)[1]]
    (tmp_path / "feed.csv").write_bytes(line_end.join(lines).encode())
    expected, line_no = [], 1
    for line in lines:
        expected.append((line_no, line))
        line_no += line.count("\n") + 1
    assert read_lines(spark, tmp_path, split_bytes, batch_rows) == (
        expected,
        [("x,y,z",)],
    )


@pytest.mark.parametrize("split_bytes", [1 << 27, 16])
def test_malformed_quotes_do_not_affect_other_lines(spark, tmp_path, split_bytes):
    lines = 'h|1,"open|2,fine|3,"also, fine"|4,12" wide|5,"two\nlines"|6,"open|7'.split(
        "|"
    )
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    records, _ = read_lines(spark, tmp_path, split_bytes)
    assert [line for _, line in records] == lines


def test_only_splits_with_multiline_records_are_processed_in_python(
    spark, tmp_path, monkeypatch
):
    rows_processed = spark.sparkContext.accumulator(0)
    original_join = csv_files._join_quoted_lines

    def join_and_count(batches):
        batches = list(batches)
        rows_processed.add(sum(map(len, batches)))
        yield from original_join(iter(batches))

    monkeypatch.setattr(csv_files, "_join_quoted_lines", join_and_count)
    single_lines = ['1,"a, b"'] * 330
    lines = [
        "x,y",
        *single_lines,
        '2,"two\nlines"',
        *single_lines,
        '3,"' + "long\n" * 150 + '"',
        *single_lines,
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    records, _ = read_lines(spark, tmp_path, split_bytes=700)
    assert [line for _, line in records] == lines
    assert 150 < rows_processed.value < 500


def test_reads_multiline_header(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b'price,"long\nnote"\r\n1,2\r\n')
    header = 'price,"long\nnote"'
    assert read_lines(spark, tmp_path) == ([(1, header), (3, "1,2")], [(header,)])


def test_compressed_files_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "feed.csv.gz").write_bytes(
        gzip.compress('\N{BYTE ORDER MARK}h\n"a\nb"\n'.encode())
    )
    assert read_lines(spark, tmp_path) == ([(1, "h"), (2, '"a\nb"')], [("h",)])


def test_reads_records_when_split_table_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_BYTES", 0)
    lines = ["x,y,z", *generate_random_records(100)[1]]
    (tmp_path / "feed.csv").write_bytes("\n".join(lines).encode())
    with with_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records, _ = read_lines(spark, tmp_path, split_bytes=500)
    assert [line for _, line in records] == lines


def test_split_fields_matches_python_csv_module(spark):
    rows, lines = generate_random_records(300)
    malformed_lines = ['"open', 'a"b', '"a"b', "a\nb"]
    lines_df = spark.createDataFrame(
        [(line,) for line in lines + malformed_lines], "line string"
    )
    fields_df = lines_df.select(csv_files.split_fields(F.col("line")))
    assert [fields for (fields,) in collect_rows(fields_df)] == rows + [None] * len(
        malformed_lines
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "NA",
        "#first",
        "a\rb",
        "a\r\nb",
        '"',
        "\\",
        '\\"',
        "x" * 100_000,
    ]
    source_df = spark.createDataFrame(
        [(value, value) for value in values], "a string, b string"
    )
    csv_files.write_csv(source_df, f"{tmp_path}/out")
    reloaded_df = csv_files.read_written_csv(spark, f"{tmp_path}/out", source_df.schema)
    assert sorted(collect_rows(reloaded_df), key=repr) == sorted(
        collect_rows(source_df), key=repr
    )
