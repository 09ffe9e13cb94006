"""Assertions that compare Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pricetrail.schemas import INPUT_SCHEMAS
from pricetrail.session import run_concurrently

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error can't misalign two results."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10)
    return one == other


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts but ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=_row_sort_key,
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(actual, expected.fetchall())


def check_all_data_dirs(
    spark: SparkSession, data_dirs: list[str], check: Callable[[str], None]
) -> None:
    """Run `check` on each data directory concurrently, annotating failures with the directory."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"in {data_dir}")
            raise

    run_concurrently(spark, *(partial(run_check, data_dir) for data_dir in data_dirs))


def assert_dicts(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Like `assert_rows`, but with dicts as expected rows. Keys not in `actual` are ignored."""
    assert_rows(
        actual, [tuple(row[name] for name in actual.columns) for row in expected]
    )
