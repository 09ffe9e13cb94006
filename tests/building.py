"""Helpers for building small test inputs and injecting job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail.models.staging import stage_observations
from pricetrail.schemas import INPUT_SCHEMAS, OBSERVATION_COLUMNS
from pricetrail.sources.versions import Version

CSV_HEADER = ",".join(OBSERVATION_COLUMNS)


def make_observation(day: int | None, price: float | None, **overrides) -> dict:
    """Build a raw observation for the given day of January 2024."""
    return {
        "product_id": "KET--0001",
        "product_name": "Kettle",
        "category": "Kettles",
        "price": price,
        "base_price": 100.0,
        "rating": 4.0,
        "review_count": 10,
        "scraped_at": day and f"2024-01-{day:02d} 10:00:00",
        "source": "shop",
        **overrides,
    }


def _make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input's schema. Omitted columns are null."""
    return spark.createDataFrame(_make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_staged_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return stage_observations(make_input_df(spark, "raw_products", list(rows)))


def write_inputs(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Append rows to each named input in `folder`, split round-robin across `files` new files."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        num_existing = len(list(table_dir.iterdir()))
        for part in range(files):
            pq.write_table(
                _make_arrow_table(name, rows[part::files]),
                table_dir / f"{num_existing + part}.parquet",
            )
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@contextmanager
def stop_before_publishing(path_end: str, version: int = 1) -> Iterator[None]:
    """Inject a failure between writing and publishing `version`, and expect the block to raise."""
    original_publish = Version.publish_next

    def publish_or_fail(current: Version, note: dict) -> Version:
        if current.path.endswith(path_end) and current.number + 1 == version:
            raise RuntimeError("stopped by the test")
        return original_publish(current, note)

    with patch.object(Version, "publish_next", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
