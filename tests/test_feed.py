"""Tests for loading and exporting the CSV feed. The invalid records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricetrail.errors import MissingSourceError
from pricetrail.feed.export import export_observations
from pricetrail.feed.loading import (
    EnsureTableReport,
    LoadReport,
    full_refresh,
    load_if_missing,
)
from pricetrail.functions.amounts import parse_decimal, parse_whole_number
from pricetrail.schemas import OBSERVATION_COLUMNS
from pricetrail.sources.tables import Table
from pricetrail.sources.versions import get_current_folder
from tests.building import (
    CSV_HEADER,
    make_input_df,
    make_observation,
    stop_before_publishing,
)
from tests.comparing import assert_rows

FEED_FILES = {
    "usual.csv": [
        CSV_HEADER,
        'A,"Wide 34"", two\nlines",NA,9.5,10,4.5,12.0,pending, shop ',
        "",
        "B,short",
        "C,,,$5",
        "D,,,,,,,,,one too many",
        CSV_HEADER,
    ],
    "nested/other layout.csv": ["price,colour,product_id", "7,red,E"],
    "only header.csv": [CSV_HEADER],
}
EXPECTED_LOADED_ROWS = [
    ("A", 'Wide 34", two\nlines', None, 9.5, 10.0, 4.5, 12, "pending", " shop "),
    ("B", "short", *[None] * 7),
    ("E", None, None, 7.0, *[None] * 5),
]


@pytest.fixture
def feed(tmp_path):
    for name, lines in FEED_FILES.items():
        path = tmp_path / "feed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    return f"{tmp_path}/feed"


@pytest.fixture
def raw(spark, tmp_path):
    return Table(spark, f"{tmp_path}/raw")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, f"{tmp_path}/quarantine")


def test_full_refresh_loads_or_quarantines_every_record(spark, feed, raw, quarantine):
    raw.replace(make_input_df(spark, "raw_products", [make_observation(1, 1.0)]))
    assert full_refresh(feed, raw, quarantine) == LoadReport(
        6, 3, 3, OBSERVATION_COLUMNS, 7, 2
    )
    assert_rows(raw.read(), EXPECTED_LOADED_ROWS)
    assert_rows(
        quarantine.read().selectExpr(
            "endswith(file_id, 'usual.csv')", "line_no", "line", "reason"
        ),
        [
            (True, 6, "C,,,$5", "bad_number"),
            (True, 7, "D,,,,,,,,,one too many", "malformed"),
            (True, 8, CSV_HEADER, "bad_number"),
        ],
    )


def test_interrupted_load_does_not_create_table(feed, raw, quarantine):
    with stop_before_publishing("raw"):
        load_if_missing(feed, raw, quarantine)
    assert load_if_missing(feed, raw, quarantine) == EnsureTableReport(
        "loaded", None, 3
    )
    assert_rows(raw.read(), EXPECTED_LOADED_ROWS)
    assert quarantine.read().count() == 3


def test_load_if_missing_loads_empty_table_and_skips_populated_table(
    spark, feed, raw, quarantine
):
    raw.replace(make_input_df(spark, "raw_products", []))
    assert load_if_missing(feed, raw, quarantine) == EnsureTableReport("loaded", 0, 3)
    stale_df = make_input_df(spark, "raw_products", [make_observation(1, 1.0)])
    raw.replace(stale_df)
    assert load_if_missing(feed, raw, quarantine) == EnsureTableReport("kept", 1, 1)
    with pytest.raises(MissingSourceError, match="feed was not found"):
        load_if_missing(f"{feed}-elsewhere", raw, quarantine)
    assert_rows(raw.read(), stale_df)


def test_parses_decimals_and_whole_numbers(spark):
    cases = [
        ("12", 12.0, 12),
        ("+1.2e1", 12.0, 12),
        ("12.5", 12.5, None),
        ("9007199254740993.0", 2.0**53, 2**53 + 1),
        ("1e30", 1e30, None),
        ("12.00000000000000000001", 12.0, None),
        ("1e-30", 1e-30, None),
        ("1e-99999999", 0.0, None),
        ("0e99999999999", 0.0, 0),
        ("1e00001", 10.0, 10),
        ("-1200e-2", -12.0, -12),
        (".05e2", 5.0, 5),
        *(
            (text, None, None)
            for text in ("1e999", "1e99999999999", "inf", "12d", " 12", "0x1p3")
        ),
    ]
    text = F.col("text")
    input_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_rows(
        input_df.select(text, parse_decimal(text), parse_whole_number(text)), cases
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_observations(
        make_input_df(spark, "raw_products", [make_observation(1, 1.0)]), str(tmp_path)
    )
    row = make_observation(2, float("nan"), product_name='a\\ "b", c', category=None)
    export_observations(
        make_input_df(spark, "raw_products", [row]).coalesce(1), str(tmp_path)
    )
    (csv_path,) = Path(get_current_folder(spark, str(tmp_path))).glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        CSV_HEADER,
        'KET--0001,"a\\ ""b"", c",,,100.0,4.0,10,2024-01-02 10:00:00,shop',
    ]
