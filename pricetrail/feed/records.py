"""Parse feed lines into typed records and tag invalid records with a rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.errors import MissingSourceError
from pricetrail.functions.amounts import parse_decimal, parse_whole_number
from pricetrail.functions.times import is_valid_timestamp
from pricetrail.operators.joins import join_null_safe
from pricetrail.schemas import OBSERVATION_COLUMNS
from pricetrail.sources.csv_files import csv_lines, split_fields, read_text_lines
from pricetrail.sources.files import Location
from pricetrail.sources.workspace import materialize

MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched even when quoted.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

QUARANTINE_COLUMNS = ("file_id", "line_no", "line", "reason")

_NUMERIC_PARSERS = {
    "price": parse_decimal,
    "base_price": parse_decimal,
    "rating": parse_decimal,
    "review_count": parse_whole_number,
}


def parse_header(line: Column) -> Column:
    """Parse a header into column names; a null, empty or malformed header gives an empty array."""
    names = F.when(line != "", split_fields(line))
    return F.coalesce(names, F.array().cast("array<string>"))


def validate_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse and validate `(file_id, line_no, line)` rows using each file's header (line 1).

    Columns are matched by exact name: missing columns are null and unknown ones are ignored. Short
    records are padded with nulls and empty lines are skipped. The result has `QUARANTINE_COLUMNS`
    and the nine observation columns. `reason` is the first failed check: `malformed` (invalid
    quoting, or more fields than the header), `bad_number` or `bad_time`. Both `reason` and `line`
    are null for valid records. `line_count` is the number of physical lines the record spans.
    """
    if headers is None:
        headers = materialize(
            lines.filter(F.col("line_no") == 1).select("file_id", "line")
        )
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in OBSERVATION_COLUMNS
    )
    layouts = headers.withColumn("names", parse_header(F.col("line"))).selectExpr(
        "file_id", "size(names) AS width", f"array({positions_sql}) AS places"
    )
    parsed = (
        join_null_safe(
            lines.filter("line_no > 1 AND line <> ''"), layouts, ["file_id"], "left"
        )
        .withColumn("fields", split_fields(F.col("line")))
        .selectExpr(
            "*", *(_field_sql(*column) for column in enumerate(OBSERVATION_COLUMNS))
        )
        .withColumns(
            {
                f"typed_{name}": parse(F.col(name))
                for name, parse in _NUMERIC_PARSERS.items()
            }
        )
    )
    bad_number_sql = " OR ".join(
        f"{name} IS NOT NULL AND typed_{name} IS NULL" for name in _NUMERIC_PARSERS
    )
    scraped_at = F.col("scraped_at")
    reason = (
        F.when(F.expr("(array_size(fields) <= width) IS NOT TRUE"), MALFORMED)
        .when(F.expr(bad_number_sql), BAD_NUMBER)
        .when(scraped_at.isNotNull() & ~is_valid_timestamp(scraped_at), BAD_TIME)
    )
    return parsed.withColumn("reason", reason).selectExpr(
        "file_id",
        "line_no",
        "IF(reason IS NULL, NULL, line) AS line",
        "reason",
        r"1 + octet_length(line) - octet_length(replace(line, '\n')) AS line_count",
        *(
            f"typed_{name} AS {name}" if name in _NUMERIC_PARSERS else name
            for name in OBSERVATION_COLUMNS
        ),
    )


def _field_sql(index: int, name: str) -> str:
    """Build SQL that extracts a schema column from `fields`, converting null markers to null."""
    field = f"get(fields, places[{index}])"
    return f"IF({field} IN {NULL_MARKERS}, NULL, {field}) AS {name}"


def validate_csv_text(text_lines: DataFrame) -> DataFrame:
    """Run `validate_records` on CSV text from `read_text_lines` and materialize it for reuse."""
    with csv_lines(text_lines) as (lines, headers):
        return materialize(validate_records(lines, headers))


def require_feed(spark: SparkSession, folder: str) -> None:
    """Raise `MissingSourceError` if the feed directory does not exist."""
    if not Location(spark, folder).exists():
        raise MissingSourceError(f"The feed was not found at {folder}.")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all CSV files under `folder` and validate their records."""
    require_feed(spark, folder)
    return validate_csv_text(read_text_lines(spark.read, folder))


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the valid records as raw observations."""
    return validated.filter(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return each invalid record's file, line number, original text and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def accept_invalid_timestamps(validated: DataFrame) -> DataFrame:
    """Accept records rejected only for their timestamp, which the raw table stores as a string."""
    return validated.withColumn("reason", F.nullif("reason", F.lit(BAD_TIME)))
