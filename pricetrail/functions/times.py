"""Helpers for timezone-naive timestamps, whose dates don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept '2024', '2024-1-5' and time zone offsets.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.\d+)?)?\z"
_MICROSECOND_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.\d{{1,6}})?)?\z"
)


def parse_timestamp_strict_sql(column: str) -> str:
    """Build SQL that parses a timestamp string. Nulls are preserved; invalid values fail the job."""
    parsed = f"IF({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} AS TIMESTAMP_NTZ), NULL)"
    parse_error = f"raise_error(concat('{column} is not a readable time: ', {column}))"
    # The last argument is unreachable. It tells the optimizer that only null input gives a null
    # result, so an IS NOT NULL filter is pushed down to the scan instead of parsing values twice.
    non_nullable = f"coalesce({parsed}, {parse_error}, TIMESTAMP_NTZ'1970-01-01')"
    return f"CASE WHEN {column} IS NOT NULL THEN {non_nullable} END"


def is_valid_timestamp(text: Column) -> Column:
    """Check whether a string is a valid timestamp that can be stored without precision loss."""
    return (
        text.rlike(_MICROSECOND_TIMESTAMP_PATTERN)
        & text.try_cast("timestamp_ntz").isNotNull()
    )


def date_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(column).cast("date")


def start_of_day(column: str) -> Column:
    """Cast a date to a timestamp at midnight."""
    return F.col(column).cast("timestamp_ntz")


def start_of_week(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(date_of(column), "week")
