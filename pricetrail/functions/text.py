"""Unicode-aware text helpers. Spark's built-in `trim` only strips ASCII spaces by default."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def first_word(text: Column) -> Column:
    """Extract the first whitespace-delimited token, or an empty string if there is none."""
    return F.regexp_extract(text, rf"[^{_WHITESPACE_PATTERN}]+", 0)


def words(text: Column) -> Column:
    """Extract distinct lowercase alphanumeric tokens, in order of first appearance."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


@F.pandas_udf(StringType())
def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def name_key(name: Column) -> Column:
    """Build a matching key by normalizing a name's case, whitespace and Unicode form.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Aggregate first to
    reduce the number of rows sent to Python.
    """
    return F.trim(
        F.regexp_replace(F.lower(_normalize_nfc(name)), f"{_WHITESPACE_PATTERN}+", " ")
    )
