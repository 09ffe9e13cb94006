"""Deterministic price arithmetic that is independent of partitioning.

Floating-point addition is order-dependent, and a one-bit error can make an unchanged price look
like a drop. Prices are therefore summed as fixed-point integers in ten-thousandths ("units").
Means are stored as a sum and a count, and divided last. Equal fractions then produce identical
doubles, which are safe to compare.

Extreme values would overflow these exact sums, so they are clamped to `EXACT_LIMIT`. The remainder
("excess") is summed separately as a double, and is null for data within the limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 10_000
STABLE_DECIMAL = "decimal(38, 12)"
EXACT_LIMIT = 1e18

_DOUBLE_EXACT_INT_LIMIT = 2**53
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def finite_sql(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null. Spark orders NaN above infinity."""
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def _clamp_sql(expr: str) -> str:
    return f"IF(abs({expr}) > {EXACT_LIMIT}, signum({expr}) * {EXACT_LIMIT}, {expr})"


def excess_sql(expr: str) -> str:
    """Build SQL for the part of a value beyond `EXACT_LIMIT`, or null if it is within the limit."""
    return f"IF(abs({expr}) > {EXACT_LIMIT}, {expr} - signum({expr}) * {EXACT_LIMIT}, NULL)"


def units_sql(expr: str) -> str:
    """Build SQL that converts a value to fixed-point units, rounding half away from zero.

    The value is clamped to `EXACT_LIMIT` so that sums cannot overflow.
    """
    rounding_offset = f"signum({expr}) * 0.5D"
    # A double-to-decimal cast converts through a string, so it is only used as a fallback.
    return (
        f"coalesce(try_cast({expr} * {FIXED_POINT_SCALE} + {rounding_offset} AS BIGINT), "
        f"CAST({_clamp_sql(expr)} * {FIXED_POINT_SCALE} + {rounding_offset} AS DECIMAL(38, 0)))"
    )


def _quotient_sql(units: str, count: str) -> str:
    divisor = f"double({count}) * {FIXED_POINT_SCALE}"
    return (
        f"CASE WHEN greatest(abs(double({units})), {divisor}) < {_DOUBLE_EXACT_INT_LIMIT} "
        f"THEN try_divide(double({units}), {divisor}) "
        f"ELSE double(try_divide({units}, {count})) / {FIXED_POINT_SCALE} END"
    )


def _mean_excess_sql(count: str, excess: str) -> str:
    return f"ifnull({excess} / greatest({count}, 1), 0)"


def mean_sql(units: str, count: str, excess: str) -> str:
    """Build SQL for the mean amount from summed units and excess. Null if `units` is null."""
    return f"({_quotient_sql(units, count)} + {_mean_excess_sql(count, excess)})"


def change_sql(totals: Sequence[str], previous_totals: Sequence[str]) -> str:
    """Build SQL that subtracts two `mean_sql` means as fractions, so equal means give exactly 0."""
    (units, count, _), (previous_units, previous_count, _) = totals, previous_totals
    exact_diff = _quotient_sql(
        f"{units} * {previous_count} - {previous_units} * {count}",
        f"CAST({count} AS DECIMAL(19, 0)) * {previous_count}",
    )
    excess_diff = (
        f"{_mean_excess_sql(*totals[1:])} - {_mean_excess_sql(*previous_totals[1:])}"
    )
    return f"({exact_diff} + ({excess_diff}))"


def totals_sql(column: str) -> dict[str, str]:
    """Return SQL for the three additive aggregates that `mean_sql` takes, keyed by alias."""
    return {
        f"{column}_units": f"sum({units_sql(column)})",
        f"{column}_count": f"count({column})",
        f"{column}_excess": f"sum({excess_sql(column)})",
    }


def total_aggregates(column: str) -> list[Column]:
    """Return the `totals_sql` aggregates as aliased columns."""
    return [
        F.expr(aggregate).alias(name) for name, aggregate in totals_sql(column).items()
    ]


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_sql(column))


def to_fixed_point(column: str) -> Column:
    """Convert a column to fixed-point units."""
    return F.expr(units_sql(column))


def exact_mean(column: str) -> Column:
    """Return an aggregate for the mean of non-null values, each rounded to four decimal places."""
    return F.expr(mean_sql(*totals_sql(column).values()))


def stable_sums(amount: str, prefix: str) -> list[Column]:
    """Return `<prefix>_sum` and `<prefix>_excess` aggregates for precomputed means or changes."""
    return [
        F.expr(f"sum(CAST({_clamp_sql(amount)} AS {STABLE_DECIMAL})) AS {prefix}_sum"),
        F.expr(f"sum({excess_sql(amount)}) AS {prefix}_excess"),
    ]


def mean_from_sums(prefix: str, count: str) -> Column:
    """Compute the mean as a double from the `stable_sums` for `prefix`. Null if the count is 0."""
    excess = _mean_excess_sql(count, f"{prefix}_excess")
    return F.expr(f"double(try_divide({prefix}_sum, {count})) + {excess}")


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2)


def format_money(amount: Column) -> Column:
    """Format an amount as currency, such as '$1250.50' or '$-1.00'. Nulls are preserved."""
    formatted = round_to_cents(amount).try_cast("decimal(38, 2)").cast("string")
    overflow_fallback = F.when(
        F.abs(amount) > EXACT_LIMIT, F.format_string("%.2f", amount)
    )
    return F.concat(F.lit("$"), F.coalesce(formatted, overflow_fallback))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number or return null. Unlike a cast, reject '1d' and '0x1p3'."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint, or return null."""
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal, such as '12' or '1.20e1', as a bigint, or return null.

    The digits and exponent are inspected directly, so even tiny fractional parts are detected.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, r"\A([+-]?)(\d*+)\.?(\d*+)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    digits = F.rtrim(F.concat(int_part, frac_part), F.lit("0"))
    num_zeros = (
        F.length(int_part)
        - F.length(digits)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), num_zeros.cast("int")))
    number = F.when(digits == "", 0).when(
        num_zeros.between(0, 18), expanded.try_cast("bigint")
    )
    return F.coalesce(parse_integer(text), F.when(text.rlike(_DECIMAL_PATTERN), number))
