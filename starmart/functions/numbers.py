"""Strict numeric parsing and exactly rounded ratios."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from starmart.functions.text import column

# Spark's casts accept input that is invalid in the sources (exponents, control characters),
# so the format is validated first. In Java regexes, \s matches ASCII whitespace only.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?[0-9]+(?:\.[0-9]+)?\s*\z"


def is_integer_text(text: Column | str) -> Column:
    """Check that the text is an optional sign and ASCII digits, allowing surrounding whitespace."""
    return column(text).rlike(_INTEGER_PATTERN)


def to_integer(text: Column | str, dtype: str = "int") -> Column:
    """Parse the text as an integer; null if it is malformed or overflows `dtype`."""
    text = column(text)
    return when(is_integer_text(text), text.try_cast(dtype))


def to_decimal(text: Column | str, dtype: str) -> Column:
    """Parse a plain decimal as `dtype`, rounding half away from zero; null if invalid or too large."""
    text = column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(dtype))


def try_parse(text: Column | str, dtype: str) -> Column:
    """Parse the text as the given SQL type; null if parsing fails."""
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return to_integer(text, dtype)
    if dtype.startswith("decimal"):
        return to_decimal(text, dtype)
    return column(text).try_cast(dtype)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def unless_negative(count: Column | str) -> Column:
    """Replace a negative count, the sources' sentinel for "unknown", with null."""
    count = column(count)
    return when(count >= 0, count)


def sum_non_null(cols: Iterable[Column | str], dtype: str = "bigint") -> Column:
    """Sum across columns, skipping nulls; null if all are null."""
    cols = [column(value).cast(dtype) for value in cols]
    return when(coalesce(*cols).isNotNull(), reduce(add, map(or_zero, cols)))


def count_non_null(cols: Iterable[Column | str]) -> Column:
    """Count the non-null values across columns."""
    return reduce(add, (column(value).isNotNull().cast("bigint") for value in cols))


def ratio_sql(numerator: str, denominator: str, per: int = 1) -> str:
    """Build SQL for `per * numerator / denominator`, rounded half away from zero to two places.

    The operands are SQL expressions with at most two decimal places; a zero divisor gives null.
    Decimal division also rounds, which could push a value just below a half up to it. To avoid
    double rounding, the quotient is truncated exactly to thousandths and then rounded once.
    """
    scaled = f"(CAST({numerator} AS DECIMAL(30,2)) * {per * 1000})"
    divisor = f"CAST({denominator} AS DECIMAL(30,2))"
    thousandths = f"({scaled} - {scaled} % {divisor}) / {divisor}"
    return f"CASE WHEN {denominator} <> 0 THEN CAST({thousandths} * 0.001 AS DECIMAL(24,2)) END"


def percent_change_sql(current: str, previous: str) -> str:
    """Build SQL for `100 * current / previous - 100`, rounded after the subtraction."""
    return ratio_sql(f"({current}) - ({previous})", previous, per=100)


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return `ratio_sql` as a column expression."""
    return expr(ratio_sql(numerator, denominator, per))


def percent(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return ratio(part, total, per=100)


def percent_change(current: str, previous: str) -> Column:
    """Return `percent_change_sql` as a column expression."""
    return expr(percent_change_sql(current, previous))


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """Return the unrounded mean of monetary amounts as a double; null if there are none.

    The division uses whole cents, so equal means produce the same double and ties are preserved.
    """
    return try_divide((column(total) * 100).cast("double"), column(count) * 100)
