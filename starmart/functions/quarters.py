"""Expressions for quarter labels such as `2020Q4`. Valid labels sort chronologically."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, substring

from starmart.functions.text import column

QUARTERS = (1, 2, 3, 4)


class YearRange(NamedTuple):
    """An inclusive range of years."""

    first: int
    last: int


ALL_YEARS = YearRange(0, 9999)


def is_in_year_range(label: Column | str, years: YearRange = ALL_YEARS) -> Column:
    """Check that the label is a valid quarter in `years`. The range is pushed down to Parquet."""
    label = column(label)
    in_range = label.between(f"{years.first:04d}Q1", f"{years.last:04d}Q4")
    return in_range & label.rlike(r"\A[0-9]{4}Q[1-4]\z")


def extract_year(label: Column | str) -> Column:
    """Extract the year from a valid label."""
    return substring(column(label), 1, 4).try_cast("int")


def extract_quarter(label: Column | str) -> Column:
    """Extract the quarter (1 to 4) from a valid label."""
    return substring(column(label), 6, 1).try_cast("int")


def quarter_index(label: Column | str) -> Column:
    """Convert a label to quarters since year 0, so that consecutive quarters differ by one."""
    return extract_year(label) * 4 + extract_quarter(label) - 1


def quarter_label(index: Column | str) -> Column:
    """Convert a `quarter_index` back to its label."""
    index = column(index)
    return format_string("%04dQ%d", floor(index / 4), index % 4 + 1)
