"""Deduplicate versioned records by keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import max_by, row_number, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from starmart.functions.text import column, quote_name

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Tied rows must be exact duplicates.

    Each input partition is reduced to one row per key before the shuffle, so keys with many
    versions do not cause skew. Fixed-width rows use a hash aggregate. Other rows would fall back to
    a sort aggregate that copies them, so Spark's partial top-1 window is cheaper.
    """
    value_fields = [field for field in df.schema if field.name not in key]
    key_cols = [quote_name(name) for name in key]
    if (
        len(order_by) == 1
        and value_fields
        and all(isinstance(f.dataType, _FIXED_WIDTH_TYPES) for f in value_fields)
    ):
        aggs = [
            max_by(column(f.name), column(order_by[0])).alias(f.name)
            for f in value_fields
        ]
        return df.groupBy(*key_cols).agg(*aggs).select(*map(quote_name, df.columns))
    window = Window.partitionBy(*key_cols).orderBy(
        *(column(c).desc() for c in order_by)
    )
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


def latest_value_where(value: Column | str, order_by: str, condition: Column) -> Column:
    """Return an aggregate for the value, even if null, of the matching row with highest `order_by`.

    With one such aggregate per quarter, a single shuffle deduplicates revisions and groups by year.
    """
    return max_by(column(value), when(condition, column(order_by)))
