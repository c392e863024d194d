"""Reshaping operators: union, unpivot, coalesce and split columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, explode, get, lit, when

from starmart.functions.delimited import field_value, split_quoted
from starmart.functions.json import json_to_map
from starmart.functions.numbers import try_parse
from starmart.functions.text import column, quote_name
from starmart.operators.columns import with_pushdown_barrier, require_columns


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each row's source table name."""
    return union_tables(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_wide(
    df: DataFrame, keys: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot all non-key columns to long format, keeping null values."""
    require_columns(df, keys)
    unpivot_cols = [quote_name(name) for name in df.drop(*keys).columns]
    return df.unpivot(
        [quote_name(key) for key in keys], unpivot_cols, name_col, value_col
    )


def unpivot_json(
    df: DataFrame, json_col: str, key: str, name_col: str, value_col: str
) -> DataFrame:
    """Explode a column of JSON objects into one row per entry, extracting `key` as its own column.

    The set of entries may differ from row to row. Values are returned as strings.
    """
    entries = col("_entries")
    other_cols = df.drop(json_col).columns
    return (
        df.withColumn("_entries", json_to_map(column(json_col)))
        .select(*other_cols, entries[key].alias(key), entries)
        .select(*other_cols, key, explode(entries).alias(name_col, value_col))
        .filter(column(name_col) != key)
    )


def coalesce_columns(df: DataFrame, source_cols: Sequence[str], into: str) -> DataFrame:
    """Replace `source_cols` with a single column holding their first non-null value."""
    require_columns(df, source_cols)
    coalesced_df = df.withColumn(into, coalesce(*map(column, source_cols)))
    return coalesced_df.drop(
        *(name for name in source_cols if name.upper() != into.upper())
    )


def parse_delimited_lines(
    lines_df: DataFrame, column_types: Mapping[str, str], separator: str
) -> DataFrame:
    """Parse the `line` column by position into typed columns, with null for empty fields.

    `well_formed` is false if the quoting is invalid or the field count is wrong. `misfit` is the
    name of the first field that cannot be parsed as its type, or null if there is none.
    """
    fields = col("_fields")
    raw_values = {name: get(fields, index) for index, name in enumerate(column_types)}
    parsed_values = {
        name: (
            field_value(raw_value)
            if column_types[name] == "string"
            else try_parse(raw_value, column_types[name])
        )
        for name, raw_value in raw_values.items()
    }
    type_errors = [
        when((raw_value != "") & col(name).isNull(), name)
        for name, raw_value in raw_values.items()
        if column_types[name] != "string"
    ]
    split_df = with_pushdown_barrier(lines_df, _fields=split_quoted("line", separator))
    checks = {
        "well_formed": array_size(fields).eqNullSafe(len(column_types)),
        "misfit": coalesce(*type_errors, lit(None).cast("string")),
    }
    return (
        with_pushdown_barrier(split_df, **parsed_values)
        .withColumns(checks)
        .drop("_fields")
    )
