"""Column transformations. Each adds a single projection, regardless of the number of columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from starmart.functions.numbers import try_parse
from starmart.functions.text import empty_to_null, column


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into an ordered mapping of column name to SQL type."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the distinct column names missing from `df`. Case-insensitive, like Spark."""
    seen = {name.upper() for name in df.columns}
    missing = []
    for name in columns:
        if name.upper() not in seen:
            seen.add(name.upper())
            missing.append(name)
    return missing


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `ValueError` if any of the columns is missing."""
    if missing := find_missing_columns(df, columns):
        raise ValueError(f"missing columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, an unknown name is an error."""
    columns = list(columns)
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `DataFrame.withColumnsRenamed`, an unknown name is an error."""
    require_columns(df, new_names)
    return df.withColumnsRenamed(dict(new_names))


def add_missing_columns(
    df: DataFrame, columns: Iterable[str], dtype: str = "int"
) -> DataFrame:
    """Add a null column for each non-empty name missing from `df` (case-insensitive)."""
    missing = find_missing_columns(df, filter(None, columns))
    return df.withColumns(dict.fromkeys(missing, lit(None).cast(dtype)))


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    missing = find_missing_columns(df, defaults)
    return df.withColumns({name: lit(defaults[name]) for name in missing})


def cast_columns(
    df: DataFrame, types: Mapping[str, str], *, strict: bool = True
) -> DataFrame:
    """Cast string columns. Invalid values fail the job, or become null if `strict` is False."""
    require_columns(df, types)

    def cast_column(name: str, dtype: str) -> Column:
        text = column(name)
        if not strict:
            return try_parse(text, dtype)
        cast_error = raise_error(concat(lit(f"{name} is no {dtype}: "), text))
        return coalesce(try_parse(text, dtype), when(text.isNotNull(), cast_error))

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in types.items()}
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.withColumns(
        {name: empty_to_null(name) for name in get_string_columns(df)}
    )


def update_where(
    df: DataFrame, values: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update columns in matching rows. As in SQL, all values are computed from the original row."""
    require_columns(df, values)
    return df.withColumns(
        {
            name: when(condition, value).otherwise(column(name))
            for name, value in values.items()
        }
    )


def with_pushdown_barrier(df: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown from later filters on them.

    Spark pushes a filter below a projection by inlining the expression everywhere it is used. It
    cannot do so through a generator, so the values are emitted by a single-row generator.
    """
    fields = [value.alias(name) for name, value in values.items()]
    return df.select("*", inline(array(struct(*fields))))
