"""Integrity checks. Parquet does not enforce constraints, so each check returns the violations."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    octet_length,
    upper,
    when,
)

from starmart.functions.numbers import is_integer_text, try_parse
from starmart.functions.text import column, quote_name
from starmart.operators.joins import join_lookup, with_group_aggregates
from starmart.operators.reshape import union_tables, unpivot_wide

_MAX_ERROR_EXAMPLES = 5


class IntegrityError(Exception):
    """Raised when rows violate an enforced constraint."""


def require_no_violations(violations: DataFrame, message: str) -> DataFrame:
    """Raise `IntegrityError` with sample rows if there are violations; otherwise return the input."""
    # The input is usually empty, so `take` would scan all partitions in successively larger jobs.
    if examples := violations.limit(_MAX_ERROR_EXAMPLES).coalesce(1).collect():
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
    return violations


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(or_, (column(name).isNull() for name in columns))


def find_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """A row for each required value that is null, with its `column_name` added."""
    null_cols = array(*(when(column(name).isNull(), name) for name in required_cols))
    return (
        df.filter(any_null(required_cols))
        .withColumn("column_name", explode(null_cols))
        .filter(col("column_name").isNotNull())
    )


def find_primary_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return primary keys that are duplicated or contain a null, with `row_count` and `problem`.

    `extra_aggs` are additional aggregates computed over the rows of each violating key.
    """
    problem = when(any_null(key), "null_key").when(col("row_count") > 1, "repeated")
    return (
        df.groupBy(*key)
        .agg(count("*").alias("row_count"), *extra_aggs)
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


def find_unique_violations(
    df: DataFrame, unique_cols: Sequence[str], row_key: str
) -> DataFrame:
    """Return rows duplicated on `unique_cols`, with `group_size` and `first_id`.

    `first_id` is the smallest `row_key` in the group. As in SQL, nulls never count as duplicates.
    """
    aggs = [count("*").alias("group_size"), F.min(row_key).alias("first_id")]
    return with_group_aggregates(df, unique_cols, aggs, having=col("group_size") > 1)


def find_orphan_keys(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
    *,
    fold_case: bool = False,
) -> DataFrame:
    """Return non-null foreign key values missing from the parent, as `missing_value, row_count`.

    The child is aggregated first, so only its distinct values are joined. These are already
    shuffled, so a sort-merge join is used instead of broadcasting the parent keys via the driver.
    """
    normalize = upper if fold_case else column
    key_counts = (
        child.filter(column(foreign_key).isNotNull())
        .groupBy(column(foreign_key).alias("missing_value"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys = parent.select(normalize(parent_key).alias("_known")).hint("merge")
    return key_counts.join(
        parent_keys, normalize("missing_value") == col("_known"), "left_anti"
    ).withColumn("missing_value", col("missing_value").cast("string"))


def find_domain_violations(
    df: DataFrame, row_key: str, types: Mapping[str, str]
) -> DataFrame:
    """Return strings that are invalid for their SQL type, as `column_name, problem, value_length`.

    The problem is `too_long` for `varchar(n)`, `not_integer` or `out_of_range` for integer types,
    and `malformed` for others. Null and empty values are valid. Each column is read once.
    """

    def validate_type(dtype: str) -> DataFrame:
        subset = df.select(
            row_key, *(quote_name(n) for n in types if types[n] == dtype)
        )
        return unpivot_wide(subset, [row_key], "column_name", "value").select(
            row_key,
            "column_name",
            _classify_domain_violation(col("value"), dtype).alias("problem"),
            length("value").alias("value_length"),
        )

    return union_tables(map(validate_type, sorted({*types.values()}))).filter(
        "problem IS NOT NULL"
    )


def remap_ids(
    df: DataFrame, id_col: str, id_mapping: DataFrame, flag_col: str
) -> DataFrame:
    """Replace the ids in `id_col` using `id_mapping`, which has one `new_id` per `old_id`.

    Adds a boolean `flag_col` marking the remapped rows.
    """
    lookup = id_mapping.select(
        col("old_id").alias(id_col), col("new_id").alias("_new_id")
    )
    return (
        join_lookup(df, lookup, [id_col])
        .withColumns(
            {id_col: coalesce("_new_id", id_col), flag_col: col("_new_id").isNotNull()}
        )
        .select(*map(column, df.columns), flag_col)
    )


def _classify_domain_violation(text: Column, dtype: str) -> Column:
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", dtype):
        max_length = int(varchar_match[1])
        # Check the byte length first: it is cheap and skips the character count for most values.
        return when(
            (octet_length(text) > max_length) & (length(text) > max_length), "too_long"
        )
    is_invalid = (text != "") & try_parse(text, dtype).isNull()
    if dtype.endswith("int"):
        problem = when(is_integer_text(text), "out_of_range").otherwise("not_integer")
        return when(is_invalid, problem)
    return when(is_invalid, "malformed")
