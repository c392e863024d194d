"""Tests for column, reshape and calendar operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, sha2

from starmart.functions.quarters import YearRange
from starmart.operators.calendar import quarter_calendar, register_calendar_function
from starmart.operators.columns import (
    add_missing_columns,
    drop_columns,
    with_pushdown_barrier,
    rename_columns,
    cast_columns,
    update_where,
    with_defaults,
    nullify_empty_strings,
)
from starmart.operators.reshape import coalesce_columns, unpivot_wide
from tests.support import physical_plan, collect_rows, values


def test_unknown_columns_raise(table):
    df = table("a string", ("1",))
    operations = [
        lambda: drop_columns(df, ["b"]),
        lambda: rename_columns(df, {"b": "c"}),
        lambda: cast_columns(df, {"b": "int"}),
        lambda: update_where(df, {"b": lit(1)}, lit(True)),
        lambda: coalesce_columns(df, ["a", "b"], "c"),
    ]
    for operation in operations:
        with pytest.raises(ValueError, match="missing columns: b"):
            operation()
    assert rename_columns(df, {"A": "St. B (1)"}).columns == ["St. B (1)"]


def test_add_missing_columns_is_case_insensitive_and_idempotent(table):
    names = ["x", "X", "TIME_ID", "", "St. Y"]
    result_df = add_missing_columns(table("time_id string", ("2020Q1",)), names)
    assert result_df.dtypes == [("time_id", "string"), ("x", "int"), ("St. Y", "int")]
    assert collect_rows(add_missing_columns(result_df, names)) == [
        ("2020Q1", None, None)
    ]


def test_defaults_fill_missing_columns_but_not_nulls(table):
    assert collect_rows(
        with_defaults(table("a string", (None,)), {"a": "x", "b": "y"})
    ) == [(None, "y")]


@pytest.mark.parametrize(
    "text, dtype", [("1.5", "int"), ("", "int"), ("1,5", "decimal(18,2)")]
)
def test_cast_raises_on_invalid_value_only_in_strict_mode(table, text, dtype):
    df = table("a string", (text,), (None,), (" 7 ",))
    with pytest.raises(PySparkException, match="a is no"):
        cast_columns(df, {"a": dtype}).collect()
    assert values(cast_columns(df, {"a": dtype}, strict=False), "a") == [7, None, None]


def test_nullify_empty_strings_leaves_other_values_unchanged(table):
    df = table("`a.b` string, c string, n int", ("", " ", 0))
    assert collect_rows(nullify_empty_strings(df)) == [(None, " ", 0)]


def test_update_where_reads_original_values_and_skips_unmatched_rows(table):
    df = table("a int, b int", (1, 2), (3, 4), (None, 5))
    swapped_df = update_where(df, {"a": col("b"), "b": col("a")}, col("a") == 1)
    assert collect_rows(swapped_df) == [(2, 1), (3, 4), (None, 5)]


def test_unpivot_preserves_nulls_and_special_characters_in_names(table):
    wide_df = table("time_id string, `A (x 1)` int, `St. B` int", ("2020Q1", 5, None))
    assert collect_rows(unpivot_wide(wide_df, ["time_id"], "city", "n")) == [
        ("2020Q1", "A (x 1)", 5),
        ("2020Q1", "St. B", None),
    ]


def test_coalesce_columns_takes_first_non_null_value(table):
    df = table("id int, old int, new int", (1, 5, 6), (2, None, 7), (3, None, None))
    assert collect_rows(coalesce_columns(df, ["old", "new"], "both")) == [
        (1, 5),
        (2, 7),
        (3, None),
    ]
    assert coalesce_columns(df, ["old", "new"], "old").columns == ["id", "old"]


def test_pushdown_barrier_prevents_inlining_expression_into_filters(spark):
    df = with_pushdown_barrier(
        spark.range(3), digest=sha2(col("id").cast("string"), 256)
    )
    filtered_df = df.filter("digest > 'a' OR digest < '5'")
    assert physical_plan(filtered_df).count("sha2") == 1


def test_calendar_has_four_labelled_quarters_per_year(spark):
    assert collect_rows(quarter_calendar(spark, YearRange(2020, 2020))) == [
        ("2020Q1", "January", 1, "March", 3, 1, 2020),
        ("2020Q2", "April", 4, "June", 6, 2, 2020),
        ("2020Q3", "July", 7, "September", 9, 3, 2020),
        ("2020Q4", "October", 10, "December", 12, 4, 2020),
    ]
    with pytest.raises(ValueError, match="runs forwards"):
        quarter_calendar(spark, YearRange(2021, 2020))


def test_calendar_is_callable_from_sql(spark):
    register_calendar_function(spark)
    sql_df = spark.sql("SELECT * FROM quarter_calendar(1999, 2001)")
    assert collect_rows(sql_df) == collect_rows(
        quarter_calendar(spark, YearRange(1999, 2001))
    )
    with pytest.raises(PySparkException, match="runs forwards"):
        spark.sql("SELECT * FROM quarter_calendar(2001, 1999)").collect()
