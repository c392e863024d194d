"""Tests for reading and writing delimited files."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart.operators.columns import nullify_empty_strings
from starmart.plans.loading.kindergartens import land_directory
from starmart.sources.files import (
    read_as_text,
    read_lines,
    read_records,
    read_typed,
    read_wide,
    write_delimited,
)
from starmart.sources.scratch import materialize
from tests.support import make_file_lines, collect_rows, session_settings


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes one CSV file per keyword argument.

    For example, `folder(a="text")` writes `a.csv` and returns the path of its directory.
    """

    def write_files(**files):
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


def test_single_line_records_are_read_in_multiple_partitions(
    spark, folder, monkeypatch
):
    path = folder(a="id,name\n" + "".join(f'{n},"x, {n}"\n' for n in range(500)))
    partition_counts = []

    def materialize_spy(df):
        if "name" in df.columns:
            partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr("starmart.sources.files.materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        multiline_df = read_records(spark, path)
        single_line_df = read_records(spark, path, multiline=False)
    assert partition_counts == [1, 9]
    assert collect_rows(single_line_df) == collect_rows(multiline_df)
    assert collect_rows(single_line_df, "line_no", "id") == [
        (n + 2, str(n)) for n in range(500)
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, folder, either_size):
    long_file_lines = [f"line {n}" if n % 9 else "" for n in range(1, 500)]
    path = folder(b="\n".join(long_file_lines), a="head\r\n\r\nlast\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(spark, path)
    expected = make_file_lines(["head", "", "last"], long_file_lines)
    assert collect_rows(lines_df) == [tuple(record.values()) for record in expected]


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_export_and_landing_round_trip_preserves_values(
    spark, table, tmp_path, separator
):
    texts = [
        "007",
        " x ",
        "a,b;c\td",
        '"',
        'a\\"',
        "\\",
        "a\r\nb\rc\n",
        "#1",
        "\\N",
        "幼🚐",
        "n" * 50_000,
    ]
    source_df = table(
        "id string, `St. Note` string", *((text, text) for text in texts), ("blank", "")
    )
    write_delimited(source_df.repartition(3), tmp_path / "files", separator)
    landed_df = land_directory(
        spark, tmp_path / "files", separator=separator, target=tmp_path / "store"
    )
    assert landed_df.dtypes == source_df.dtypes
    assert collect_rows(landed_df) == collect_rows(nullify_empty_strings(source_df))


@pytest.mark.parametrize("header", ["id,Name,NAME", "id,name,name", "id,,name"])
def test_rejects_headers_that_spark_would_rename(spark, folder, header):
    with pytest.raises(ValueError, match="in case|empty name"):
        read_as_text(spark, folder(a=f"{header}\n1,2,3\n"))


@pytest.mark.parametrize("second_file", ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1\n"])
def test_read_fails_on_schema_mismatch_between_files(spark, folder, second_file):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_as_text(spark, folder(a="a,b\n1,2\n3,4\n5,6\n", b=second_file)).collect()


def test_read_typed_maps_columns_by_position(spark, folder):
    path = folder(a='region;amount\n"A;""B""";1.005\n;\n')
    typed_df = read_typed(spark, path, "city string, pay decimal(18,2)", ";")
    assert collect_rows(typed_df, "city", "pay") == [
        ('A;"B"', Decimal("1.01")),
        (None, None),
    ]


def test_decimal_comma_is_not_parsed_as_thousands_separator(spark, folder):
    with pytest.raises(PySparkException, match="pay is no decimal"):
        read_typed(spark, folder(a="pay\n1,5\n"), "pay decimal(18,2)", ";").collect()


@pytest.mark.parametrize(
    "action", [lambda df: df.count(), lambda df: df.select("id").collect()]
)
def test_invalid_value_fails_read_even_if_column_is_unused(spark, folder, action):
    typed_df = read_typed(
        spark, folder(a="id;people\n1;many\n"), "id int, people bigint", ";"
    )
    with pytest.raises(PySparkException, match="people is no bigint"):
        action(typed_df)


def test_read_wide_takes_value_column_names_from_header(spark, folder):
    wide_df = read_wide(
        spark, folder(a="﻿Period,St. A,B (to 2010)\n2020Q1,5,\n"), "time_id string"
    )
    assert wide_df.dtypes == [
        ("time_id", "string"),
        ("St. A", "int"),
        ("B (to 2010)", "int"),
    ]
    assert collect_rows(wide_df) == [("2020Q1", 5, None)]


def test_export_does_not_overwrite_existing_directory(table, folder):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_delimited(table("a int", (1,)), folder(precious="keep me"))
