"""Tests for column expressions, focusing on inputs that Spark's defaults would mishandle."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import explode, struct, transform

from starmart.functions.delimited import field_value, split_unquoted, split_quoted
from starmart.functions.json import json_to_map, struct_to_json
from starmart.functions.numbers import (
    count_non_null,
    percent,
    percent_change,
    ratio,
    sum_non_null,
    to_decimal,
    to_integer,
)
from starmart.functions.quarters import (
    YearRange,
    is_in_year_range,
    quarter_index,
    quarter_label,
)
from starmart.functions.text import (
    empty_to_null,
    normalize_alphanumeric,
    quote_name,
    quote_text,
    remove_characters,
    extract_before_suffix,
)
from tests.support import collect_rows


def evaluate_expression(table, expression, texts):
    """Evaluate `expression` on a `text` column of `texts` and return results in input order."""
    df = table("place int, text string", *enumerate(texts)).select("place", expression)
    return [value for _, value in collect_rows(df)]


def round_fraction(fraction):
    hundredths = math.floor(abs(fraction) * 100 + Fraction(1, 2))
    return Decimal(hundredths if fraction >= 0 else -hundredths).scaleb(-2)


def test_to_integer_accepts_only_optional_sign_and_ascii_digits_in_range(table):
    valid = {
        "7": 7,
        " 07\t\n": 7,
        "\v+7\f": 7,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
    }
    invalid = [
        "",
        " ",
        "-",
        "1.0",
        "1.",
        "1e2",
        "1,200",
        "２０",
        "7\x00",
        "\xa07",
        "2147483648",
        None,
    ]
    assert evaluate_expression(table, to_integer("text"), valid) == list(valid.values())
    assert evaluate_expression(table, to_integer("text"), invalid) == [None] * len(
        invalid
    )
    bigint_expr = to_integer("text", "bigint")
    assert evaluate_expression(table, bigint_expr, [str(2**31), str(2**63)]) == [
        2**31,
        None,
    ]


def test_to_decimal_accepts_only_plain_notation_and_rounds_half_away_from_zero(table):
    decimal_expr = to_decimal("text", "decimal(18,2)")
    valid = {
        "1.005": "1.01",
        " -1.005 ": "-1.01",
        "+3": "3.00",
        "1.004" + "9" * 60: "1.00",
    }
    valid |= {"0" * 60 + "1.5": "1.50", "9999999999999999.994": "9999999999999999.99"}
    invalid = ["1,5", "1.", ".5", "1e2", "$1", "NaN", "9999999999999999.995", "9" * 60]
    assert evaluate_expression(table, decimal_expr, valid) == [
        Decimal(text) for text in valid.values()
    ]
    assert evaluate_expression(table, decimal_expr, invalid) == [None] * len(invalid)


def test_percent_avoids_double_rounding(table):
    rng = random.Random(3)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-8, 3, 16, 32, 800])) for _ in range(300)
    ]
    just_below_midpoint = (10**14, 2 * 10**18 + 1)
    pairs += [just_below_midpoint, (2**63 - 1, 1), (1, 2**63 - 1)]
    result_df = table("a bigint, b bigint", *pairs).select("a", "b", percent("a", "b"))
    assert collect_rows(result_df) == sorted(
        (a, b, round_fraction(Fraction(100 * a, b))) for a, b in pairs
    )


def test_ratio_is_null_for_null_operand_or_zero_divisor(table):
    df = table("a int, b int", (1, 0), (None, 2), (1, None))
    assert (
        collect_rows(df.select(ratio("a", "b"), percent_change("a", "b")))
        == [(None, None)] * 3
    )


def test_row_wise_sum_skips_nulls_and_does_not_overflow(table):
    counts_df = table("a int, b int", (2**31 - 1, 1), (None, 2), (None, None))
    totals_df = counts_df.select(sum_non_null("ab"), count_non_null("ab"))
    assert collect_rows(totals_df) == [(2, 1), (2**31, 2), (None, 0)]


def test_is_in_year_range_rejects_malformed_and_out_of_range_quarters(table):
    valid = ["1991Q1", "2020Q4"]
    invalid = [
        "1990Q4",
        "2021Q1",
        "2000Q5",
        "2000q1",
        "2000Q1\n",
        "2000Q11",
        "2000",
        "",
    ]
    actual = evaluate_expression(
        table, is_in_year_range("text", YearRange(1991, 2020)), valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_quarter_index_increments_across_year_boundary(table):
    next_quarter = quarter_label(quarter_index("text") + 1)
    assert evaluate_expression(table, next_quarter, ["2019Q4", "2020Q1", "0007Q3"]) == [
        "2020Q1",
        "2020Q2",
        "0007Q4",
    ]


def test_split_quoted_round_trips_fields(table):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('a;"\\ é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(300)
    ] + [['"' * 40_000, "x" * 40_000]]

    def serialize_field(field):
        needs_quotes = ";" in field or '"' in field or rng.random() < 0.3
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines = [";".join(map(serialize_field, record)) for record in records]
    fields = evaluate_expression(
        table, transform(split_quoted("text", ";"), field_value), lines
    )
    assert fields == [[field or None for field in record] for record in records]


def test_split_quoted_returns_null_for_malformed_quoting(table):
    malformed_lines = ['"a', 'a"', 'a"b;c', '"a"b;c', ' "a";b', '"a" ;b', '"a""', '"']
    assert evaluate_expression(table, split_quoted("text", ";"), malformed_lines) == [
        None
    ] * len(malformed_lines)


def test_separator_is_literal_not_regex(table):
    assert evaluate_expression(table, split_unquoted("text", "|"), ["a|b||", ""]) == [
        ["a", "b", "", ""],
        [""],
    ]
    with pytest.raises(ValueError, match="separator"):
        split_unquoted("text", "d")


def test_text_cleaning_removes_only_targeted_characters(table):
    assert evaluate_expression(
        table, remove_characters("text", "- "), ["(09) 1-2\t", "-"]
    ) == ["(09)12\t", ""]
    assert evaluate_expression(table, empty_to_null("text"), ["", " "]) == [None, " "]
    assert evaluate_expression(
        table, normalize_alphanumeric("text"), ["Café 1²-ß"]
    ) == ["CAFÉ1SS"]
    assert evaluate_expression(
        table, extract_before_suffix("text", " (x)"), ["a (x)", "a (x) "]
    ) == ["a", None]


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    special_text = "it's \\ a `name`.{0}"
    result_df = spark.sql(
        f"SELECT {quote_text(special_text)} AS {quote_name(special_text)}"
    )
    assert result_df.first().asDict() == {special_text: special_text}


def test_json_round_trip_preserves_nulls_and_decimal_precision(table):
    df = table(
        "a int, `St. B` string, c decimal(18,2)",
        (None, "x", Decimal("1234567890123456.78")),
    )
    entries_df = df.select(explode(json_to_map(struct_to_json(struct("*")))))
    assert collect_rows(entries_df) == [
        ("St. B", "x"),
        ("a", None),
        ("c", "1234567890123456.78"),
    ]
