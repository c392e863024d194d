"""Tests for the strict modes of data quality checks and the error bounds of approximate jobs."""

import re

import pyarrow.parquet as pq
import pytest

from starmart.crosscheck import prepend_shared_subqueries
from starmart.operators.integrity import IntegrityError
from starmart.plans import quality, reports
from starmart.plans.reports.ownership import estimate_distinct_operators
from tests.support import (
    make_birth,
    city,
    make_listing,
    make_earnings,
    collect_rows,
    run_sql,
)

CHECKS = [
    (quality.check_directory_types, "strict"),
    (quality.check_foreign_keys, "strict"),
    (quality.check_primary_keys, "strict"),
    (quality.check_required_values, "strict"),
    (quality.check_unique_city_labels, "strict"),
    (quality.resolve_earnings_keys, "stop_on_unknown"),
    (quality.resolve_earnings_keys, "stop_on_ambiguous"),
]


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, samples):
    return odd_dir if request.param == "odd" else str(samples / "sf0.01")


@pytest.mark.parametrize("check, option", CHECKS)
def test_strict_check_fails_only_on_dirty_feeds(spark, feeds, odd_dir, check, option):
    clean_dir = feeds(
        cities_population=[city("A")],
        births=[make_birth("A", "2020Q1", 1)],
        earnings=[make_earnings("A", "2020Q1", "MALE", 1)],
        kindergartens=[make_listing(1, "A", 10)],
    )
    check(spark, clean_dir, **{option: True})
    with pytest.raises(IntegrityError):
        check(spark, odd_dir, **{option: True})


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    directory = pq.read_table(f"{data_dir}/kindergartens.parquet").drop(
        ["row_id", "listed_at"]
    )
    expected = []
    for name, cells in sorted(directory.to_pydict().items()):
        non_empty = [cell for cell in cells if cell]
        integer_count = sum(
            bool(re.fullmatch(r"\s*[+-]?\d+\s*", cell, re.ASCII)) for cell in non_empty
        )
        distinct_count = pytest.approx(len(set(non_empty)), rel=0.05, abs=2)
        max_length = max(map(len, non_empty), default=0)
        expected.append(
            (
                name,
                len(cells) - len(non_empty),
                len(non_empty),
                integer_count,
                max_length,
                distinct_count,
            )
        )
    assert collect_rows(quality.profile_directory_columns(spark, data_dir)) == expected


def test_operator_estimates_are_within_tolerance_and_reproducible_from_sketches(
    spark, data_dir, store
):
    _, exact_rows = run_sql(
        prepend_shared_subqueries("""
            SELECT if(grouping(admin_name) = 1, 'country', 'region'), admin_name,
                   count(*), count(DISTINCT phone)
            FROM services JOIN cities_population ON id = city_id
            WHERE country = 'Homeland' GROUP BY ROLLUP (admin_name)"""),
        data_dir,
    )
    estimates = collect_rows(
        reports.approx_operators_per_region(spark, data_dir, target=store.root)
    )
    assert estimates == [
        (*exact_fields, pytest.approx(n, rel=0.05, abs=3))
        for *exact_fields, n in exact_rows
    ]
    assert (
        collect_rows(estimate_distinct_operators(store.read("operator_sketches")))
        == estimates
    )


def assert_quantiles_hold(spark, data_dir):
    amounts_sql = """
        SELECT time_id, gender_id, list(cents)
        FROM latest_earnings WHERE cents IS NOT NULL GROUP BY ALL"""
    _, groups = run_sql(prepend_shared_subqueries(amounts_sql), data_dir)
    actual = collect_rows(reports.approx_pay_quantiles(spark, data_dir))
    assert [record[:3] for record in actual] == [
        (*key, len(cents)) for *key, cents in groups
    ]
    for record, (*_, cents) in zip(actual, groups):
        for quantile, amount in zip((0.1, 0.5, 0.9), record[3:]):
            assert amount * 100 in cents
            assert (
                sum(other < amount * 100 for other in cents)
                <= (quantile + 0.01) * len(cents) + 1
            )
            assert (
                sum(other <= amount * 100 for other in cents)
                >= (quantile - 0.01) * len(cents) - 1
            )


def test_pay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    assert_quantiles_hold(spark, data_dir)


def test_pay_quantiles_hold_for_large_groups_and_extreme_amounts(spark, feeds):
    large_group = [
        make_earnings(f"C{n}", "2020Q1", "Male", n * n % 9973) for n in range(30_000)
    ]
    extreme_record = make_earnings(
        "A", "2020Q2", "Male", "9999999999999999.99", "9999999999999999.98"
    )
    assert_quantiles_hold(spark, feeds(earnings=[*large_group, extreme_record]))
