"""Tests for the main reports, using inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.plans import reports
from starmart.settings import Settings
from tests.support import make_birth, city, make_listing, make_earnings, collect_rows


def test_birth_trend_skips_missing_years_and_avoids_division_by_zero(spark, feeds):
    births_by_year = {
        2012: 0,
        2014: 5,
        2015: 5,
        2017: 32,
        2019: None,
        2020: 31,
        2021: 99,
    }
    input_dir = feeds(
        cities_population=[city("Alder", city="Áldér")],
        births=[
            make_birth("Alder", f"{year}Q2", count)
            for year, count in births_by_year.items()
        ],
    )
    expected = [("Áldér", "Homeland", 31, "-3.13%", "540.00%", "0.00%", None, None)]
    assert collect_rows(reports.report_birth_trend(spark, input_dir)) == expected
    assert collect_rows(spark.sql("SELECT * FROM births_analyse")) == expected

    as_of_2016_df = reports.report_birth_trend(
        spark, input_dir, settings=Settings(as_of_year=2016)
    )
    assert collect_rows(as_of_2016_df, "current_births", "prev_year1") == [(5, "0.00%")]
    country_settings = Settings(home_country="Homeland")
    assert (
        collect_rows(
            reports.report_birth_trend(spark, input_dir, settings=country_settings)
        )
        == expected
    )


def test_current_year_defaults_to_earlier_of_today_and_year_after_calendar():
    assert Settings().current_year == 2021
    assert Settings(last_year=9000).current_year == date.today().year
    assert Settings(as_of_year=2030).current_year == 2030


@pytest.mark.parametrize(
    "report", [reports.report_capacity_coverage, reports.report_birth_trend]
)
def test_warns_when_report_period_exceeds_calendar(spark, feeds, report):
    with pytest.warns(UserWarning, match="to 2023 covers only .* 1991 to 2020"):
        report(spark, feeds(), settings=Settings(as_of_year=2024))


def test_top_ten_breaks_ties_by_name_with_nulls_last(spark, feeds):
    names = list("kjihgfedcbZ")
    input_dir = feeds(
        cities_population=[city("Nameless", city=None), *map(city, names)],
        births=[make_birth(name, "2020Q1", 7) for name in ["Nameless", *names]],
    )
    top_cities = [
        row.city for row in reports.report_birth_trend(spark, input_dir).collect()
    ]
    assert top_cities == list("Zbcdefghij")


def test_salary_trend_skips_incomplete_rows_and_uses_baseline_before_report_period(
    spark, feeds
):
    input_dir = feeds(
        cities_population=[city("A", country="HOMELAND")],
        earnings=[
            make_earnings("A", "2010Q1", "Male", 30, 2),
            make_earnings("A", "2010Q1", "Female", 200, None),
            make_earnings("A", "2016Q1", "Male", 30),
            make_earnings("A", "2016Q1", "Female", 32),
            make_earnings("A", "2016Q2", "Male", None),
            make_earnings("A", "2016Q3", "Male", 40),
        ],
    )
    reports.report_salary_trend(spark, input_dir)
    assert collect_rows(
        spark.table("salary_analyse"), "time_id", "percent_avg_salary"
    ) == [
        ("2016Q1", Decimal("-3.12")),
        ("2016Q2", None),
        ("2016Q3", None),
    ]


def test_join_fan_out_inflates_both_capacity_report_sums(spark, feeds):
    births_by_quarter = {"2020Q1": 10, "2020Q2": 20, "2020Q3": None, "2015Q4": 99}
    input_dir = feeds(
        cities_population=[city("A"), city("No places"), city("No births")],
        births=[
            *(
                make_birth("A", time_id, count)
                for time_id, count in births_by_quarter.items()
            ),
            make_birth("No places", "2020Q1", 4),
            make_birth("No births", "2020Q1", None),
        ],
        kindergartens=[
            make_listing(1, "A", 5),
            make_listing(2, "a", 7),
            make_listing(3, "No places"),
            make_listing(4, "No births", 9),
        ],
    )
    columns = "city_ascii", "births", "capacity", "coverage_pct"
    no_capacity_row = ("No places", 4, None, None)
    assert collect_rows(
        reports.report_capacity_coverage(spark, input_dir), *columns
    ) == [
        ("A", 30, 12, 40),
        no_capacity_row,
    ]
    reports.report_capacity_as_written(spark, input_dir)
    assert collect_rows(spark.table("analysis_of_free_places"), *columns) == [
        ("A", 60, 36, 60),
        no_capacity_row,
    ]


def test_ambiguous_kindergarten_city_resolves_to_smallest_id(spark, feeds):
    country = "Côte d'{Or}"
    input_dir = feeds(
        cities_population=[
            city("Twin", country=country, population=8000),
            city("Twin"),
            city("Empty"),
        ],
        kindergartens=[make_listing(" 07", "Empty"), make_listing(7, "TWIN")],
    )
    assert collect_rows(reports.report_facility_count(spark, input_dir)) == []
    density_df = reports.report_facility_density(
        spark, input_dir, settings=Settings(home_country=country)
    )
    assert collect_rows(density_df) == [
        ("Twin", None, country, 8000, 1, Decimal("1.25"))
    ]
