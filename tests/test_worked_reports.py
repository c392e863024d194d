"""Test reports and quality checks against hand-computed rows with ties, nulls and zero divisors."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart.operators.columns import parse_column_types
from starmart.plans import loading, quality, reports
from starmart.sources.exports import export_folder
from tests.support import (
    make_birth,
    city,
    make_file_lines,
    make_listing,
    make_earnings,
    collect_rows,
    values,
)


def assert_result(df, schema: str, *expected: tuple) -> None:
    assert df.dtypes == list(parse_column_types(schema).items())
    assert collect_rows(df) == list(expected)


def build_quarterly_births(city_name: str, first_year: int, *counts) -> list[dict]:
    """Build birth records for consecutive quarters, starting in Q1 of `first_year`."""
    return [
        make_birth(city_name, f"{first_year + n // 4}Q{n % 4 + 1}", count)
        for n, count in enumerate(counts)
    ]


def test_promising_cities(spark, feeds):
    births_by_city = {
        "A": (10, 20),
        "B": (10, 20),
        "C": (10, 10),
        "a": (1, 9),
        "Zero": (0, 9),
        "Void": (1, 9),
    }
    pay_by_city = {"A": 100, "B": 200, "C": 300, "a": 900, "Zero": 900, "Void": 900}
    data_dir = feeds(
        cities_population=[
            city(name, population=None if name == "Void" else 1000)
            for name in births_by_city
        ],
        births=[
            make_birth(name, quarter, count)
            for name in births_by_city
            for quarter, count in zip(("2015Q1", "2020Q1"), births_by_city[name])
        ],
        earnings=[
            *(
                make_earnings(name, "2020Q1", "female", amount)
                for name, amount in pay_by_city.items()
            ),
            make_earnings("A", "2020Q2", "Not known", 9000),
            make_earnings("A", "2020Q3", "Male", 9000, None),
        ],
        kindergartens=[make_listing(1, "b", 10), make_listing(2, "C")],
    )
    assert_result(
        reports.rank_promising_cities(spark, data_dir),
        """city_id long, city_ascii string, coverage_rank long, density_rank long, growth_rank long,
        pay_rank long, score long, place long""",
        (1, "A", 1, 1, 1, 3, 6, 1),
        (2, "B", 3, 2, 1, 2, 8, 3),
        (3, "C", 1, 2, 3, 1, 7, 2),
    )


def test_living_standard(spark, feeds):
    data_dir = feeds(
        cities_population=[
            city("A"),
            city("B", country="HOMELAND"),
            city("C"),
            city("D", country="X"),
        ],
        earnings=[
            make_earnings("A", "2020Q1", "Male", "149.99"),
            make_earnings("A", "2020Q1", "Female", 100, 50),
            make_earnings("B", "2020Q1", "Male", 150),
            make_earnings("B", "2020Q2", "Male", 999),
            make_earnings("B", "2020Q2", "Male", None),
            *(
                make_earnings("C", quarter, "Male", 75)
                for quarter in ("2019Q4", "2020Q1", "2020Q4")
            ),
            make_earnings("D", "2020Q1", "Male", 999),
        ],
    )
    assert_result(
        reports.report_living_standard(spark, data_dir),
        """city string, quarters long, mean_weekly_pay decimal(24,2), pay_rank long,
        pay_index double""",
        ("A", 1, 150, 1, 120.0),
        ("B", 1, 150, 1, 120.0),
        ("C", 2, 75, 3, 60.0),
    )


def test_free_places(spark, feeds):
    data_dir = feeds(
        cities_population=[city("A"), city("B")],
        kindergartens=[
            make_listing(1, "A", 20, age_0="3", age_5=" 2", age_1="x", total="99"),
            make_listing(2, "a", 10, age_3="15"),
            make_listing(3, "A", 99),
            make_listing(4, "A", None, age_0="9"),
            make_listing(5, "B", 0, age_2="1"),
        ],
    )
    assert_result(
        reports.report_free_places(spark, data_dir),
        """city_id long, facilities long, capacity long, enrolled long, free_places long,
        overfull long, occupancy_pct decimal(24,2)""",
        (1, 2, 30, 20, 15, 1, Decimal("66.67")),
        (2, 1, 0, 1, 0, 1, None),
    )


def test_city_overview(spark, feeds):
    data_dir = feeds(
        cities_population=[
            city("A", population=8000),
            city("B", population=0),
            city("C", country="X"),
        ],
        births=[
            make_birth("A", "2019Q1", 32),
            make_birth("A", "2020Q1", 31),
            make_birth("B", "2019Q1", 0),
        ],
        earnings=[
            make_earnings("A", "2020Q1", "Male", 10),
            make_earnings("A", "2020Q2", "Male", 15),
        ],
        kindergartens=[make_listing(1, "A", 21)],
    )
    expected_metrics = map(Decimal, ["33.33", "1.25", "12.50"])
    assert_result(
        reports.report_city_overview(spark, data_dir),
        """city_id long, city_ascii string, admin_name string, population long, births long,
        births_change_pct decimal(24,2), children long, facilities long, capacity long,
        coverage_pct decimal(24,2), facilities_per_10000 decimal(24,2),
        mean_weekly_pay decimal(24,2)""",
        (1, "A", None, 8000, 31, Decimal("-3.13"), 63, 1, 21, *expected_metrics),
        (2, "B", None, 0, None, None, 0, 0, 0, None, None, None),
    )


def test_gender_pay_gap(spark, feeds):
    pay_rows = [
        ("A", "2020Q1", 100, 90),
        ("A", "2020Q2", "100.01", 90),
        ("A", "2020Q3", 999, None),
    ]
    data_dir = feeds(
        earnings=[
            make_earnings(name, quarter, sex, amount)
            for name, quarter, *amounts in [*pay_rows, ("B", "2019Q1", 0, 5)]
            for sex, amount in zip(("MALE", "female"), amounts)
        ]
    )
    assert_result(
        reports.gender_pay_gap(spark, data_dir),
        """city string, calendar_year int, quarters long, male_pay decimal(24,2),
        female_pay decimal(24,2), gap_pct decimal(24,2)""",
        ("A", 2020, 2, Decimal("100.01"), 90, 10),
        ("B", 2019, 1, 0, 5, None),
    )


def test_pay_supply_correlation(spark, feeds):
    cities_by_region = {"North": "ABC", "South": "DEF", "Small": "GH"}
    cities = [
        (name, region, n)
        for region, names in cities_by_region.items()
        for n, name in enumerate(names)
    ]
    data_dir = feeds(
        cities_population=[
            city(name, admin_name=region, population=10_000)
            for name, region, _ in cities
        ],
        earnings=[
            make_earnings(name, "2020Q1", "Male", 100 * (n + 1))
            for name, _, n in cities
        ],
        kindergartens=[
            make_listing(1, "B"),
            make_listing(2, "B"),
            make_listing(3, "C"),
        ],
    )
    assert_result(
        reports.pay_supply_correlation(spark, data_dir),
        "admin_name string, cities long, mean_pay double, mean_density double, correlation double",
        ("North", 3, 200.0, 1.0, pytest.approx(0.5)),
        ("South", 3, 200.0, 0.0, None),
    )


def test_capacity_rank_in_city(spark, feeds):
    city_capacities = [
        ("A", 30),
        ("a", 30),
        ("A", 11),
        ("A", -1),
        ("A", "many"),
        ("B", 0),
        ("Elm", 5),
    ]
    data_dir = feeds(
        cities_population=[city("A"), city("B")],
        kindergartens=[
            make_listing(n, *city_capacity)
            for n, city_capacity in enumerate(city_capacities, start=1)
        ],
    )
    assert_result(
        reports.capacity_rank_in_city(spark, data_dir),
        """ece_id long, city_id long, capacity int, peers long, size_rank long, city_mean double,
        city_median double""",
        (1, 1, 30, 4, 1, 17.5, 20.5),
        (2, 1, 30, 4, 1, 17.5, 20.5),
        (3, 1, 11, 4, 3, 17.5, 20.5),
        (4, 1, -1, 4, 4, 17.5, 20.5),
        (6, 2, 0, 1, 1, 0.0, 0.0),
    )


def test_capacity_by_quarter(spark, feeds):
    april = datetime(2021, 4, 1)
    october = datetime(2021, 10, 1)
    data_dir = feeds(
        kindergartens=[make_listing(1, "a", 10), make_listing(2, "", 10)],
        kindergarten_changes=[
            make_listing("01", "A", 99, op="update", changed_at=april),
            make_listing(1, op="close", changed_at=april),
            make_listing(1, "b", op="open", changed_at=october - timedelta(seconds=1)),
            make_listing(3, "B", 5, op="open", changed_at=october),
            make_listing(3, op="close", changed_at=datetime(2022, 1, 1)),
        ],
    )
    assert_result(
        reports.capacity_by_quarter(spark, data_dir),
        "time_id string, city_name string, facilities long, capacity long",
        ("2021Q1", "A", 1, 10),
        ("2021Q3", "B", 1, 0),
        ("2021Q4", "B", 2, 5),
    )


def test_kindergarten_survival(spark, feeds):
    def build_lifecycle_events(
        ece_id: int, city_name: str, opened_at: datetime, *day_offsets: int
    ) -> list[dict]:
        timestamps = [
            opened_at + timedelta(days=offset) for offset in (0, *day_offsets)
        ]
        ops = ["open", "close", "open"]
        return [
            make_listing(ece_id, city_name, op=op, changed_at=ts)
            for op, ts in zip(ops, timestamps)
        ]

    start = datetime(2010, 1, 1)
    data_dir = feeds(
        cities_population=[city("A"), city("B", country="X")],
        kindergarten_archive=[
            *build_lifecycle_events(1, "a", start, 365, 400),
            *build_lifecycle_events(2, "A", start, 366),
            *build_lifecycle_events(3, "A", start, -1),
            *build_lifecycle_events(4, "A", datetime(2008, 12, 31), 5, 10),
            *build_lifecycle_events(5, "B", start, 1),
        ],
        kindergarten_changes=build_lifecycle_events(
            6, "A", datetime(2021, 1, 1, 23), 365
        ),
    )
    # Of four facilities, one closes and one is censored on day 365; a third closes on day 366.
    assert_result(
        reports.kindergarten_survival(spark, data_dir),
        "admin_name string, years int, opened long, closed long, at_risk long, survival double",
        (None, 1, 4, 1, 2, 3 / 4),
        *((None, years, 4, 2, int(years < 13), 3 / 8) for years in range(2, 14)),
    )


def test_spliced_series(spark, feeds):
    header = "t,A (from 2011),A (to 2010),B (to 2010),B (from 2011),C (to 2010)"
    data_dir = feeds(
        birth_lines=make_file_lines(
            [header, "q,,10,0,,1", "q,7,20,,5,1", "q,50,x,,,1", "q,9"]
        )
    )
    assert_result(
        loading.audit_spliced_series(spark, data_dir),
        """file_id long, city string, from_old long, from_new long, still_null long, conflicts long,
        spliced_total long, jump_ratio double""",
        (1, "A", 2, 1, 0, 1, 80, 2.5),
        (1, "B", 1, 1, 1, 0, 5, None),
    )


def test_series_gaps(spark, feeds):
    births = [
        *build_quarterly_births("A", 2019, None, 0, None),
        make_birth("A", "2020Q2", 1),
        make_birth("B", "2020Q1", None),
    ]
    assert_result(
        quality.find_series_gaps(spark, feeds(births=births)),
        """city string, country string, gap_start string, gap_end string, quarters int,
        is_trailing boolean""",
        ("A", "Homeland", "2019Q3", "2020Q1", 3, False),
        ("A", "Homeland", "2020Q3", "2020Q4", 2, True),
    )


def test_series_breaks(spark, feeds):
    levels = {
        "Doubled": (25, 50),
        "Halved": (50, 25),
        "Small": (24, 99),
        "Nearly": (50, 99),
    }
    births = [
        row
        for name, (before, after) in levels.items()
        for row in build_quarterly_births(name, 2019, *[before] * 4, *[after] * 4)
    ]
    births += build_quarterly_births("Gap", 2019, 50, 50, 50, None, 500, 500, 500, 500)
    assert_result(
        quality.find_series_breaks(spark, feeds(births=births)),
        """city string, country string, time_id string, births_before long, births_after long,
        ratio double""",
        ("Doubled", "Homeland", "2020Q1", 100, 200, 2.0),
        ("Halved", "Homeland", "2020Q1", 200, 100, 0.5),
    )


def test_pay_outliers(spark, feeds):
    pay_by_city = {"A": [100, 100, 100, 499, 500, 20, 21, None], "Unpaid": [0, 0, 9]}
    earnings = [
        make_earnings(name, f"{2010 + n}Q1", "Male", amount)
        for name in pay_by_city
        for n, amount in enumerate(pay_by_city[name])
    ]
    assert_result(
        quality.find_pay_outliers(spark, feeds(earnings=earnings)),
        "city string, time_id string, gender_id smallint, pay decimal(19,2), times_median double",
        ("A", "2014Q1", 1, 500, 5.0),
        ("A", "2015Q1", 1, 20, 0.2),
    )


def test_reconcile_birth_files(spark, feeds):
    data_dir = feeds(
        cities_population=[city(name) for name in "ABCDE"],
        births=[
            make_birth(name, "2020Q1", count)
            for name, count in zip("ABCD", (5, None, 9, 4))
        ],
        birth_lines=make_file_lines(
            ["t,A,B,C,D,E,Elm", "2020Q1,5,,7,,1,1", "2020Q2,,,,,,"]
        ),
    )
    assert_result(
        quality.reconcile_birth_files(spark, data_dir),
        "time_id string, added long, confirmed long, restated long, net_change long",
        ("2020Q1", 1, 2, 2, -2),
        ("2020Q2", 5, 0, 0, 0),
    )


def test_preview_city_release(spark, feeds):
    lines = [
        "A;A;1.5;;Homeland;;;;;;1",
        "B;B;;;Homeland;;;;;;2",
        "New;New;;;Homeland;;;;;;9",
    ]
    data_dir = feeds(
        cities_population=[city("A", population=10), city("B"), city("Gone")],
        city_lines=make_file_lines(["header", *lines]),
    )
    assert_result(
        quality.preview_city_release(spark, data_dir),
        "id long, column_name string, old_value string, new_value string",
        (1, "latitude", None, "1.5000"),
        (1, "population", "10", None),
    )


def test_parquet_reader_sees_only_latest_births_export(spark, feeds, store):
    cities = [city("A", city="Á", admin_name="North"), city("A")]
    invalid_births = [
        make_birth("A", "2020", 1),
        make_birth("A", "2021Q1", 1),
        make_birth("B", "2020Q1", 1),
    ]
    for births in (
        [make_birth("A", "1999Q1", 1)],
        [make_birth("A", "2020Q3", None), *invalid_births],
    ):
        data_dir = feeds(cities_population=cities, births=births)
        exported_df = reports.export_births_star(spark, data_dir, target=store.root)
    expected = ("2020Q3", 1, None, 2020, 3, "Á", "North", "Homeland", "A, Homeland")
    assert_result(
        exported_df,
        """time_id string, city_id long, births_count int, calendar_year int,
        calendar_quarter_number int, city string, admin_name string, country string,
        city_country string""",
        expected,
    )
    assert collect_rows(
        spark.read.parquet(f"{store.root}/births_star"), *exported_df.columns
    ) == [expected]
    reasons = values(store.read("births_star_quarantine"), "reason")
    assert reasons == ["bad_time", "outside_calendar", "unknown_city"]


def test_failed_export_preserves_previous_export(spark, store):
    export_folder(
        spark.range(1).selectExpr("id", "7 AS n"), store.root, "numbers", "id"
    )
    with pytest.raises(PySparkException):
        failing_df = spark.range(1).selectExpr("id", "int(raise_error('no')) AS n")
        export_folder(failing_df, store.root, "numbers", "id")
    assert values(spark.read.parquet(f"{store.root}/numbers"), "n") == [7]
