"""Test the warehouse lifecycle on a synthetic dataset small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from starmart.operators.integrity import IntegrityError
from starmart.plans import loading, maintenance, reports
from starmart.plans.loading.warehouse import (
    check_warehouse,
    count_violations,
    read_warehouse_tables,
)
from starmart.plans.reports.warehouse_ranking import rank_stored_cities
from starmart.settings import Settings
from starmart.sources.store import Store
from tests.support import (
    make_birth,
    failing_release,
    make_file_lines,
    make_listing,
    make_earnings,
    collect_rows,
    values,
)

CITY_FILE = [
    "header",
    "Alder;Alder;;;Homeland;;;North;;2000;1",
    "Birch;Birch;;;Homeland;;;South;;4000;2",
    "Cedar;Cedar;;;Homeland;;;South;;;3",
]
BIRTHS_CSV_LINES = [
    "t,Alder,Birch",
    "2015Q1,10,20",
    "2020Q4,20,10",
    "2021Q1,7,",
    "2022Q1,1,1",
]
EARNINGS_CSV_LINES = [
    "header",
    "2020Q3;Alder;Male;100;0",
    "2020Q4;Alder;Female;190;10",
    "2020Q4;Birch;Male;100;0",
    "2020Q4;Birch;Not applicable;800;0",
    "2021Q1;Birch;Male;5;",
]
LISTINGS = [
    make_listing(1, "ALDER", 5),
    make_listing(2, "Birch", 8),
    make_listing(3, "Birch"),
]


@pytest.fixture
def inputs(feeds):
    """Return a factory that writes the raw inputs above, plus overrides, to a data directory."""
    lines_by_feed = {
        "city_lines": CITY_FILE,
        "birth_lines": BIRTHS_CSV_LINES,
        "earnings_lines": EARNINGS_CSV_LINES,
    }
    default_feeds = {
        name: make_file_lines(lines) for name, lines in lines_by_feed.items()
    } | {"kindergartens": LISTINGS}
    return lambda **overrides: feeds(**default_feeds | overrides)


def build_change_requests(*changes: tuple) -> list[dict]:
    return [dict(zip(("op", "old_id", "new_id"), change)) for change in changes]


def collect_table_rows(store: Store) -> dict[str, list[tuple]]:
    return {name: collect_rows(df) for name, df in read_warehouse_tables(store).items()}


def test_key_constraints_hold_across_build_extend_load_rekey_and_delete(
    spark, inputs, store
):
    def run_and_validate(job, data_dir):
        rows = collect_rows(job(spark, data_dir, target=store.root))
        assert check_warehouse(spark, store.root).isEmpty()
        return rows

    updates_dir = inputs(
        births=[make_birth("Alder", "2021Q1", 1)],
        city_lines=make_file_lines([*CITY_FILE, "Dale;Dale;;;Homeland;;;;;;4"]),
        city_changes=build_change_requests(
            ("rekey", 1, 10), ("delete", 1), ("delete", 3), ("delete", 4)
        ),
    )
    run_and_validate(loading.build_warehouse, inputs())
    run_and_validate(loading.extend_calendar, updates_dir)
    assert ("2021Q1", 1, 7) in run_and_validate(loading.load_births, updates_dir)
    run_and_validate(loading.load_cities, updates_dir)
    assert run_and_validate(maintenance.cascade_city_rekey, updates_dir) == [
        (1, 10, "applied", 1, 3, 2, 1)
    ]
    assert run_and_validate(maintenance.restrict_city_delete, updates_dir) == [
        (1, "unknown", 0, 0, 0, 0),
        (3, "blocked", 1, 0, 0, 0),
        (4, "deleted", 0, 0, 0, 0),
    ]
    assert values(store.read("dim_cities"), "id") == [2, 3, 10]


def test_all_dimensions_cascade_key_updates_and_restrict_deletes(
    spark, inputs, store, namespace
):
    data_dir = inputs(
        city_changes=build_change_requests(
            ("rekey", 2, 20), ("rekey", 20, 30), ("delete", 20)
        )
    )
    loading.build_warehouse(spark, data_dir, target=store.root, namespace=namespace)
    rows_before = collect_table_rows(store)
    ranking_before = collect_rows(rank_stored_cities(spark, store.root), "place")
    job_kwargs = {
        "quarters": "2020Q4=2020T4,1991Q1",
        "genders": "1=11,2=9,0,1",
        "target": store.root,
    }
    with pytest.raises(IntegrityError, match="refused"):
        maintenance.change_warehouse_keys(spark, data_dir, **job_kwargs, strict=True)
    assert collect_table_rows(store) == rows_before

    assert collect_rows(
        maintenance.change_warehouse_keys(spark, data_dir, **job_kwargs)
    ) == [
        ("dim_cities", "delete", "20", None, "blocked", 1, 2, 2, 2),
        ("dim_cities", "rekey", "2", "20", "applied", 1, 2, 2, 2),
        ("dim_cities", "rekey", "20", "30", "unknown", 1, 2, 2, 2),
        ("dim_gender", "delete", "0", None, "deleted", 0, 0, 0, 0),
        ("dim_gender", "delete", "1", None, "unknown", 0, 0, 0, 0),
        ("dim_gender", "rekey", "1", "11", "applied", 0, 0, 2, 0),
        ("dim_gender", "rekey", "2", "9", "taken", 0, 0, 1, 0),
        ("dim_times", "delete", "1991Q1", None, "deleted", 0, 0, 0, 0),
        ("dim_times", "rekey", "2020Q4", "2020T4", "applied", 3, 2, 3, 0),
    ]
    assert values(spark.table(f"{namespace}.dim_gender"), "gender_id") == [2, 9, 11]
    assert ("2020T4", 20, 11, 100, 0) in collect_rows(
        spark.table(f"{namespace}.earnings")
    )
    assert (
        store.read("dim_times").count() == 119
        and check_warehouse(spark, store.root).isEmpty()
    )
    rekeyed_settings = Settings(snapshot_quarter="2020T4")
    assert (
        collect_rows(
            rank_stored_cities(spark, store.root, settings=rekeyed_settings), "place"
        )
        == ranking_before
    )


def test_refresh_updates_views_atomically_and_idempotently(
    spark, inputs, feeds, store, namespace
):
    reports.publish_report_views(
        spark, inputs(), target=store.root, namespace=namespace
    )
    stale_timestamp = {"changed_at": datetime(2020, 1, 1)}
    updates_dir = feeds(
        births=[
            make_birth("Alder", "2020Q4", 99),
            make_birth("Alder", "2020Q4", 25),
            make_birth("Elm", "2020Q1", 1),
        ],
        earnings=[
            make_earnings("Alder", "2020Q4", "MALE", 300),
            make_earnings("Alder", "2020Q4", "Other", 1),
        ],
        kindergarten_changes=[
            *(make_listing(ece_id, op="close") for ece_id in (2, 3)),
            make_listing(2, "Birch", 50, op="update", **stale_timestamp),
            make_listing(4, "cedar", 6, op="open"),
        ],
    )
    rows_before = collect_table_rows(store)
    with failing_release(number=2), pytest.raises(OSError):
        maintenance.refresh_warehouse(spark, updates_dir, target=store.root)
    assert collect_table_rows(store) == rows_before

    diff_df = maintenance.refresh_warehouse(spark, updates_dir, target=store.root)
    assert collect_rows(diff_df.drop("country")) == [
        ("analysis_of_free_places", "Alder", "all", 25, 20, "changed"),
        ("analysis_of_free_places", "Birch", "all", 40, None, "removed"),
        ("births_analyse", "Alder", "all", 20, 25, "changed"),
        ("births_analyse", "Birch", "all", 10, 10, "same"),
        ("population_kindergarten_analyse", "Alder", "all", 1, 1, "same"),
        ("population_kindergarten_analyse", "Birch", "all", 2, None, "removed"),
        ("population_kindergarten_analyse", "Cedar", "all", None, 1, "added"),
        ("salary_analyse", "Alder", "2020Q3", None, None, "same"),
        ("salary_analyse", "Alder", "2020Q4", 100, 150, "changed"),
        ("salary_analyse", "Birch", "2020Q4", None, None, "same"),
    ]
    assert values(spark.table(f"{namespace}.births_analyse"), "current_births") == [
        10,
        25,
    ]
    assert values(store.read("births_feed_quarantine"), "reason") == ["unknown_city"]
    assert values(store.read("earnings_feed_quarantine"), "reason") == [
        "unknown_gender"
    ]

    rows_after = collect_table_rows(store)
    rerun_diff_df = maintenance.refresh_warehouse(spark, updates_dir, target=store.root)
    assert (
        set(values(rerun_diff_df, "status")) == {"same"}
        and collect_table_rows(store) == rows_after
    )


def test_year_rollover_matches_full_build(spark, inputs, store):
    added_df = maintenance.roll_warehouse_year(spark, inputs(), target=store.root)
    assert collect_rows(added_df.filter("table_name <> 'dim_times'")) == [
        ("births", "2021Q1", 1, None, 7, None, None),
        ("births", "2021Q1", 2, None, None, None, None),
        ("earnings", "2021Q1", 2, 1, None, 5, None),
    ]
    assert values(store.read("births_quarantine"), "text") == ["2022Q1,1,1"]

    full_build_store = Store(spark)
    loading.build_warehouse(
        spark, inputs(), target=full_build_store.root, settings=Settings(last_year=2021)
    )
    with pytest.raises(ValueError, match="already"):
        maintenance.roll_warehouse_year(spark, inputs(), target=store.root)
    assert collect_table_rows(store) == collect_table_rows(full_build_store)


def test_warehouse_ranking_reports_coverage_density_pay_and_rank(spark, inputs):
    # Alder ranks first in coverage, growth and male/female pay. Density is tied.
    assert collect_rows(reports.rank_warehouse_cities(spark, inputs())) == [
        (
            1,
            "Alder",
            "North",
            20,
            5,
            Decimal("25.00"),
            1,
            Decimal("5.00"),
            150,
            50.0,
            4,
            1,
        ),
        (
            2,
            "Birch",
            "South",
            10,
            8,
            Decimal("80.00"),
            2,
            Decimal("5.00"),
            450,
            150.0,
            7,
            2,
        ),
        (3, "Cedar", "South", *[None] * 9),
    ]


def test_audit_counts_all_rows_violating_constraints(spark, inputs, table, store):
    loading.build_warehouse(spark, inputs(), target=store.root)
    assert count_violations(spark, store.root, strict=True).count() == 19

    store.append(
        "dim_gender",
        table("gender_id smallint, sex string", (1, "Female"), (None, None)),
    )
    invalid_births = [("2020Q4", 1, 0), ("2020q4", 9, 0), ("2020Q4", None, 0)]
    store.append(
        "births",
        table("time_id string, city_id bigint, births_count int", *invalid_births),
    )
    assert collect_rows(
        count_violations(spark, store.root).filter("violations > 0")
    ) == [
        ("births", "city_fk", 7, 1),
        ("births", "primary_key", 7, 3),
        ("births", "time_fk", 7, 1),
        ("dim_gender", "primary_key", 6, 3),
        ("dim_gender", "required", 6, 1),
        ("dim_gender", "unique", 6, 2),
    ]
    with pytest.raises(IntegrityError, match="breaks its constraints"):
        count_violations(spark, store.root, strict=True)
