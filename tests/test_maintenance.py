"""Tests for the store's state after maintenance jobs are rerun, fail or reject a request."""

from datetime import datetime
from functools import partial

import pytest

from starmart.crosscheck import get_expected_sql
from starmart.jobs import JOBS
from starmart.operators.integrity import IntegrityError
from starmart.plans import maintenance
from starmart.plans.loading.warehouse import (
    build_warehouse,
    check_warehouse,
    compute_control_totals,
)
from starmart.plans.maintenance.city_keys import apply_rekeys, build_child_tables
from starmart.plans.maintenance.merges import compute_yearly_totals
from starmart.plans.star import ROW_COUNT_COLUMNS
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from tests.support import (
    assert_matches_sql,
    make_birth,
    city,
    list_data_files,
    failing_release,
    make_listing,
    make_earnings,
    collect_rows,
    values,
)

STORED_TABLES = {
    "append_population_snapshot": "population_history",
    "apply_directory_changes": "directory",
    "merge_city_release": "dim_cities",
    "reattach_population_history": "population_history",
    "refresh_yearly_births": "yearly_births",
    "rewrite_phone_numbers": "directory_listings",
    "upsert_births": "births_by_name",
    "upsert_earnings": "earnings",
}


@pytest.mark.parametrize("name", STORED_TABLES)
def test_failed_job_keeps_old_table_and_rerun_is_idempotent(
    spark, odd_dir, store, name
):
    job = partial(JOBS[name], spark, odd_dir, target=store.root)
    table_name = STORED_TABLES[name]
    with failing_release(number=2), pytest.raises(OSError):
        job()
    rows_before = collect_rows(store.read(table_name))

    assert_matches_sql(job(), get_expected_sql(JOBS[name]), odd_dir)
    rows_after = collect_rows(store.read(table_name))
    job()
    assert collect_rows(store.read(table_name)) == rows_after != rows_before


def test_incremental_refresh_matches_full_recompute(spark, feeds, store):
    late_published_at = datetime(2021, 4, 1)
    input_dir = feeds(
        births=[
            *(make_birth("A", f"{year}Q1", 5) for year in (2017, 2018, 2019)),
            make_birth("A", "2018Q1", None, published_at=late_published_at),
            make_birth("A", "2019Q2", 1, published_at=late_published_at),
        ]
    )
    changes_df = maintenance.refresh_yearly_births(spark, input_dir, target=store.root)
    assert collect_rows(changes_df, "calendar_year", "old_births", "new_births") == [
        (2018, 5, None),
        (2019, 5, 6),
    ]
    recomputed_df = compute_yearly_totals(
        Feeds(spark, input_dir)["births"], Settings().calendar
    )
    assert collect_rows(store.read("yearly_births")) == collect_rows(recomputed_df)
    assert (
        sum("calendar_year=2017" in path.parts for path in list_data_files(store)) == 1
    )


def test_invalid_births_and_directory_changes_are_quarantined(spark, feeds, store):
    input_dir = feeds(
        births=[
            make_birth("A", "2020", 1),
            make_birth(None, "2020Q1", 1),
            make_birth("A", "1800Q1", 1),
        ],
        kindergartens=[make_listing(1, "A", 10, org_name="Little Oaks")],
        kindergarten_changes=[
            make_listing(1, "B", op="update"),
            make_listing(1),
            make_listing("x", op="open"),
        ],
    )
    maintenance.upsert_births(spark, input_dir, target=store.root)
    maintenance.apply_directory_changes(spark, input_dir, target=store.root)
    assert values(store.read("births_by_name_quarantine"), "reason") == [
        "bad_time",
        "missing_name",
    ]
    assert values(store.read("directory_quarantine"), "reason") == [
        "bad_ece_id",
        "bad_op",
    ]
    assert collect_rows(
        store.read("directory"), "org_name", "add1_city", "all_children"
    ) == [("Little Oaks", "B", None)]


@pytest.fixture
def related(feeds):
    """Return a factory that writes related feeds with the given city changes.

    City 1 has a row in every fact table, city 2 has none, and one population row
    references the nonexistent city id 7.
    """

    def write_inputs(*changes):
        return feeds(
            cities_population=[city("A"), city("B")],
            population_history=[
                {"city_id": city_id, "time_id": "2015Q4"} for city_id in (1, 7)
            ],
            births=[make_birth("A", "2020Q1", 1), make_birth("Nowhere", "2020Q1", 1)],
            earnings=[make_earnings("A", "2020Q1", "Male", 1)],
            kindergartens=[make_listing(1, "a")],
            city_changes=[
                dict(zip(("op", "old_id", "new_id"), change)) for change in changes
            ],
        )

    return write_inputs


def test_city_rekey_cascades_to_all_fact_tables(spark, related, store):
    report_df = maintenance.cascade_city_rekey(
        spark, related(("rekey", 1, 7), ("rekey", 2, 1)), target=store.root
    )
    assert collect_rows(report_df) == [
        (1, 7, "applied", 1, 1, 1, 1),
        (2, 1, "taken", 0, 0, 0, 0),
    ]
    assert collect_rows(store.read("rekeyed_dim_cities"), "id", "city") == [
        (2, "B"),
        (7, "A"),
    ]
    assert {
        name: values(store.read(f"rekeyed_{name}"), "city_id")
        for name in ROW_COUNT_COLUMNS
    } == {
        "population": [7, 7],
        "births": [7, None],
        "earnings": [7],
        "kindergartens": [7],
    }


def test_existing_warehouse_is_rekeyed_in_place(
    spark, odd_dir, table, store, namespace
):
    totals = collect_rows(
        build_warehouse(spark, odd_dir, target=store.root, namespace=namespace)
    )
    old_id = store.read("births").first().city_id
    changes_df = table(
        "change_id long, op string, old_id long, new_id long", (1, "rekey", old_id, 999)
    )
    child_tables = {name: store.read(name) for name in ROW_COUNT_COLUMNS}
    apply_rekeys(store, changes_df, store.read("dim_cities"), child_tables)

    assert 999 in values(spark.table(f"{namespace}.births"), "city_id")
    assert (
        collect_rows(compute_control_totals(store)) == totals
        and check_warehouse(spark, store.root).isEmpty()
    )

    store.replace("dim_cities", store.read("dim_cities").filter("id <> 999"))
    violations = collect_rows(check_warehouse(spark, store.root), "table_name", "rule")
    assert ("births", "foreign key city_id") in violations


def test_rekey_publishes_nothing_on_duplicate_city_ids(spark, related, store):
    source = Feeds(spark, related(("rekey", 1, 7)))
    duplicated_df = source["cities_population"].union(source["cities_population"])
    with pytest.raises(IntegrityError, match="unique"):
        apply_rekeys(
            store,
            source["city_changes"],
            duplicated_df,
            build_child_tables(source, "Homeland"),
        )
    assert store.tables() == [] and list_data_files(store) == set()


def test_deletes_only_unreferenced_cities_and_strict_mode_is_atomic(
    spark, related, store
):
    input_dir = related(("delete", 1), ("delete", 2))
    with pytest.raises(IntegrityError, match="still in use"):
        maintenance.restrict_city_delete(
            spark, input_dir, target=store.root, strict=True
        )
    assert store.tables() == []
    maintenance.restrict_city_delete(spark, input_dir, target=store.root)
    assert values(store.read("remaining_cities"), "id") == [1]
