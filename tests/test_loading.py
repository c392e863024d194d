"""Tests for load side effects: quarantine, strict mode, restarts and catalog registration.

The malformed lines and phone numbers in this module are synthetic test data.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.functions.quarters import YearRange
from starmart.jobs import JOBS
from starmart.operators.calendar import quarter_calendar
from starmart.operators.columns import add_missing_columns, parse_column_types
from starmart.operators.integrity import IntegrityError
from starmart.plans import loading
from starmart.plans.loading import staging, warehouse
from starmart.plans.loading.bulk_copy import (
    explode_birth_documents,
    copy_birth_panel,
    copy_gazetteer,
    read_quarter_export,
)
from starmart.plans.loading.calendar import append_years
from starmart.plans.loading.kindergartens import (
    rewrite_blanks_as_nulls,
    validate_directory,
)
from starmart.plans.loading.staging import (
    LoadCancelled,
    stage_files,
    build_staging_report,
)
from starmart.plans.loading.warehouse import build_from_files, compute_control_totals
from starmart.plans.quality.deliveries import summarize_rejections
from starmart.plans.reports.births import pivot_births_by_quarter
from starmart.plans.reports.views import publish_report_views
from starmart.plans.star import (
    AGE_COLUMNS,
    DIM_CITIES,
    FACTS,
    ETHNICITY_COLUMNS,
    TABLES,
)
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from tests.support import (
    make_birth,
    city,
    list_data_files,
    make_file_lines,
    interrupt,
    make_listing,
    local_path,
    collect_rows,
    values,
)

CITY_FILE = [
    "city;city_ascii;lat;lng;country;iso2;iso3;admin_name;capital;population;id",
    "Áldér;Alder;-40.00005;179;Homeland;XH;XHL;North;primary;1000;1",
    '"Birch";Birch;;;Homeland;XH;XHL;"The ""South""";;;2',
]
BIRTH_FILE = [
    "Time_id,Alder (from 2011),Birch,Alder (to 2010)",
    "2010Q4,99,,10",
    "2019Q4,32,4,",
    "2020Q1,31,5,",
]
EARNINGS_FILE = [
    "time_id;region;gender;ordinary;overtime",
    "2019Q4;Alder;Male;30.00;2.00",
    "2020Q1;Alder;MALE;31.00;0",
]
LISTINGS = [
    make_listing(1, "ALDER", 40, management_telephone="09-555 01"),
    make_listing(2, "Alder", 23),
]


@pytest.fixture
def inputs(feeds):
    """Return a factory that writes the valid inputs above, plus any extra lines or listings."""

    def write_inputs(cities=(), births=(), earnings=(), listings=()):
        return feeds(
            cities_population=[city("Alder"), city("Birch")],
            city_lines=make_file_lines([*CITY_FILE, *cities]),
            birth_lines=make_file_lines([*BIRTH_FILE, *births]),
            earnings_lines=make_file_lines([*EARNINGS_FILE, *earnings]),
            kindergartens=[*LISTINGS, *listings],
        )

    return write_inputs


@pytest.fixture
def downloads(spark, tmp_path):
    """Write the same inputs as raw CSV files in the publishers' formats and return their paths."""
    header = [
        "ECE_Id",
        "Add1_City",
        "All_Children",
        "Management_Telephone",
        "Management_Fax",
    ]
    header += [
        "Under_2s",
        *AGE_COLUMNS,
        "Roll_Date",
        "Total",
        *ETHNICITY_COLUMNS,
        "Ward",
    ]
    directory_lines = [
        ",".join(header),
        "1,ALDER,40,09-555 01" + "," * 16 + "East",
        "2,Alder,23," + "," * 16,
    ]
    files = {
        "cities": CITY_FILE,
        "births": BIRTH_FILE,
        "earnings": EARNINGS_FILE,
        "directory": directory_lines,
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return {name: str(tmp_path / f"{name}.csv") for name in files}


def test_warehouse_tables_are_registered_with_declared_schemas(
    spark, inputs, store, namespace
):
    loading.build_warehouse(
        spark, inputs(), target=store.root, namespace=namespace, strict=True
    )
    assert {
        entry.name
        for entry in spark.catalog.listTables(namespace)
        if not entry.isTemporary
    } == {spec.name for spec in TABLES}
    for spec in TABLES:
        assert dict(
            spark.table(f"{namespace}.{spec.name}").dtypes
        ) == parse_column_types(spec.schema)
    assert collect_rows(
        spark.table(f"{namespace}.births").filter("time_id = '2010Q4'")
    ) == [
        ("2010Q4", 1, 10),
        ("2010Q4", 2, None),
    ]
    assert sum(len(spec.foreign_keys) for spec in TABLES) == 8


def test_build_from_files_matches_build_from_feeds(
    spark, inputs, downloads, store, namespace
):
    totals_df = build_from_files(
        spark, **downloads, target=store.root, namespace=namespace
    )
    assert collect_rows(totals_df) == collect_rows(
        loading.build_warehouse(spark, inputs())
    )
    assert collect_rows(
        store.read("kindergartens"), "ece_id", "management_telephone", "Ward"
    ) == [
        (1, "0955501", "East"),
        (2, None, None),
    ]


def test_directory_loads_in_single_line_mode(spark, downloads, store, namespace):
    build_from_files(
        spark, **downloads, target=store.root, namespace=namespace, single_line=True
    )
    assert collect_rows(store.read("kindergartens"), "ece_id", "Ward") == [
        (1, "East"),
        (2, None),
    ]


@pytest.mark.parametrize(
    "job, kind",
    [
        (loading.load_cities, "cities"),
        (loading.load_population, "cities"),
        (loading.load_births, "births"),
        (loading.load_earnings, "earnings"),
    ],
)
def test_load_from_files_matches_load_from_line_feeds(
    spark, inputs, feeds, downloads, job, kind
):
    cities_only_dir = feeds(cities_population=[city("Alder"), city("Birch")])
    rows_from_files = collect_rows(job(spark, cities_only_dir, files=downloads[kind]))
    assert rows_from_files and rows_from_files == collect_rows(job(spark, inputs()))


@pytest.mark.parametrize("larger", ["2020", "2021"])
def test_latest_directory_file_wins_regardless_of_size_and_column_order(
    spark, downloads, store, namespace, tmp_path, larger
):
    header = Path(downloads["directory"]).read_text().splitlines()[0]
    folder = tmp_path / "by year"
    folder.mkdir()
    for year, step in (("2020", 1), ("2021", -1)):
        filler_lines = [
            f"{n},Alder,1" for n in range(10, 500 if year == larger else 10)
        ]
        records = [
            line + "," * 17
            for line in ["1,Alder,7", f"1,Alder,{year}", "?,,", *filler_lines]
        ]
        lines = (",".join(line.split(",")[::step]) for line in [header, *records])
        (folder / f"[{year}].csv").write_text("\n".join(lines))
    downloads["directory"] = str(folder)
    build_from_files(spark, **downloads, target=store.root, namespace=namespace)

    assert values(store.read("kindergartens").filter("ece_id = 1"), "all_children") == [
        2021
    ]
    assert collect_rows(
        store.read("kindergartens_quarantine"), "file_id", "line_no"
    ) == [(1, 4), (2, 4)]
    files = collect_rows(
        store.read("source_files").filter("input = 'directory'"), "file_id", "file_path"
    )
    assert [(file_id, path[-11:-7]) for file_id, path in files] == [
        (1, "2020"),
        (2, "2021"),
    ]


def test_strict_build_fails_on_non_numeric_count(spark, inputs, store):
    input_dir = inputs(listings=[make_listing(3, "Alder", 5, age_4="few")])
    with pytest.raises(IntegrityError, match="few"):
        loading.build_warehouse(spark, input_dir, target=store.root, strict=True)
    assert store.tables() == []


INVALID_LINES = {
    "cities": [
        "End of file",
        "X;X;1,5;0;Homeland;XH;XHL;;;1;3",
        "X;X;1;0;Homeland;XHL;XHL;;;1;3",
    ],
    "births": ["2020Q2,1,2", "2021Q1,1,2,3", "2020Q3,..,2,"],
    "earnings": ['2020Q1;Al"der;Male;1;1', "2020Q1;Elm;Male;1;1"],
    "listings": [make_listing("pending", "Alder")],
}


def test_rejected_input_is_quarantined_with_source_and_reason(spark, inputs, store):
    loading.build_warehouse(spark, inputs(**INVALID_LINES), target=store.root)
    assert collect_rows(
        store.read("dim_cities_quarantine"), "file_id", "line_no", "reason"
    ) == [
        (1, 4, "layout"),
        (1, 5, "bad_latitude"),
        (1, 6, "long_iso2"),
    ]
    assert collect_rows(
        store.read("births_quarantine"), "line_no", "column_no", "text", "reason"
    ) == [
        (5, None, "2020Q2,1,2", "field_count"),
        (6, None, "2021Q1,1,2,3", "bad_time"),
        (7, 2, "..", "bad_count"),
    ]
    assert collect_rows(store.read("earnings_quarantine"), "line_no", "reason") == [
        (4, "layout"),
        (5, "city"),
    ]
    assert collect_rows(store.read("kindergartens_quarantine"), "ece_id", "reason") == [
        ("pending", "bad_ece_id")
    ]


@pytest.mark.parametrize("kind", INVALID_LINES)
def test_strict_build_publishes_nothing_after_any_rejection(
    spark, inputs, store, namespace, kind
):
    input_dir = inputs(**{kind: INVALID_LINES[kind]})
    with pytest.raises(IntegrityError, match="rejected"):
        loading.build_warehouse(
            spark, input_dir, target=store.root, namespace=namespace, strict=True
        )
    assert store.tables() == [] and list_data_files(store) == set()
    assert not spark.catalog.databaseExists(namespace)


def test_interrupted_build_restarts_without_duplicating_rows(
    spark, inputs, store, monkeypatch
):
    input_dir = inputs()
    initial_totals = collect_rows(
        loading.build_warehouse(spark, input_dir, target=store.root)
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "write_kindergartens", interrupt)
        loading.build_warehouse(
            spark, inputs(births=["2020Q2,1,1,"]), target=store.root
        )
    assert collect_rows(compute_control_totals(store)) == initial_totals
    assert (
        collect_rows(loading.build_warehouse(spark, input_dir, target=store.root))
        == initial_totals
    )


def test_individual_loads_into_one_target_match_full_build(spark, odd_dir, store):
    job_names = [
        "calendar_coverage",
        "load_cities",
        *(f"load_{spec.name}" for spec in FACTS),
    ]
    for name in [*job_names, "load_cities"]:
        JOBS[name](spark, odd_dir, target=store.root)
    assert collect_rows(compute_control_totals(store)) == collect_rows(
        loading.build_warehouse(spark, odd_dir)
    )


def test_reload_cannot_drop_cities_referenced_by_facts(spark, inputs, feeds, store):
    loading.build_warehouse(spark, inputs(), target=store.root)
    with pytest.raises(IntegrityError, match="would lose cities"):
        loading.load_cities(
            spark, feeds(city_lines=make_file_lines(CITY_FILE[:2])), target=store.root
        )
    assert values(store.read("dim_cities"), "id") == [1, 2]


def test_appended_calendar_year_accepts_facts_and_cannot_be_dropped(
    spark, inputs, store
):
    input_dir = inputs(
        births=["2021Q1,8,9,", "2022Q1,1,1,"], earnings=["2021Q1;Birch;Female;5;6"]
    )
    loading.build_warehouse(spark, input_dir, target=store.root)
    append_years(store, YearRange(2021, 2021))
    births_df, earnings_df = (
        job(spark, input_dir, target=store.root).filter("time_id > '2020Q4'")
        for job in (loading.load_births, loading.load_earnings)
    )
    assert collect_rows(births_df) == [("2021Q1", 1, 8), ("2021Q1", 2, 9)]
    assert collect_rows(earnings_df) == [("2021Q1", 2, 2, 5, 6)]
    assert values(store.read("births_quarantine"), "text") == ["2022Q1,1,1,"]

    with pytest.raises(IntegrityError, match="would lose times"):
        loading.calendar_coverage(spark, input_dir, target=store.root)
    assert store.read("dim_times").count() == 124


def test_snapshot_overwrites_only_its_own_quarter(spark, inputs, store):
    for quarter, count in [("2020Q4", 4), ("2020Q3", 1), ("2020Q3", 3)]:
        input_dir = inputs(cities=[f"B;Birch;;;Homeland;;;;;{count};2"])
        settings = Settings(snapshot_quarter=quarter)
        loading.load_population(spark, input_dir, target=store.root, settings=settings)
    birch_df = store.read("population").filter("city_id = 2")
    assert collect_rows(birch_df) == [("2020Q3", 2, 3), ("2020Q4", 2, 4)]


def test_snapshot_quarter_must_be_in_calendar(spark, inputs):
    def load_snapshot(quarter):
        return loading.load_population(
            spark, inputs(), settings=Settings(snapshot_quarter=quarter)
        )

    assert collect_rows(load_snapshot("2015Q4")) == [
        ("2015Q4", 1, 1000),
        ("2015Q4", 2, None),
    ]
    with pytest.raises(IntegrityError, match="foreign key time_id"):
        load_snapshot("2021Q1")


def test_country_and_series_suffixes_are_configurable(spark, feeds):
    input_dir = feeds(
        cities_population=[city("Alder"), city("Alder", country="Abroad")],
        birth_lines=make_file_lines(
            ["t,Alder new,Alder old", "2020Q1,1,2", "2020Q2,3,"]
        ),
    )
    settings = Settings("Abroad", old_series_suffix=" old", new_series_suffix=" new")
    loaded_df = loading.load_births(spark, input_dir, settings=settings)
    assert collect_rows(loaded_df) == [("2020Q1", 2, 2), ("2020Q2", 2, 3)]


def test_births_are_sorted_by_quarter_within_files(spark, samples):
    for file in loading.load_births(spark, str(samples / "sf0.001")).inputFiles():
        quarters = pq.read_table(local_path(file))["time_id"].to_pylist()
        assert quarters == sorted(quarters)


def test_invalid_directory_values_are_logged_without_dropping_rows(
    spark, inputs, store
):
    input_dir = inputs(
        listings=[
            make_listing(3, "Elm", "ten", age_0=" ", age_1="", management_fax="-")
        ]
    )
    loaded_df = loading.load_kindergartens(spark, input_dir, target=store.root).filter(
        "ece_id = 3"
    )
    assert collect_rows(loaded_df, "city_id", "all_children", "management_fax") == [
        (None, None, "")
    ]
    assert collect_rows(store.read("kindergartens_load_log")) == [
        (3, "add1_city", "Elm"),
        (3, "age_0", " "),
        (3, "all_children", "ten"),
    ]


@pytest.mark.parametrize("name", ["roll_date", "add1_city", "age_3"])
def test_directory_missing_required_column_is_rejected(spark, inputs, name):
    source = Feeds(spark, inputs())
    with pytest.raises(ValueError, match=name):
        validate_directory(
            source["kindergartens"].drop(name), source["cities_population"]
        )


def test_quality_gate_stages_or_quarantines_whole_files(spark, feeds, store):
    input_dir = feeds(
        birth_lines=make_file_lines(
            ["t,A,B", "2020Q1, 7,"], ["t,A", "2020Q1,1", "2020Q2,x"]
        )
    )
    loading.gate_birth_files(spark, input_dir, target=store.root)
    assert collect_rows(
        store.read("gated_births"), "file_id", "city", "births_count"
    ) == [
        (1, "A", 7),
        (1, "B", None),
    ]
    assert collect_rows(
        store.read("gated_births_quarantine"), "file_id", "line_no", "reason"
    ) == [(2, line_no, "bad_count") for line_no in (1, 2, 3)]


def test_resumed_load_skips_staged_files_and_is_idempotent(spark, feeds, store):
    lines_df = Feeds(spark, feeds(birth_lines=make_file_lines(*[BIRTH_FILE] * 6)))[
        "birth_lines"
    ]
    with pytest.raises(LoadCancelled):
        stage_files(
            lines_df,
            store,
            lines_per_batch=8,
            should_stop=lambda remaining: remaining == 1,
        )
    assert set(values(store.read(staging.CELLS), "file_id")) == {1, 2}
    committed_folders = store.folders(staging.CELLS)

    stage_files(lines_df, store, lines_per_batch=8)
    assert collect_rows(build_staging_report(store)) == [
        (file_id, 3, 0, 9, 3) for file_id in range(1, 7)
    ]
    assert store.folders(staging.CELLS)[:1] == committed_folders

    files_before = list_data_files(store)
    stage_files(lines_df, store, lines_per_batch=8)
    assert list_data_files(store) == files_before


def test_schema_evolution_is_persisted_and_idempotent(spark, feeds, table, store):
    headers = ["t,A,b,,a", "t,B,Time_Id,C"]
    input_dir = feeds(birth_lines=make_file_lines(*([header] for header in headers)))
    loading.evolve_birth_columns(spark, input_dir, target=store.root)
    rerun_df = loading.evolve_birth_columns(spark, input_dir, target=store.root)
    assert collect_rows(rerun_df, "columns_added", "columns_after") == [(0, 4), (0, 4)]

    column_names = [name for header in headers for name in header.split(",")[1:]]
    evolved_df = add_missing_columns(table("time_id string"), column_names)
    assert [
        record[1:] for record in collect_rows(store.read("birth_columns"))
    ] == evolved_df.dtypes


def test_extend_calendar_is_idempotent(spark, feeds, store):
    input_dir = feeds(
        births=[make_birth("A", "2022Q1", 1), make_birth("A", "2030Q5", 1)]
    )
    assert loading.extend_calendar(spark, input_dir, target=store.root).count() == 8
    assert loading.extend_calendar(spark, input_dir, target=store.root).count() == 0
    assert collect_rows(store.read("dim_times")) == collect_rows(
        quarter_calendar(spark, YearRange(1991, 2022))
    )


@pytest.mark.parametrize(
    "years", [(2005, 2003), (2001, 2005), (1995, 2000), (1995, 2005)]
)
def test_reversed_or_overlapping_years_write_nothing(spark, store, years):
    store.replace("dim_times", quarter_calendar(spark, YearRange(2000, 2001)))
    files_before = list_data_files(store)
    with pytest.raises(ValueError):
        append_years(store, YearRange(*years))
    assert list_data_files(store) == files_before


def test_rewrite_blanks_as_nulls_handles_any_schema_and_is_idempotent(table, store):
    df = table("n int, `a.b` string", (1, ""), (2, "  "), (3, "\t"), (4, None))
    assert collect_rows(rewrite_blanks_as_nulls(df, store, "t")) == [
        ("a.b", 4, 1, 1, 2, 1)
    ]
    assert collect_rows(rewrite_blanks_as_nulls(store.read("t"), store, "t")) == [
        ("a.b", 4, 2, 0, 2, 1)
    ]
    assert collect_rows(rewrite_blanks_as_nulls(df.select("n"), store, "u")) == []


def test_bulk_copies_match_validated_loads(spark, inputs, downloads, store):
    cities_df = copy_gazetteer(spark, downloads["cities"], target=store.root)
    assert collect_rows(DIM_CITIES.conform(cities_df)) == collect_rows(
        loading.load_cities(spark, inputs())
    )
    births_df = copy_birth_panel(spark, downloads["births"], store.root)
    assert collect_rows(births_df) == collect_rows(loading.load_births(spark, inputs()))


def test_bulk_copy_fails_on_unknown_city_or_quarter(spark, downloads, store):
    copy_gazetteer(spark, downloads["cities"], target=store.root)
    for overrides, expected_error in [
        ({"home_country": "Abroad"}, "without a city_id"),
        ({"last_year": 2019}, "2020Q1"),
    ]:
        with pytest.raises(IntegrityError, match=expected_error):
            copy_birth_panel(
                spark, downloads["births"], store.root, settings=Settings(**overrides)
            )
    assert store.tables() == ["gazetteer"]


def test_json_documents_can_have_different_city_keys(table):
    documents = [
        '{"time_id": "2020Q1", "St. A": 5, "B": null}',
        '{"C": 7, "time_id": "2020Q2"}',
    ]
    assert collect_rows(
        explode_birth_documents(table("document string", *zip(documents)), Settings())
    ) == [
        ("2020Q1", "B", None, "Homeland"),
        ("2020Q1", "St. A", 5, "Homeland"),
        ("2020Q2", "C", 7, "Homeland"),
    ]


def test_quarter_export_round_trips(spark, feeds, tmp_path):
    city_name = 'A, "the" town '
    folder = str(tmp_path / "export")
    pivot_births_by_quarter(
        spark, feeds(births=[make_birth(city_name, "2020Q2", 5)]), folder=folder
    )
    assert collect_rows(read_quarter_export(spark, folder)) == [
        (city_name, "Homeland", f"2020Q{q}", 5 if q == 2 else None)
        for q in (1, 2, 3, 4)
    ]


def test_rejections_are_counted_by_source_and_reason(spark, inputs):
    input_dir = inputs(
        cities=["", ""], births=["2020Q3,x,y,"], earnings=INVALID_LINES["earnings"]
    )
    assert collect_rows(summarize_rejections(spark, input_dir)) == [
        ("birth_lines", "bad_count", 2, 1, 1),
        ("city_lines", "layout", 2, 1, 1),
        ("earnings_lines", "city", 1, 1, 1),
        ("earnings_lines", "layout", 1, 1, 1),
    ]


def test_views_are_queryable_by_name_and_reflect_reloads(
    spark, inputs, store, namespace
):
    def query_view(name):
        return collect_rows(spark.sql(f"SELECT * FROM {namespace}.{name}"))

    publish_report_views(spark, inputs(), target=store.root, namespace=namespace)
    assert query_view("births_analyse") == [
        ("Birch", "Homeland", 5, "25.00%", None, None, None, None),
        ("Áldér", "Homeland", 31, "-3.13%", "220.00%", None, None, None),
    ]
    assert query_view("salary_analyse") == [
        ("2019Q4", "Alder", None),
        ("2020Q1", "Alder", Decimal("-3.12")),
    ]
    assert query_view("population_kindergarten_analyse") == [
        ("Alder", "North", "Homeland", 1000, 2)
    ]
    assert query_view("analysis_of_free_places") == [
        ("Alder", "North", "Homeland", 126, 126, 100)
    ]

    updated_dir = inputs(listings=[make_listing(3, "Alder")])
    loading.build_warehouse(spark, updated_dir, target=store.root, namespace=namespace)
    assert query_view("population_kindergarten_analyse") == [
        ("Alder", "North", "Homeland", 1000, 3)
    ]


def test_views_without_as_of_year_use_current_date(spark, inputs, namespace):
    year = date.today().year
    input_dir = inputs(births=[f"{year - 1}Q1,,7,", f"{year}Q1,8,8,"])
    publish_report_views(
        spark, input_dir, namespace=namespace, settings=Settings(last_year=year)
    )
    trend_df = spark.table(f"{namespace}.births_analyse")
    assert collect_rows(trend_df, "city", "current_births") == [("Birch", 7)]
