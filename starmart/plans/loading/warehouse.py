"""Full warehouse load: build the seven star schema tables from the four raw inputs."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, shiftleft

from starmart.operators.columns import find_missing_columns, cast_columns
from starmart.operators.integrity import require_no_violations
from starmart.operators.reshape import union_with_source_label
from starmart.plans import star
from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.births import screen_birth_lines
from starmart.plans.loading.cities import validate_city_lines
from starmart.plans.loading.earnings import screen_earnings_lines
from starmart.plans.loading.kindergartens import write_kindergartens
from starmart.plans.loading.population import (
    extract_population_counts,
    build_population_spec,
)
from starmart.plans.publishing import write_and_validate, write_with_quarantine
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.files import read_located_lines, read_records
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store

DEFAULT_NAMESPACE = "starmart"
# Lookup table that maps each `file_id` in a quarantine table to its source file.
SOURCE_FILES_TABLE = "source_files"
# Number of low bits in `row_id` reserved for a listing's position within its file.
_POSITION_BITS = 36

# Per table: the city id column, and the column that is summed as the load's control total.
_CONTROL_COLUMNS = {
    "dim_times": (None, "calendar_year"),
    "dim_gender": (None, "gender_id"),
    "dim_cities": ("id", "latitude"),
    "population": ("city_id", "population"),
    "births": ("city_id", "births_count"),
    "earnings": ("city_id", "ordinary_time_weekly"),
    "kindergartens": ("city_id", "all_children"),
}


@dataclass(frozen=True)
class RawInputs:
    """Raw city, birth and earnings lines, and the kindergarten directory with string columns."""

    city_lines: DataFrame
    birth_lines: DataFrame
    earnings_lines: DataFrame
    directory: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> "RawInputs":
        """Read the inputs from feeds landed as Parquet."""
        line_dfs = feeds["city_lines"], feeds["birth_lines"], feeds["earnings_lines"]
        return cls(*line_dfs, feeds.as_landed("kindergartens"))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        cities: str,
        births: str,
        earnings: str,
        directory: str,
        *,
        multiline: bool = True,
    ) -> "RawInputs":
        """Read the inputs from the publishers' delimited files; each path is a file or a folder.

        Later file paths take precedence over earlier ones, as do later positions within a file,
        unless the kindergarten directory provides its own `row_id`.
        """
        *line_dfs, listings = run_concurrently(
            spark,
            *(
                partial(read_located_lines, spark, path)
                for path in (cities, births, earnings)
            ),
            partial(read_records, spark, directory, multiline=multiline),
        )
        if not find_missing_columns(listings, ["row_id"]):
            return cls(*line_dfs, cast_columns(listings, {"row_id": "bigint"}))
        row_id = shiftleft("file_id", _POSITION_BITS) + col("line_no")
        return cls(*line_dfs, listings.withColumn("row_id", row_id))

    def files(self) -> DataFrame | None:
        """Return `input, file_id, file_path` for file-based inputs, or None if there are none."""
        files_by_input = {
            name: df.select("file_id", "file_path").distinct()
            for name, df in vars(self).items()
            if "file_path" in df.columns
        }
        return (
            union_with_source_label(files_by_input, "input") if files_by_input else None
        )


def write_warehouse(
    inputs: RawInputs,
    store: Store,
    settings: Settings,
    namespace: str | None = None,
    strict: bool = False,
) -> None:
    """Build, validate and publish the seven tables atomically, registering them in `namespace`.

    Nothing is published unless every table satisfies its constraints and, in strict mode, no input
    is rejected. An interrupted or failed run leaves the previous warehouse unchanged.
    """
    spark = store.spark
    with temporary_scratch(), store.release() as release:
        validated_cities = validate_city_lines(inputs.city_lines)
        standard_dims = Dimensions.standard(
            validated_cities.accepted, settings.calendar
        )
        written_dims = run_concurrently(
            spark,
            lambda: write_and_validate(
                release, star.DIM_TIMES, standard_dims.tables["dim_times"]
            ),
            lambda: write_and_validate(
                release, star.DIM_GENDER, standard_dims.tables["dim_gender"]
            ),
            lambda: write_with_quarantine(
                release, star.DIM_CITIES, validated_cities, strict=strict
            ),
        )
        dim_tables = {spec.name: df for spec, df in zip(star.DIMENSIONS, written_dims)}
        dimensions = replace(standard_dims, tables=dim_tables)

        def write_population() -> None:
            spec = build_population_spec(settings.snapshot_quarter)
            write_and_validate(
                release,
                spec,
                extract_population_counts(validated_cities.accepted),
                dim_tables,
            )

        def write_births() -> None:
            validated = screen_birth_lines(inputs.birth_lines, dimensions, settings)
            write_with_quarantine(release, star.BIRTHS, validated, dim_tables, strict)

        def write_earnings() -> None:
            validated = screen_earnings_lines(
                inputs.earnings_lines, dimensions, settings
            )
            write_with_quarantine(release, star.EARNINGS, validated, dim_tables, strict)

        def write_directory() -> None:
            write_kindergartens(release, inputs.directory, dimensions.cities, strict)

        run_concurrently(
            spark, write_population, write_births, write_earnings, write_directory
        )
        if (source_files := inputs.files()) is not None:
            release.replace(SOURCE_FILES_TABLE, source_files)
        for spec in star.TABLES if namespace else ():
            release.expose(spec.name, namespace)


def get_or_create_warehouse(
    feeds: Feeds, target: str | None, settings: Settings
) -> Store:
    """Return the warehouse in `target`, building it from raw inputs if none of its tables exist."""
    store = Store(feeds.spark, target)
    if not any(spec.name in store for spec in star.TABLES):
        write_warehouse(RawInputs.from_feeds(feeds), store, settings)
    return store


def read_warehouse_tables(store: Store) -> dict[str, DataFrame]:
    """Return the seven warehouse tables by name. Raises an error if any is missing."""
    return {spec.name: store.read(spec.name) for spec in star.TABLES}


def compute_control_totals(store: Store) -> DataFrame:
    """Return each table's row count, distinct city count and measure total for reconciliation."""

    def compute_table_totals(
        table: str, city_col: str | None, measure_col: str
    ) -> DataFrame:
        city_count = count_distinct(city_col) if city_col else lit(0).cast("bigint")
        return store.read(table).agg(
            count("*").alias("row_count"),
            city_count.alias("city_count"),
            F.sum(col(measure_col).cast("decimal(28,4)")).alias("measure_total"),
        )

    totals = {
        table: compute_table_totals(table, *columns)
        for table, columns in _CONTROL_COLUMNS.items()
    }
    return union_with_source_label(totals, "table_name")


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the star schema from the raw inputs, and return control totals read back from it."""
    store = Store(spark, target)
    inputs = RawInputs.from_feeds(Feeds(spark, data_dir))
    write_warehouse(inputs, store, settings, namespace, strict)
    return compute_control_totals(store)


def build_from_files(
    spark: SparkSession,
    cities: str,
    births: str,
    earnings: str,
    directory: str,
    *,
    target: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    strict: bool = False,
    single_line: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the star schema directly from the publishers' files, and return its control totals.

    Set `single_line` if no value in the kindergarten directory contains a line break. This lets
    Spark split each of its files across multiple tasks.
    """
    store = Store(spark, target)
    with temporary_scratch():
        inputs = RawInputs.from_files(
            spark, cities, births, earnings, directory, multiline=not single_line
        )
        write_warehouse(inputs, store, settings, namespace, strict)
    return compute_control_totals(store)


def check_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """List every constraint violation in a stored warehouse, e.g. after separate table loads."""
    tables = read_warehouse_tables(Store(spark, target))
    violations = {
        spec.name: spec.violations(tables[spec.name], tables) for spec in star.TABLES
    }
    return union_with_source_label(violations, "table_name")


def count_violations(
    spark: SparkSession, target: str, *, strict: bool = False
) -> DataFrame:
    """Count the stored rows that violate each warehouse constraint; in strict mode, fail on any."""
    tables = read_warehouse_tables(Store(spark, target))
    counts_by_table = {
        spec.name: spec.violation_counts(tables[spec.name], tables)
        for spec in star.TABLES
    }
    counts = union_with_source_label(counts_by_table, "table_name")
    if strict:
        counts = materialize(counts)
        require_no_violations(
            counts.filter("violations > 0"), "the warehouse breaks its constraints"
        )
    return counts
