"""Load quarterly snapshots into the population fact from the gazetteer or historical counts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart.operators.joins import join_lookup
from starmart.operators.table_spec import TableSpec
from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.cities import validate_city_lines
from starmart.plans.publishing import (
    ValidationResult,
    write_quarantine,
    write_and_validate,
    write_with_quarantine,
)
from starmart.plans.star import DIM_CITIES, DIM_TIMES, POPULATION
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Release, Store


def extract_population_counts(cities: DataFrame) -> DataFrame:
    """Select the population fact columns from a gazetteer, without assigning a quarter."""
    return cities.select(col("id").alias("city_id"), "population")


def build_population_spec(snapshot_quarter: str) -> TableSpec:
    """Return the population table spec with `snapshot_quarter` as the default `time_id`."""
    return replace(POPULATION, defaults={"time_id": snapshot_quarter})


def validate_population_counts(
    counts: DataFrame, dimensions: Dimensions
) -> ValidationResult:
    """Return the maximum valid count per quarter and city, along with the rejected counts."""
    known_cities = dimensions.cities.selectExpr("id AS city_id", "true AS known")
    reason = when(~dimensions.has_quarter("time_id"), "bad_time").when(
        col("known").isNull(), "unknown_city"
    )
    validated = materialize(
        join_lookup(counts, known_cities, ["city_id"])
        .withColumn("reason", reason)
        .drop("known")
    )
    max_population = F.max("population").alias("population")
    accepted = (
        validated.filter("reason IS NULL")
        .groupBy("time_id", "city_id")
        .agg(max_population)
    )
    return ValidationResult(accepted, validated.filter("reason IS NOT NULL"))


def load_population_counts(
    store: Store, counts: DataFrame, dimensions: Dimensions, strict: bool
) -> DataFrame:
    """Overwrite the quarters that have valid rows in `counts`, and return the full fact table."""
    accepted, rejected = validate_population_counts(counts, dimensions)
    # Safe to collect: at most one row per calendar quarter.
    quarters = [
        time_id for (time_id,) in accepted.select("time_id").distinct().collect()
    ]
    with store.release() as release:
        write_quarantine(release, "population_counts", rejected, strict)
        rows = _overwrite_quarters(release, accepted, quarters)
        return write_and_validate(release, POPULATION, rows, dimensions.tables)


def load_snapshot(
    store: Store,
    gazetteer: ValidationResult,
    quarter: str,
    dimensions: Dimensions,
    strict: bool,
) -> DataFrame:
    """Overwrite one quarter with the gazetteer's counts, and return the full fact table."""
    counts = build_population_spec(quarter).conform(
        extract_population_counts(gazetteer.accepted)
    )
    with store.release() as release:
        validation = ValidationResult(
            _overwrite_quarters(release, counts, [quarter]), gazetteer.rejected
        )
        return write_with_quarantine(
            release, POPULATION, validation, dimensions.tables, strict
        )


def load_population(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load population counts from gazetteer files into `population` for the snapshot quarter.

    Other quarters are left unchanged. Returns the snapshot's rows.
    """
    store = Store(spark, target)
    quarter = settings.snapshot_quarter
    with temporary_scratch():
        gazetteer = validate_city_lines(
            Feeds(spark, data_dir).lines("city_lines", files)
        )
        dimensions = Dimensions.of(store, gazetteer.accepted, settings.calendar)
        fact = load_snapshot(store, gazetteer, quarter, dimensions, strict)
    return fact.filter(col("time_id") == quarter)


def load_population_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load historical counts, then the gazetteer snapshot, and return the full `population` table.

    Missing calendar and city dimensions are first created from the settings and the gazetteer.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    with temporary_scratch():
        gazetteer = validate_city_lines(feeds["city_lines"])
        dimensions = Dimensions.of(store, gazetteer.accepted, settings.calendar)
        with store.release() as release:
            written = {
                spec.name: write_and_validate(
                    release, spec, dimensions.tables[spec.name]
                )
                for spec in (DIM_TIMES, DIM_CITIES)
                if spec.name not in release
            }
        dimensions = replace(dimensions, tables={**dimensions.tables, **written})
        load_population_counts(store, feeds["population_history"], dimensions, strict)
        return load_snapshot(
            store, gazetteer, settings.snapshot_quarter, dimensions, strict
        )


def _overwrite_quarters(
    release: Release, rows: DataFrame, quarters: Sequence[str]
) -> DataFrame:
    if POPULATION.name not in release:
        return rows
    return (
        release.read(POPULATION.name)
        .filter(~col("time_id").isin(quarters))
        .unionByName(rows)
    )
