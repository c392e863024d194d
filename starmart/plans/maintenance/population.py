"""Maintain population data: append snapshots, remap retired city ids and backfill nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starmart.functions.quarters import is_in_year_range
from starmart.operators.columns import rename_columns, with_defaults
from starmart.operators.integrity import remap_ids
from starmart.operators.latest import get_latest_per_key
from starmart.operators.lookup import fill_nulls_from_lookup
from starmart.plans.loading.population import extract_population_counts
from starmart.plans.maintenance.city_keys import resolve_final_ids
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.store import Store

HISTORY_TABLE = "population_history"


def append_snapshot(store: Store, cities: DataFrame, quarter: str) -> DataFrame:
    """Append the population of each city that has no row for the quarter; return the new rows."""
    history = store.read(HISTORY_TABLE)
    existing_ids = (
        history.filter(col("time_id") == quarter).select("city_id").distinct()
    )
    batch = extract_population_counts(cities).join(existing_ids, "city_id", "left_anti")
    return store.append(
        HISTORY_TABLE,
        with_defaults(batch, {"time_id": quarter}).select(history.columns),
    )


def remap_retired_city_ids(
    history: DataFrame, changes: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the full history, remapping retired city ids that resolve to a current city.

    `retired_id` holds the original id of each remapped row. Ids still in use are never remapped.
    """
    id_mapping = (
        resolve_final_ids(changes, cities)
        .filter("status = 'resolved'")
        .join(cities.selectExpr("id AS old_id"), "old_id", "left_anti")
        .withColumnRenamed("final_id", "new_id")
    )
    remapped = remap_ids(
        history.withColumn("retired_id", col("city_id")), "city_id", id_mapping, "moved"
    )
    return remapped.withColumn(
        "retired_id", when(col("moved"), col("retired_id"))
    ).drop("moved")


def fill_missing_population(cities: DataFrame, history: DataFrame) -> DataFrame:
    """Fill null populations with the latest positive count, adding its quarter as `counted_in`."""
    valid_counts = history.filter(is_in_year_range("time_id") & (col("population") > 0))
    latest = get_latest_per_key(valid_counts, ["city_id"], ["time_id", "population"])
    lookup = rename_columns(latest, {"city_id": "id", "time_id": "counted_in"})
    return fill_nulls_from_lookup(cities, lookup, ["id"], "population")


def append_population_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append the gazetteer's populations to the stored history, and return the inserted rows."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    store.read_or_create(HISTORY_TABLE, lambda: feeds["population_history"])
    return append_snapshot(store, feeds["cities_population"], settings.snapshot_quarter)


def reattach_population_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Remap retired city ids in the stored history to current ids, and return the remapped rows."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    history = store.read_or_create(HISTORY_TABLE, lambda: feeds["population_history"])
    remapped = remap_retired_city_ids(
        history, feeds["city_changes"], feeds["cities_population"]
    )
    with store.release() as release:
        written = release.replace(HISTORY_TABLE, remapped, side_columns=["retired_id"])
    return written.filter("retired_id IS NOT NULL")


def backfill_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing city populations from the latest count, so that rates can be computed."""
    feeds = Feeds(spark, data_dir)
    filled = fill_missing_population(
        feeds["cities_population"], feeds["population_history"]
    )
    return filled.selectExpr("id AS city_id", "city_ascii", "population", "counted_in")
