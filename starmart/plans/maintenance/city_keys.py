"""Rekey and delete cities while preserving referential integrity with the fact tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from starmart.operators.graph import resolve_chains
from starmart.operators.integrity import (
    require_no_violations,
    find_primary_key_violations,
    remap_ids,
)
from starmart.operators.joins import join_lookup
from starmart.operators.latest import get_latest_per_key
from starmart.operators.rekeying import count_rows_per_key, validate_rekey_requests
from starmart.plans.placing import (
    resolve_birth_city_ids,
    resolve_earnings_city_ids,
    resolve_kindergarten_city_ids,
)
from starmart.plans.star import DIM_CITIES, ROW_COUNT_COLUMNS
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables
from starmart.sources.inline import create_inline_table
from starmart.sources.store import Store


def build_child_tables(feeds: Tables, home_country: str) -> dict[str, DataFrame]:
    """Return all rows of the four fact feeds with `city_id`, null where a name matches no city."""
    cities = feeds["cities_population"]
    return {
        "population": feeds["population_history"],
        "births": resolve_birth_city_ids(feeds["births"], cities),
        "earnings": resolve_earnings_city_ids(feeds["earnings"], cities, home_country),
        "kindergartens": resolve_kindergarten_city_ids(feeds["kindergartens"], cities),
    }


def count_child_rows(feeds: Tables, home_country: str) -> dict[str, DataFrame]:
    """Like `build_child_tables`, but aggregate to a `_rows` count per name before the lookup."""
    group_keys = {
        "births": ["city", "country"],
        "earnings": ["city"],
        "kindergartens": ["add1_city"],
    }
    row_count = count("*").alias("_rows")
    aggregated = {
        feed: feeds[feed].groupBy(*columns).agg(row_count)
        for feed, columns in group_keys.items()
    }
    passthrough = {
        feed: feeds[feed] for feed in ("cities_population", "population_history")
    }
    return build_child_tables(aggregated | passthrough, home_country)


def read_child_tables(store: Store) -> dict[str, DataFrame]:
    """Read whichever of the four fact tables exist in the store."""
    return {name: store.read(name) for name in ROW_COUNT_COLUMNS if name in store}


def apply_rekeys(
    store: Store,
    changes: DataFrame,
    cities: DataFrame,
    child_tables: Mapping[str, DataFrame],
    prefix: str = "",
) -> DataFrame:
    """Atomically publish the cities and their child tables with the new ids.

    Output tables use the warehouse table names with `prefix` prepended. Returns each request with
    its status and the number of rows it updated in each child table.
    """
    with store.release() as release:
        validated = validate_rekey_requests(
            _get_rekey_requests(changes), cities.select("id")
        )
        requests = release.replace("rekey_requests", validated)
        id_mapping = requests.filter("status = 'applied'")

        def write_rekeyed(name: str, df: DataFrame, key_col: str) -> DataFrame:
            rekeyed = remap_ids(df, key_col, id_mapping, "moved")
            return release.replace(prefix + name, rekeyed, side_columns=["moved"])

        def write_cities() -> None:
            written = write_rekeyed(DIM_CITIES.name, cities, "id")
            require_no_violations(
                find_primary_key_violations(written, ["id"]),
                "city ids would not be unique",
            )

        write_tasks = [
            partial(write_rekeyed, name, df, "city_id")
            for name, df in child_tables.items()
        ]
        _, *written = run_concurrently(store.spark, write_cities, *write_tasks)

    remapped = {name: df.filter("moved") for name, df in zip(child_tables, written)}
    remapped = _count_rows_per_city(store.spark, remapped)
    # Many rejected requests may share the same new id, so join only the applied ones.
    applied = id_mapping.join(
        remapped.withColumnRenamed("city_id", "new_id"), "new_id", "left"
    )
    rejected = requests.filter("status <> 'applied'")
    return rejected.unionByName(applied, allowMissingColumns=True).fillna(0)


def validate_deletes(
    changes: DataFrame, cities: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each city requested for deletion, with its status and row count per child table."""
    requested_ids = (
        changes.filter("op = 'delete'").selectExpr("old_id AS city_id").dropna()
    )
    known_ids = cities.selectExpr("id AS city_id", "true AS known")
    count_cols = ROW_COUNT_COLUMNS.values()
    status = (
        when(col("known").isNull(), "unknown")
        .when(coalesce(*count_cols).isNotNull(), "blocked")
        .otherwise("deleted")
    )
    return (
        requested_ids.distinct()
        .join(known_ids, "city_id", "left")
        .join(
            _count_rows_per_city(cities.sparkSession, child_tables), "city_id", "left"
        )
        .select("city_id", status.alias("status"), *count_cols)
        .fillna(0)
    )


def resolve_final_ids(changes: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each rekeyed id's final id, its hop count, and whether that id is a current city."""
    latest = get_latest_per_key(_get_rekey_requests(changes), ["old_id"], ["change_id"])
    chains = resolve_chains(latest.selectExpr("old_id AS source", "new_id AS target"))
    known_ids = cities.selectExpr("id AS target", "true AS known")
    status = (
        when(col("target").isNull(), "loop")
        .when(col("known"), "resolved")
        .otherwise("dangling")
    )
    classified = join_lookup(chains, known_ids, ["target"]).withColumn("status", status)
    return classified.selectExpr(
        "source AS old_id", "target AS final_id", "hops", "status"
    )


def cascade_city_rekey(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rekey cities and cascade the new ids to all four fact tables, rejecting unsafe requests.

    If the target has a city dimension, it is updated in place along with any existing fact tables.
    Otherwise the staged feeds are written with their new ids as `rekeyed_<table>`.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    changes = feeds["city_changes"]
    if DIM_CITIES.name in store:
        return apply_rekeys(
            store, changes, store.read(DIM_CITIES.name), read_child_tables(store)
        )
    child_tables = build_child_tables(feeds, settings.home_country)
    return apply_rekeys(
        store, changes, feeds["cities_population"], child_tables, prefix="rekeyed_"
    )


def restrict_city_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Delete the requested cities that no fact references; in strict mode, fail if any is in use.

    If the target has a city dimension, it is updated in place and checked against the target's own
    fact tables. Otherwise the staged gazetteer is written without the deleted cities as
    `remaining_cities`.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    if DIM_CITIES.name in store:
        table_name = DIM_CITIES.name
        cities = store.read(DIM_CITIES.name)
        child_tables = read_child_tables(store)
    else:
        table_name = "remaining_cities"
        cities = feeds["cities_population"]
        child_tables = count_child_rows(feeds, settings.home_country)
    with store.release() as release:
        validated = validate_deletes(feeds["city_changes"], cities, child_tables)
        requests = release.replace("delete_requests", validated)
        if strict:
            require_no_violations(
                requests.filter("status = 'blocked'"),
                "cities to delete are still in use",
            )
        deleted_ids = requests.filter("status = 'deleted'").selectExpr("city_id AS id")
        release.replace(table_name, cities.join(deleted_ids, "id", "left_anti"))
    return requests


def resolve_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired city id to its final id, so that historical facts can be remapped."""
    feeds = Feeds(spark, data_dir)
    return resolve_final_ids(feeds["city_changes"], feeds["cities_population"])


def _get_rekey_requests(changes: DataFrame) -> DataFrame:
    complete_requests = changes.filter(
        "op = 'rekey' AND old_id IS NOT NULL AND new_id IS NOT NULL"
    )
    return complete_requests.select("change_id", "old_id", "new_id")


def _count_rows_per_city(
    spark: SparkSession, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    empty_df = create_inline_table(spark, [], "city_id bigint")
    tables = {
        count_col: child_tables.get(name, empty_df)
        for name, count_col in ROW_COUNT_COLUMNS.items()
    }
    return count_rows_per_key(tables, "city_id")
