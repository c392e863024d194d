"""Kindergarten ownership reports.

The directory has no owner field, so management phone and fax numbers are used as a proxy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, upper, when

from starmart.functions.numbers import or_zero
from starmart.operators.graph import connected_components
from starmart.operators.joins import join_lookup
from starmart.operators.profile import distinct_sketch
from starmart.plans.current import phone_match_key, get_current_kindergartens
from starmart.plans.placing import (
    aggregate_kindergartens_by_city,
    resolve_kindergarten_city_ids,
)
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize
from starmart.sources.store import Store


def compute_market_concentration(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the largest operator's share of capacity and the Herfindahl index for each city.

    A kindergarten without a usable phone number counts as a separate operator.
    """
    operator_key = phone_match_key("management_telephone")
    operator_totals = (
        get_current_kindergartens(directory)
        .filter("all_children > 0")
        .withColumn("operator", operator_key)
        .groupBy(
            upper("add1_city").alias("add1_city"),
            "operator",
            when(col("operator").isNull(), col("ece_id")),
        )
        .agg(count("*").alias("sites"), F.sum("all_children").alias("places"))
    )
    total_capacity = F.sum("places")
    return aggregate_kindergartens_by_city(
        operator_totals,
        cities,
        F.sum("sites").alias("facilities"),
        count("*").alias("operators"),
        total_capacity.alias("capacity"),
        (F.max("places") / total_capacity).alias("top_share"),
        (F.sum(F.pow("places", 2)) / F.pow(total_capacity, 2)).alias("concentration"),
    )


def find_operator_networks(directory: DataFrame) -> DataFrame:
    """Assign each kindergarten to a network connected by shared phone and fax numbers.

    The numbers are the graph's nodes, and each kindergarten is an edge between its phone and fax.
    An operator with thousands of sites on one number adds no more to the graph than a single site.
    """
    phone_key = phone_match_key("management_telephone")
    fax_key = phone_match_key("management_fax")
    kindergartens = materialize(
        get_current_kindergartens(directory).select(
            "ece_id",
            or_zero("all_children").cast("bigint").alias("capacity"),
            coalesce(phone_key, fax_key).alias("node"),
            fax_key.alias("other_node"),
        )
    )
    components = connected_components(
        kindergartens.selectExpr("node AS source", "other_node AS target")
    )
    network_members = materialize(
        join_lookup(kindergartens, components, ["node"]).selectExpr(
            "ece_id", "capacity", "coalesce(component, node) AS network"
        )
    )
    multi_site_networks = materialize(
        network_members.groupBy("network")
        .agg(
            F.min("ece_id").alias("first_id"),
            count("*").alias("sites"),
            F.sum("capacity").alias("places"),
        )
        .filter("network IS NOT NULL AND sites > 1")
    )
    return join_lookup(network_members, multi_site_networks, ["network"]).selectExpr(
        "ece_id",
        "coalesce(first_id, ece_id) AS network_id",
        "coalesce(sites, 1) AS network_size",
        "coalesce(places, capacity) AS network_capacity",
    )


def operator_sketches(
    directory: DataFrame, cities: DataFrame, country: str
) -> DataFrame:
    """Count kindergartens and build a HyperLogLog sketch of operators per region of a country."""
    kindergartens = get_current_kindergartens(directory)
    return (
        resolve_kindergarten_city_ids(
            kindergartens, cities, attributes=["country", "admin_name"]
        )
        .filter(col("country") == country)
        .groupBy("admin_name")
        .agg(
            count("*").alias("facilities"),
            distinct_sketch(phone_match_key("management_telephone")).alias("sketch"),
        )
    )


def estimate_distinct_operators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct operators per region and nationwide.

    The only input required is the output of `operator_sketches`.
    """
    regional = sketches.selectExpr(
        "'region' AS grain",
        "admin_name",
        "facilities",
        "hll_sketch_estimate(sketch) AS operators",
    )
    nationwide = sketches.selectExpr(
        "'country' AS grain",
        "CAST(NULL AS STRING) AS admin_name",
        "coalesce(sum(facilities), 0) AS facilities",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS operators",
    )
    return regional.unionByName(nationwide)


def operator_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each city's capacity is among operators."""
    feeds = Feeds(spark, data_dir)
    return compute_market_concentration(
        feeds["kindergartens"], feeds["cities_population"]
    )


def operator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group kindergartens into ownership networks by their management phone and fax numbers."""
    return find_operator_networks(Feeds(spark, data_dir)["kindergartens"])


def approx_operators_per_region(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Store a mergeable operator sketch per home-country region and estimate distinct counts."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    cities = feeds["cities_population"]
    sketches = operator_sketches(directory, cities, settings.home_country)
    return estimate_distinct_operators(
        Store(spark, target).replace("operator_sketches", sketches)
    )
