"""Spatial supply reports that cross city boundaries, since families can travel to nearby cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.functions.numbers import or_zero, ratio
from starmart.operators.joins import with_group_aggregates
from starmart.operators.spatial import (
    find_nearest_within_radius,
    aggregate_within_radius,
    with_cluster_label,
    with_cartesian_position,
)
from starmart.plans.placing import filter_cities_by_country, compute_city_supply
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize


def find_cities_without_supply(
    directory: DataFrame, cities: DataFrame, country: str, radius_km: float
) -> DataFrame:
    """Find a country's cities that have no kindergarten, each with the nearest city that has one.

    The nearest city must be within `radius_km`, but can be in any country.
    """
    served_ids = materialize(compute_city_supply(directory, cities).select("city_id"))
    unserved = filter_cities_by_country(cities, country).join(
        served_ids, "city_id", "left_anti"
    )
    served = cities.withColumnRenamed("id", "city_id").join(
        served_ids, "city_id", "left_semi"
    )
    nearest = find_nearest_within_radius(
        with_cartesian_position(unserved),
        "city_id",
        with_cartesian_position(served),
        radius_km,
    )
    return unserved.select("city_id", "city_ascii", "population").join(
        nearest, "city_id", "left"
    )


def compute_catchments(
    directory: DataFrame, cities: DataFrame, country: str, radius_km: float
) -> DataFrame:
    """Total the cities, population and capacity within `radius_km` of each city in a country.

    The totals include cities in other countries.
    """
    all_cities = (
        cities.withColumnRenamed("id", "city_id")
        .join(compute_city_supply(directory, cities), "city_id", "left")
        .withColumn("cities", lit(1))
    )
    aggregations = dict.fromkeys(["cities", "population", "capacity"], F.sum)
    centres = with_cartesian_position(filter_cities_by_country(cities, country))
    return (
        aggregate_within_radius(
            centres,
            "city_id",
            with_cartesian_position(all_cities),
            radius_km,
            aggregations,
        )
        .fillna(0)
        .withColumn("places_per_1000", ratio("capacity", "population", per=1000))
    )


def compute_market_areas(
    directory: DataFrame, cities: DataFrame, country: str, step_km: float
) -> DataFrame:
    """Cluster a country's cities into market areas and add the area totals to each city.

    Cities share an area if they are connected by a chain of neighbours within `step_km`.
    """
    city_points = with_cartesian_position(filter_cities_by_country(cities, country))
    clustered_cities = (
        with_cluster_label(city_points, step_km, "area")
        .join(compute_city_supply(directory, cities), "city_id", "left")
        .select("city_id", "area", "population", "facilities")
    )
    aggregates = [
        F.min("city_id").alias("area_id"),
        count("*").alias("area_cities"),
        or_zero(F.sum("population")).alias("area_population"),
        or_zero(F.sum("facilities")).alias("area_facilities"),
    ]
    return with_group_aggregates(clustered_cities, ["area"], aggregates).drop(
        "area", "population", "facilities"
    )


def unserved_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 50.0,
    settings: Settings = Settings()
) -> DataFrame:
    """List home-country cities without a kindergarten, each with the nearest city that has one."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    cities = feeds["cities_population"]
    return find_cities_without_supply(
        directory, cities, settings.home_country, radius_km
    )


def catchment_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 25.0,
    settings: Settings = Settings()
) -> DataFrame:
    """Report population and capacity within commuting distance of each home-country city."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    cities = feeds["cities_population"]
    return compute_catchments(directory, cities, settings.home_country, radius_km)


def urban_market_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    step_km: float = 3.0,
    settings: Settings = Settings()
) -> DataFrame:
    """Cluster home-country cities into market areas, with population and kindergarten totals."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    cities = feeds["cities_population"]
    return compute_market_areas(directory, cities, settings.home_country, step_km)
