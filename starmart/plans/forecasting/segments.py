"""Market segmentation: clustering of cities by population, birth rate and supply of places."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from starmart.plans.current import get_recent_home_births
from starmart.plans.placing import (
    aggregate_births_by_city,
    filter_cities_by_country,
    compute_city_supply,
)
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

FEATURES = ("log_population", "log_births", "log_places")


def build_city_features(feeds: Tables, settings: Settings) -> DataFrame:
    """Compute the log of population, and of births and places per 1,000 residents.

    Includes only home-country cities with a positive population and complete births for last year.
    """

    def log_rate(column_name: str) -> Column:
        return log1p(greatest(column_name, lit(0)) * 1000.0 / col("population"))

    cities = feeds["cities_population"]
    home_country = settings.home_country
    full_year_births = get_recent_home_births(feeds["births"], settings, 1).filter(
        "quarters_observed = 4"
    )
    return (
        filter_cities_by_country(cities, home_country)
        .filter("population > 0")
        .join(
            aggregate_births_by_city(
                full_year_births, cities, F.sum("births").alias("births")
            ),
            "city_id",
        )
        .join(compute_city_supply(feeds["kindergartens"], cities), "city_id", "left")
        .select(
            "city_id", log1p("population"), log_rate("births"), log_rate("capacity")
        )
        .toDF("city_id", *FEATURES)
    )


def assign_segments(features: DataFrame, segments: int = 5) -> DataFrame:
    """Add each city's `segment` by running k-means on standardised `build_city_features` output."""
    features = materialize(features)
    stddevs = (when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    means, stddevs = features.select(
        array(*map(avg, FEATURES)), array(*stddevs)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return features.withColumn("segment", lit(0))
    vectors_df = features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1)
    return kmeans.fit(vectors_df).transform(vectors_df).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the city count and feature means of each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("cities"), *means)


def segment_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Cluster home-country cities into market segments and save each segment's centroid."""
    segmented = assign_segments(
        build_city_features(Feeds(spark, data_dir), settings), segments
    )
    Store(spark, target).replace("segment_centres", segment_centres(segmented))
    return segmented
