"""Kindergarten places: how many there are, how full they are and whom they reach."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    expr,
    floor,
    format_string,
    get,
    greatest,
    lit,
    posexplode,
    quarter,
    struct,
    when,
)

from starmart.functions.numbers import or_zero, percent, sum_non_null
from starmart.functions.quarters import QUARTERS
from starmart.operators.joins import join_lookup
from starmart.plans.current import (
    births_in_year,
    get_current_kindergartens,
    get_recent_home_births,
    build_service_events,
    yearly_births,
)
from starmart.plans.placing import (
    aggregate_births_by_city,
    aggregate_kindergartens_by_city,
    resolve_kindergarten_city_ids,
)
from starmart.plans.star import AGE_COLUMNS
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize


def compute_free_places(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """Places against enrolment per city. A crowded kindergarten takes no place from another."""
    spare = col("all_children") - col("enrolled")
    reporting = (
        get_current_kindergartens(directory)
        .withColumn("enrolled", sum_non_null(AGE_COLUMNS))
        .withColumn("spare", spare)
    )
    known = col("spare").isNotNull()
    per_city = aggregate_kindergartens_by_city(
        reporting,
        cities,
        F.count("spare").alias("facilities"),
        F.sum(when(known, col("all_children"))).alias("capacity"),
        F.sum(when(known, col("enrolled"))).alias("enrolled"),
        F.sum(greatest("spare", lit(0))).alias("free_places"),
        count_if(col("spare") < 0).alias("overfull"),
    )
    occupancy = percent("enrolled", "capacity")
    return per_city.filter("facilities > 0").withColumn("occupancy_pct", occupancy)


def compute_cohort_enrolment(
    directory: DataFrame, births: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """For each city with a kindergarten and each age: children enrolled against children born."""
    enrolled = array(*map(F.sum, AGE_COLUMNS))
    born = array(
        *(births_in_year(settings.report_year - age) for age in range(len(AGE_COLUMNS)))
    )
    yearly = yearly_births(births, settings.trailing_years(len(AGE_COLUMNS)))
    return (
        aggregate_kindergartens_by_city(
            get_current_kindergartens(directory), cities, enrolled.alias("by_age")
        )
        .join(
            aggregate_births_by_city(yearly, cities, born.alias("born")),
            "city_id",
            "left",
        )
        .select("city_id", posexplode("by_age").alias("age", "enrolled"), "born")
        .withColumn("born", get("born", "age"))
        .withColumn("enrolled_pct", percent("enrolled", "born"))
    )


def compute_infant_coverage(
    directory: DataFrame, births: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Places for under-twos against two years of births, for each home city that has births."""
    yearly = get_recent_home_births(births, settings, 2)
    offers = aggregate_kindergartens_by_city(
        get_current_kindergartens(directory).filter("under_2s > 0"),
        cities,
        F.count("*").alias("providers"),
        F.sum("under_2s").alias("places"),
    )
    return (
        aggregate_births_by_city(yearly, cities, F.sum("births").alias("births"))
        .filter("births IS NOT NULL")
        .join(offers, "city_id", "left")
        .fillna(0, subset=["providers", "places"])
        .withColumns(
            {
                "shortfall": expr("births - places"),
                "coverage_pct": percent("places", "births"),
            }
        )
    )


def rank_capacity_within_city(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """Each kindergarten's rank by capacity in its city, with the city's mean and exact median.

    All three come from a histogram of capacities, so the window of even the largest city holds one
    row per distinct number of places, not one per kindergarten.
    """
    sized = get_current_kindergartens(directory).filter("all_children IS NOT NULL")
    placed = resolve_kindergarten_city_ids(sized, cities, on_missing="drop")
    members = materialize(
        placed.selectExpr("ece_id", "city_id", "all_children AS capacity")
    )

    largest_first = Window.partitionBy("city_id").orderBy(desc("capacity"))
    city = largest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = col("capacity").cast("double")
    count = col("count")
    peers = col("peers")

    def capacity_at(position: Column) -> Column:
        return F.min(when(col("size_rank") <= position, capacity)).over(city)

    middle = (peers + 1) / 2
    histogram = (
        members.groupBy("city_id", "capacity")
        .count()
        .withColumns(
            {
                "peers": F.sum(count).over(city),
                "size_rank": F.sum(count).over(largest_first) - count + 1,
            }
        )
        .withColumns(
            {
                "city_mean": F.sum(capacity * count).over(city) / peers,
                "city_median": (capacity_at(floor(middle)) + capacity_at(ceil(middle)))
                / 2,
            }
        )
    )
    return join_lookup(members, histogram, ["city_id", "capacity"], "inner").select(
        *members.columns, "peers", "size_rank", "city_mean", "city_median"
    )


def compute_quarter_end_capacity(
    directory: DataFrame, changes: DataFrame, year: int
) -> DataFrame:
    """Open kindergartens and their places per city name at the end of each quarter of a year.

    One aggregate per quarter picks each service's state, so the events are shuffled only once.
    """
    is_change = col("is_change")
    happened = col("happened_at")
    # A listing holds from the start. It gives way to any change, and to a listing of higher number.
    from_quarter = (F.year(happened) - year) * 4 + quarter(happened)
    events = build_service_events(directory, changes).select(
        "ece_id",
        when(is_change, from_quarter).otherwise(0).alias("from_quarter"),
        struct(
            is_change, when(is_change, happened), "sequence", "city_name", "capacity"
        ).alias("event"),
    )
    states = (F.max(when(col("from_quarter") <= end, col("event"))) for end in QUARTERS)
    return (
        events.groupBy("ece_id")
        .agg(array(*states).alias("states"))
        .select(posexplode("states").alias("position", "state"))
        .groupBy("position", "state.city_name")
        .agg(
            F.count("*").alias("facilities"),
            or_zero(F.sum("state.capacity")).alias("capacity"),
        )
        .filter("city_name IS NOT NULL")
        .withColumn("time_id", format_string(f"{year:04d}Q%d", col("position") + 1))
        .select("time_id", "city_name", "facilities", "capacity")
    )


def report_free_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many licensed places in each city are not taken by an enrolled child."""
    feeds = Feeds(spark, data_dir)
    return compute_free_places(feeds["kindergartens"], feeds["cities_population"])


def enrolment_by_birth_cohort(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """The share of each city's children of each age who are enrolled."""
    feeds = Feeds(spark, data_dir)
    inputs = feeds["kindergartens"], feeds["births"], feeds["cities_population"]
    return compute_cohort_enrolment(*inputs, settings)


def under_two_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Places for children under two against recent births, also in cities that offer none."""
    feeds = Feeds(spark, data_dir)
    inputs = feeds["kindergartens"], feeds["births"], feeds["cities_population"]
    return compute_infant_coverage(*inputs, settings)


def capacity_rank_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each kindergarten's capacity against the others in its city."""
    feeds = Feeds(spark, data_dir)
    return rank_capacity_within_city(feeds["kindergartens"], feeds["cities_population"])


def capacity_by_quarter(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Each city's open kindergartens and places at the end of each quarter of the current year."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    changes = feeds["kindergarten_changes"]
    return compute_quarter_end_capacity(directory, changes, settings.current_year)
