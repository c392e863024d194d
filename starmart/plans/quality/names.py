"""Audits of city name lookups: unmatched names, ambiguous names and fuzzy match suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    isnull,
    min_by,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from starmart.functions.numbers import or_zero
from starmart.operators.integrity import any_null, require_no_violations
from starmart.operators.joins import join_lookup
from starmart.operators.reshape import union_with_source_label
from starmart.operators.spelling import match_within_one_edit
from starmart.plans.current import get_current_listings
from starmart.plans.placing import (
    resolve_birth_city_ids,
    resolve_earnings_city_ids,
    resolve_kindergarten_city_ids,
)
from starmart.plans.star import gender_id
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables
from starmart.sources.scratch import materialize


def keyed_earnings(
    earnings: DataFrame, cities: DataFrame, home_country: str
) -> DataFrame:
    """Return each distinct earnings row with its resolved dimension keys and a lookup `status`."""
    labels_df = earnings.select("row_id", "city", "sex").distinct()
    resolved_df = resolve_earnings_city_ids(
        labels_df, cities, home_country, matches="city_matches"
    )
    status = (
        when(any_null(["city", "sex"]), "null_label")
        .when(col("gender_id").isNull(), "unknown_sex")
        .when(col("city_matches") == 0, "unknown_city")
        .when(col("city_matches") > 1, "ambiguous_city")
        .otherwise("ok")
    )
    return resolved_df.withColumn("gender_id", gender_id("sex")).select(
        "row_id", "city_id", "gender_id", "city_matches", status.alias("status")
    )


def find_unmatched_names(feeds: Tables, home_country: str) -> DataFrame:
    """Find each feed's unmatched city names and count the distinct rows that use them."""
    cities = feeds["cities_population"]
    directory = resolve_kindergarten_city_ids(feeds["kindergartens"], cities)
    resolved_by_source = {
        "births": resolve_birth_city_ids(feeds["births"], cities),
        "earnings": resolve_earnings_city_ids(feeds["earnings"], cities, home_country),
        "kindergartens": directory.withColumnRenamed("add1_city", "city"),
    }
    unmatched_by_source = {
        source: df.filter("city_id IS NULL AND city <> ''").selectExpr(
            "city AS city_name", "row_id"
        )
        for source, df in resolved_by_source.items()
    }
    return (
        union_with_source_label(unmatched_by_source, "source")
        .groupBy("source", "city_name")
        .agg(
            count_distinct("row_id").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_ambiguous_names(
    cities: DataFrame, directory: DataFrame, home_country: str
) -> DataFrame:
    """Find names that cities share (ignoring case), with the chosen id and affected kindergarten count.

    `candidate_ids` lists every candidate, so its size grows with the number of cities sharing a name.
    """
    is_home_country = col("country").eqNullSafe(home_country)
    candidate_ids = sort_array(collect_list("id")).cast("array<string>")
    ambiguous_df = (
        cities.filter(col("city_ascii").isNotNull())
        .groupBy(upper("city_ascii").alias("name_key"))
        .agg(
            count("*").alias("candidates"),
            array_join(candidate_ids, ",").alias("candidate_ids"),
            F.min("id").alias("chosen_id"),
            (bool_or(is_home_country) & ~min_by(is_home_country, "id")).alias(
                "home_loses"
            ),
        )
        .filter("candidates > 1")
    )
    listing_counts = (
        get_current_listings(directory)
        .groupBy(upper("add1_city").alias("name_key"))
        .count()
    )
    return ambiguous_df.join(listing_counts, "name_key", "left").select(
        *ambiguous_df.columns, or_zero("count").alias("facility_count")
    )


def city_suggestions(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """For each unmatched `add1_city`, count the cities within one edit and suggest the best match.

    Candidates are ranked by fewest edits, then largest population, then smallest id.
    """
    city_names = (
        directory.select("add1_city").filter(trim("add1_city") != "").distinct()
    )
    unmatched_df = materialize(
        resolve_kindergarten_city_ids(city_names, cities)
        .filter("city_id IS NULL")
        .select("add1_city", trim(upper("add1_city")).alias("name"))
    )
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    sort_key = struct(isnull("population"), bitwise_not("population"), "id")
    candidates_df = cities.filter(col("city_ascii").isNotNull()).select(
        upper("city_ascii").alias("name"), sort_key.alias("preference")
    )
    return join_lookup(
        unmatched_df, match_within_one_edit(unmatched_df, candidates_df), ["name"]
    ).select(
        "add1_city",
        or_zero("candidates").alias("candidates"),
        col("preference.id").alias("suggested_id"),
        "edits",
    )


def resolve_earnings_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_on_unknown: bool = False,
    stop_on_ambiguous: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Resolve the city and sex labels of staged earnings to keys, flagging failed or ambiguous lookups."""
    feeds = Feeds(spark, data_dir)
    keyed_df = keyed_earnings(
        feeds["earnings"], feeds["cities_population"], settings.home_country
    )
    if stop_on_unknown:
        require_no_violations(
            keyed_df.filter("status IN ('unknown_sex', 'unknown_city')"),
            "labels are unknown",
        )
    if stop_on_ambiguous:
        require_no_violations(
            keyed_df.filter("city_matches > 1"), "city names are ambiguous"
        )
    return keyed_df


def unmatched_city_names(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """List the city names in each feed that have no match in the gazetteer."""
    return find_unmatched_names(Feeds(spark, data_dir), settings.home_country)


def ambiguous_city_names(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """List ambiguous city names, flagging those where the lookup picks a foreign city over a domestic one."""
    feeds = Feeds(spark, data_dir)
    return find_ambiguous_names(
        feeds["cities_population"], feeds["kindergartens"], settings.home_country
    )


def suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a city for directory names that have surrounding spaces or are one edit from a match."""
    feeds = Feeds(spark, data_dir)
    return city_suggestions(feeds["kindergartens"], feeds["cities_population"])
