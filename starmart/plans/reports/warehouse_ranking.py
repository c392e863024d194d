"""City coverage, density, pay and ranking, computed from the stored warehouse tables only."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, try_divide, when

from starmart.functions.numbers import mean_amount, percent, ratio
from starmart.plans.loading.warehouse import (
    RawInputs,
    read_warehouse_tables,
    write_warehouse,
)
from starmart.plans.placing import filter_cities_by_country
from starmart.plans.reports.siting import (
    build_growth_aggregates,
    promising_cities,
    compute_ranking_metrics,
)
from starmart.plans.star import FEMALE, MALE, gender_id
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store

CITY_RANKING_TABLE = "city_ranking"


def build_city_ranking(
    tables: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Build one row per home-country city from the warehouse tables, with null for missing metrics.

    Each fact table is read once and reduced to one row per city before the facts are joined.
    """
    snapshot = tables["population"].filter(col("time_id") == settings.snapshot_quarter)
    population = snapshot.selectExpr("city_id AS id", "population")
    cities = tables["dim_cities"].join(population, "id", "left")
    aggregates = (
        _aggregate_births(tables, settings),
        _aggregate_pay(tables, settings),
        _aggregate_supply(tables),
    )
    cities, births, pay, supply = run_concurrently(
        cities.sparkSession, *(partial(materialize, df) for df in (cities, *aggregates))
    )
    ranking = promising_cities(
        compute_ranking_metrics(cities, births, pay, supply, settings.home_country)
    )
    coverage = births.filter("children IS NOT NULL").join(supply, "city_id")
    mean_pay = col("mean_weekly_pay")
    overall_mean_pay = pay.select(
        mean_amount(F.sum(mean_pay), count(mean_pay))
    ).scalar()
    return (
        filter_cities_by_country(cities, settings.home_country)
        .join(coverage.select("city_id", "children", "capacity"), "city_id", "left")
        .join(supply.select("city_id", "facilities"), "city_id", "left")
        .join(pay, "city_id", "left")
        .join(ranking.select("city_id", "score", "place"), "city_id", "left")
        .select(
            "city_id",
            "city_ascii",
            "admin_name",
            col("children").alias("births"),
            "capacity",
            percent("capacity", "children").alias("coverage_pct"),
            col("facilities").alias("facility_count"),
            ratio("facilities", "population", per=10_000).alias("facilities_per_10000"),
            mean_pay,
            try_divide(mean_pay.cast("double") * 100, overall_mean_pay).alias(
                "pay_index"
            ),
            "score",
            "place",
        )
    )


def rank_stored_cities(
    spark: SparkSession, target: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Write each home-country city's coverage, density, pay and rank from an existing warehouse."""
    store = Store(spark, target)
    tables = read_warehouse_tables(store)
    min_year, max_year = (
        tables["dim_times"].agg(F.min("calendar_year"), F.max("calendar_year")).first()
    )
    with temporary_scratch():
        ranking = build_city_ranking(
            tables, replace(settings, first_year=min_year, last_year=max_year)
        )
        return store.replace(CITY_RANKING_TABLE, ranking)


def rank_warehouse_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the warehouse from raw inputs, then write each home-country city's metrics and rank."""
    store = Store(spark, target)
    write_warehouse(
        RawInputs.from_feeds(Feeds(spark, data_dir)), store, settings, strict=strict
    )
    return rank_stored_cities(spark, store.root, settings=settings)


def _filter_recent_years(
    tables: Mapping[str, DataFrame], fact_name: str, settings: Settings, years: int
) -> DataFrame:
    in_year_range = col("calendar_year").between(*settings.trailing_years(years))
    quarters = (
        tables["dim_times"].filter(in_year_range).select("time_id", "calendar_year")
    )
    return tables[fact_name].join(broadcast(quarters), "time_id")


def _aggregate_births(tables: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    recent_births = _filter_recent_years(tables, "births", settings, 6)
    birth_counts = recent_births.withColumnRenamed("births_count", "births")
    return birth_counts.groupBy("city_id").agg(
        *build_growth_aggregates(settings.report_year)
    )


def _aggregate_pay(tables: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Compute per city the rounded `mean_weekly_pay` (all sexes) and exact `pay` (male, female)."""
    genders = tables["dim_gender"].select(
        "gender_id", gender_id("sex").alias("standard_code")
    )
    male_female_amount = when(col("standard_code").isin(MALE, FEMALE), col("amount"))
    return (
        _filter_recent_years(tables, "earnings", settings, 1)
        .join(broadcast(genders), "gender_id")
        .withColumn("amount", col("ordinary_time_weekly") + col("overtime_weekly"))
        .groupBy("city_id")
        .agg(
            ratio("sum(amount)", "count(amount)").alias("mean_weekly_pay"),
            mean_amount(F.sum(male_female_amount), count(male_female_amount)).alias(
                "pay"
            ),
        )
    )


def _aggregate_supply(tables: Mapping[str, DataFrame]) -> DataFrame:
    agg_exprs = count("*").alias("facilities"), F.sum("all_children").alias("capacity")
    return tables["kindergartens"].groupBy("city_id").agg(*agg_exprs)
