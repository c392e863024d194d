"""Site selection reports for new private kindergartens, the warehouse's main use case."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    struct,
    try_divide,
    upper,
    when,
)

from starmart.functions.numbers import or_zero, percent, percent_change, ratio
from starmart.operators.ordering import with_ranks, with_running_total
from starmart.operators.spatial import (
    select_spaced_points,
    aggregate_within_radius,
    with_cartesian_position,
)
from starmart.plans.current import births_in_year, get_recent_home_births
from starmart.plans.placing import (
    aggregate_births_by_city,
    filter_cities_by_country,
    compute_city_supply,
)
from starmart.plans.reports.pay import aggregate_pay_by_city
from starmart.plans.star import FEMALE, MALE, gender_id
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables
from starmart.sources.scratch import materialize, materialize_result, temporary_scratch
from starmart.sources.store import Store


def build_city_overview(feeds: Tables, settings: Settings) -> DataFrame:
    """Join demand, supply and pay metrics to every home-country city, even if some are missing."""
    cities = feeds["cities_population"]
    home_country = settings.home_country
    year = settings.report_year
    births = aggregate_births_by_city(
        get_recent_home_births(feeds["births"], settings, 5),
        cities,
        births_in_year(year).alias("births"),
        births_in_year(year - 1).alias("earlier"),
        F.sum("births").alias("children"),
    )
    pay = aggregate_pay_by_city(
        feeds["earnings"], cities, home_country, settings.trailing_years(1)
    )
    return (
        filter_cities_by_country(cities, home_country)
        .join(births, "city_id", "left")
        .join(pay, "city_id", "left")
        .join(compute_city_supply(feeds["kindergartens"], cities), "city_id", "left")
        .fillna(0, subset=["facilities", "capacity"])
        .select(
            "city_id",
            "city_ascii",
            "admin_name",
            "population",
            "births",
            percent_change("births", "earlier").alias("births_change_pct"),
            "children",
            "facilities",
            "capacity",
            percent("capacity", "children").alias("coverage_pct"),
            ratio("facilities", "population", per=10_000).alias("facilities_per_10000"),
            ratio("pay_total", "pay_rows").alias("mean_weekly_pay"),
        )
    )


def build_growth_aggregates(year: int) -> list[Column]:
    """Build aggregate expressions over yearly `births` for the six years ending in `year`."""
    return [
        F.sum(when(col("calendar_year") > year - 5, col("births"))).alias("children"),
        births_in_year(year - 5).alias("births_then"),
        births_in_year(year).alias("births_now"),
    ]


def compute_city_metrics(feeds: Tables, settings: Settings) -> DataFrame:
    """Aggregate the staged feeds by city and pass them to `compute_ranking_metrics`."""
    cities = feeds["cities_population"]
    home_country = settings.home_country
    year = settings.report_year
    yearly_births = get_recent_home_births(feeds["births"], settings, 6)
    male_female_earnings = feeds["earnings"].filter(gender_id("sex").isin(MALE, FEMALE))
    return compute_ranking_metrics(
        cities,
        aggregate_births_by_city(yearly_births, cities, *build_growth_aggregates(year)),
        aggregate_pay_by_city(
            male_female_earnings, cities, home_country, settings.trailing_years(1)
        ),
        compute_city_supply(feeds["kindergartens"], cities),
        home_country,
    )


def compute_ranking_metrics(
    cities: DataFrame,
    births: DataFrame,
    pay: DataFrame,
    supply: DataFrame,
    home_country: str,
) -> DataFrame:
    """Compute `coverage, density, growth, pay` for each home-country city that has all four.

    `births`, `pay` and `supply` have one row per `city_id`. Duplicate city names resolve to the
    smallest id, so kindergartens never match the other cities with that name. Those cities are
    excluded because they would incorrectly appear to have no supply.
    """
    canonical_city_ids = cities.groupBy(upper("city_ascii")).agg(
        F.min("id").alias("city_id")
    )
    return (
        filter_cities_by_country(cities, home_country)
        .join(canonical_city_ids, "city_id", "left_semi")
        .join(births, "city_id")
        .join(pay.select("city_id", "pay").dropna(), "city_id")
        .join(supply, "city_id", "left")
        .filter(
            "population > 0 AND children > 0 AND births_then > 0 AND births_now IS NOT NULL"
        )
        .select(
            "city_id",
            "city_ascii",
            (or_zero("capacity") / col("children")).alias("coverage"),
            (or_zero("facilities") / col("population")).alias("density"),
            (col("births_now") / col("births_then")).alias("growth"),
            "pay",
        )
    )


def promising_cities(metrics: DataFrame) -> DataFrame:
    """Rank cities on each metric from `compute_ranking_metrics`, then overall by the sum of ranks.

    Low capacity per child, few kindergartens per resident, rising births and high pay rank first.
    """
    rank_keys = {
        "coverage_rank": col("coverage"),
        "density_rank": col("density"),
        "growth_rank": -col("growth"),
        "pay_rank": -col("pay"),
    }
    ranked = with_ranks(materialize(metrics), "city_id", rank_keys)
    scored = ranked.selectExpr(
        "city_id", "city_ascii", *rank_keys, f"{' + '.join(rank_keys)} AS score"
    )
    return with_running_total(scored, ["score", "city_id"], lit(1), "place")


def correlate_pay_with_supply(
    feeds: Tables, settings: Settings, min_cities: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of city pay and kindergarten density per home-country region."""
    cities = feeds["cities_population"]
    pay = aggregate_pay_by_city(
        feeds["earnings"], cities, settings.home_country, settings.trailing_years(1)
    )
    populated_cities = cities.filter("population > 0 AND admin_name IS NOT NULL")
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min("pay") < F.max("pay")) & (F.min("density") < F.max("density"))
    stddev_product = stddev_pop("pay") * stddev_pop("density")
    correlation = when(
        both_vary, try_divide(covar_pop("pay", "density"), stddev_product)
    )
    return (
        populated_cities.selectExpr("id AS city_id", "admin_name", "population")
        .join(pay, "city_id")
        .join(compute_city_supply(feeds["kindergartens"], cities), "city_id", "left")
        .withColumn("density", or_zero("facilities") * 10_000 / col("population"))
        .groupBy("admin_name")
        .agg(
            count("*").alias("cities"),
            avg("pay").alias("mean_pay"),
            avg("density").alias("mean_density"),
            correlation.alias("correlation"),
        )
        .filter(col("cities") >= min_cities)
    )


def build_site_plan(feeds: Tables, settings: Settings, radius_km: float) -> DataFrame:
    """Select new sites among home-country cities with a shortfall, and assign each city to a site.

    Sites are selected greedily, largest shortfall first, with no two within `radius_km`.
    """
    cities = feeds["cities_population"]
    home_country = settings.home_country
    yearly_births = get_recent_home_births(feeds["births"], settings, 5)
    shortfall_cities = (
        filter_cities_by_country(cities, home_country)
        .join(
            aggregate_births_by_city(
                yearly_births, cities, F.sum("births").alias("births")
            ),
            "city_id",
            "left",
        )
        .join(compute_city_supply(feeds["kindergartens"], cities), "city_id", "left")
        .withColumn("shortfall", or_zero("births") - or_zero("capacity"))
        .filter("shortfall > 0")
    )
    candidates = materialize(
        with_cartesian_position(
            shortfall_cities.select("city_id", "shortfall", "latitude", "longitude")
        )
    )
    sites = select_spaced_points(candidates, "city_id", "shortfall", radius_km)
    prioritized_sites = sites.withColumn("site", struct(-col("shortfall"), "city_id"))
    assignments = aggregate_within_radius(
        candidates, "city_id", prioritized_sites, radius_km, {"site": F.min}
    )
    return candidates.join(assignments, "city_id").selectExpr(
        "city_id",
        "shortfall",
        "site.city_id = city_id AS chosen",
        "site.city_id AS served_by",
    )


def report_city_overview(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Return a dashboard row per home-country city: births, kindergartens, coverage, density, pay."""
    return build_city_overview(Feeds(spark, data_dir), settings)


def rank_promising_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rank home-country cities for a new kindergarten by coverage, density, birth growth and pay."""
    store = Store(spark, target)
    with temporary_scratch():
        ranking = promising_cities(
            compute_city_metrics(Feeds(spark, data_dir), settings)
        )
        return store.replace("promising_cities", ranking)


def pay_supply_correlation(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report the correlation between city pay and kindergartens per resident, by region."""
    return correlate_pay_with_supply(Feeds(spark, data_dir), settings)


def plan_new_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 25.0,
    settings: Settings = Settings(),
) -> DataFrame:
    """Choose cities for new kindergartens by unmet demand, far enough apart not to compete."""
    return materialize_result(
        spark, lambda: build_site_plan(Feeds(spark, data_dir), settings, radius_km)
    )
