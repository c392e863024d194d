"""Survival analysis of newly opened kindergartens, used to estimate closure risk."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    make_date,
    product,
    sequence,
    struct,
    when,
    year,
)

from starmart.functions.quarters import YearRange
from starmart.operators.joins import join_lookup
from starmart.operators.reshape import union_tables
from starmart.plans.current import CHANGE_ORDER, filter_valid_service_ids
from starmart.plans.placing import resolve_kindergarten_city_ids
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize

DAYS_PER_YEAR = 365


def compute_lifetimes(change_feeds: list[DataFrame], years: YearRange) -> DataFrame:
    """Return `add1_city, days, is_closed` for each service first opened within `years`.

    A lifetime ends at the next closure, or is right-censored at the end of `years`. Reopenings are
    ignored. Changes with the same timestamp and `change_id` are applied in `change_feeds` order.
    """
    cutoff_date = make_date(lit(years.last + 1), lit(1), lit(1))
    changes = union_tables(
        feed.filter(col("changed_at") < cutoff_date.cast("timestamp_ntz")).select(
            "ece_id",
            "op",
            "add1_city",
            struct(*CHANGE_ORDER, lit(feed_index).alias("feed")).alias("at"),
        )
        for feed_index, feed in enumerate(change_feeds)
    )
    openings = materialize(
        filter_valid_service_ids(changes.filter("op = 'open'"))
        .groupBy("ece_id")
        .agg(F.min(struct("at", "add1_city")).alias("first"))
        .selectExpr("ece_id", "first.at AS opened", "first.add1_city")
        .filter(year("opened.changed_at") >= years.first)
    )
    closures = filter_valid_service_ids(changes.filter("op = 'close'")).select(
        "ece_id", "at"
    )
    first_closures = (
        join_lookup(
            closures, openings.drop("add1_city"), ["ece_id"], "inner", identity=["at"]
        )
        .filter(col("at") > col("opened"))
        .groupBy("ece_id")
        .agg(F.min("at.changed_at").cast("date").alias("closed_on"))
    )
    duration_days = datediff(
        coalesce("closed_on", cutoff_date), col("opened.changed_at").cast("date")
    )
    return openings.join(first_closures, "ece_id", "left").select(
        "add1_city",
        duration_days.alias("days"),
        col("closed_on").isNotNull().alias("is_closed"),
    )


def estimate_survival_by_region(
    lifetimes: DataFrame, cities: DataFrame, home_country: str, horizon_years: int
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per home-country region at each full year since opening.

    Lifetimes are pre-aggregated by duration, so each region's window has at most one row per day.
    """
    aggregates = count("*").alias("ending"), count_if("is_closed").alias("closing")
    duration_counts = materialize(
        lifetimes.groupBy("add1_city", "days").agg(*aggregates)
    )
    at_risk_window = Window.partitionBy("admin_name").orderBy(desc("days"))
    ended_by_year = col("days") <= col("years") * DAYS_PER_YEAR

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        resolve_kindergarten_city_ids(
            duration_counts, cities, attributes=["admin_name", "country"]
        )
        .filter(col("country") == home_country)
        .groupBy("admin_name", "days")
        .agg(F.sum("ending").alias("ending"), F.sum("closing").alias("closing"))
        .withColumn(
            "surviving", 1 - col("closing") / F.sum("ending").over(at_risk_window)
        )
        .withColumn("years", explode(sequence(lit(1), lit(horizon_years))))
        .groupBy("admin_name", "years")
        .agg(
            F.sum("ending").alias("opened"),
            sum_if("closing", ended_by_year).alias("closed"),
            sum_if("ending", ~ended_by_year).alias("at_risk"),
            product(when(ended_by_year, col("surviving")).otherwise(1.0)).alias(
                "survival"
            ),
        )
    )


def kindergarten_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    since: int = 2009,
    settings: Settings = Settings()
) -> DataFrame:
    """Report the survival rate of new kindergartens by home-country region and years since opening.

    Covers kindergartens opened from the year `since` through the end of the current year.
    """
    feeds = Feeds(spark, data_dir)
    years = YearRange(since, settings.current_year)
    lifetimes = compute_lifetimes(
        [feeds["kindergarten_archive"], feeds["kindergarten_changes"]], years
    )
    horizon_years = years.last - years.first + 1
    return estimate_survival_by_region(
        lifetimes, feeds["cities_population"], settings.home_country, horizon_years
    )
