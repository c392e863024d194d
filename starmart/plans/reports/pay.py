"""Reports on weekly pay levels, trends and distribution. Pay is ordinary plus overtime pay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
)

from starmart.functions.numbers import mean_amount, percent, ratio
from starmart.functions.quarters import YearRange, quarter_index, extract_year
from starmart.operators.ordering import with_ranks
from starmart.plans.current import (
    get_current_earnings,
    pay_column_name,
    get_pay_records,
    aggregate_quarterly_pay,
)
from starmart.plans.placing import GROUPED_LOOKUP_OPTIONS, resolve_earnings_city_ids
from starmart.plans.star import FEMALE, MALE
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize

# A KLL sketch of this size has a rank error of about 0.1%, and is exact for smaller groups.
_SKETCH_SIZE = 3200
_PERCENTILES = (10, 50, 90)


def aggregate_pay_by_city(
    earnings: DataFrame, cities: DataFrame, home_country: str, years: YearRange
) -> DataFrame:
    """Aggregate `pay_total`, `pay_rows`, mean `pay` and a `quarters` count per home-country city."""
    pay_by_city_name = (
        _get_quarters_with_pay(earnings, years)
        .groupBy("city")
        .agg(
            count("*").alias("quarters"),
            F.sum("pay_total").alias("pay_total"),
            F.sum("pay_rows").alias("pay_rows"),
        )
        .withColumn("pay", mean_amount("pay_total", "pay_rows"))
    )
    return resolve_earnings_city_ids(
        pay_by_city_name, cities, home_country, **GROUPED_LOOKUP_OPTIONS
    )


def compute_living_standard(
    earnings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compute last year's mean pay, rank and pay index (average = 100) per home-country city."""
    city_totals = aggregate_pay_by_city(
        earnings, cities, settings.home_country, settings.trailing_years(1)
    )
    mean_pay = ratio("pay_total", "pay_rows").alias("mean_weekly_pay")
    city_means = materialize(city_totals.select("city", "quarters", mean_pay))
    pay = col("mean_weekly_pay")
    overall_mean = city_means.select(mean_amount(F.sum(pay), count(pay))).scalar()
    ranked = with_ranks(city_means, "city", {"pay_rank": -pay})
    return ranked.withColumn(
        "pay_index", try_divide(pay.cast("double") * 100, overall_mean)
    )


def compute_pay_gaps(earnings: DataFrame, years: YearRange) -> DataFrame:
    """Compute male and female pay and the gap per city and year, using quarters that have both."""
    male_col = pay_column_name(MALE)
    female_col = pay_column_name(FEMALE)
    return (
        aggregate_quarterly_pay(get_pay_records(earnings, years))
        .dropna(subset=[male_col, female_col])
        .groupBy("city", "calendar_year")
        .agg(
            count("*").alias("quarters"),
            F.sum(male_col).alias("men"),
            F.sum(female_col).alias("women"),
        )
        .select(
            "city",
            "calendar_year",
            "quarters",
            ratio("men", "quarters").alias("male_pay"),
            ratio("women", "quarters").alias("female_pay"),
            percent("men - women", "men").alias("gap_pct"),
        )
    )


def compute_overtime_by_region(
    earnings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compare overtime with ordinary pay per home-country region, year and sex.

    Rows where either amount is null are excluded.
    """
    complete_earnings = get_current_earnings(earnings, settings.calendar).dropna(
        subset=["ordinary_time_weekly", "overtime_weekly"]
    )
    home_country = settings.home_country
    return (
        resolve_earnings_city_ids(
            complete_earnings,
            cities,
            home_country,
            attributes=["admin_name"],
            **GROUPED_LOOKUP_OPTIONS,
        )
        .groupBy(
            "admin_name", extract_year("time_id").alias("calendar_year"), "gender_id"
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("ordinary_time_weekly").alias("ordinary_total"),
            F.sum("overtime_weekly").alias("overtime_total"),
        )
        .withColumn("overtime_pct", percent("overtime_total", "ordinary_total"))
    )


def fit_pay_trends(
    earnings: DataFrame, years: YearRange, min_points: int = 8
) -> DataFrame:
    """Fit a least-squares line to each city's quarterly mean pay and project it one year ahead."""
    x = quarter_index("time_id") - years.first * 4
    y = mean_amount("pay_total", "pay_rows")
    projection_quarter = (years.last + 2 - years.first) * 4 - 1
    return (
        _get_quarters_with_pay(earnings, years)
        .select("city", x.alias("x"), y.alias("y"))
        .groupBy("city")
        .agg(
            count("*").alias("points"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
        )
        .filter(col("points") >= min_points)
        .withColumn(
            "projected_pay", col("intercept") + col("slope") * projection_quarter
        )
    )


def compute_pay_quantiles(earnings: DataFrame, years: YearRange) -> DataFrame:
    """Compute approximate percentiles of pay across cities, per quarter and sex.

    The sketches store integer cents, so each percentile is an amount observed in some city.
    """

    def estimate_percentile(percentile: int) -> Column:
        cents = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (cents.cast("decimal(20,0)") / 100)
            .cast("decimal(24,2)")
            .alias(f"p{percentile}")
        )

    sketch = kll_sketch_agg_bigint((col("pay") * 100).cast("bigint"), _SKETCH_SIZE)
    return (
        get_current_earnings(earnings, years)
        .filter("pay IS NOT NULL")
        .groupBy("time_id", "gender_id")
        .agg(count("*").alias("cities"), sketch.alias("sketch"))
        .select(
            "time_id", "gender_id", "cities", *map(estimate_percentile, _PERCENTILES)
        )
    )


def report_living_standard(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Rank home-country cities by last year's mean weekly pay."""
    feeds = Feeds(spark, data_dir)
    return compute_living_standard(
        feeds["earnings"], feeds["cities_population"], settings
    )


def gender_pay_gap(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report how much less women earn than men, per city and year."""
    return compute_pay_gaps(Feeds(spark, data_dir)["earnings"], settings.calendar)


def overtime_share(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report overtime as a percentage of ordinary pay, per home-country region, year and sex."""
    feeds = Feeds(spark, data_dir)
    return compute_overtime_by_region(
        feeds["earnings"], feeds["cities_population"], settings
    )


def pay_trend_fit(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Fit a linear trend to each city's last five years of pay and project it one year ahead."""
    return fit_pay_trends(
        Feeds(spark, data_dir)["earnings"], settings.trailing_years(5)
    )


def approx_pay_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report the approximate 10th, 50th and 90th percentiles of city pay, per quarter and sex."""
    return compute_pay_quantiles(Feeds(spark, data_dir)["earnings"], settings.calendar)


def _get_quarters_with_pay(earnings: DataFrame, years: YearRange) -> DataFrame:
    return aggregate_quarterly_pay(get_pay_records(earnings, years)).filter(
        "pay_rows > 0"
    )
