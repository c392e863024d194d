"""Each city's shortage of places in the coming years, from stated assumptions.

Demand is the children aged 0 to 5 times the share who would enrol. Children already born are
counted, and those to come follow the city's damped birth trend. The share is today's, but at least
the country's where places are full, since a full roll hides demand. It rises where pay grows faster
than in the country. Supply is the places left after the change feed's year, moving on at that
year's net rate of openings, closures and resizings. Small cities' rates lean on the national ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    get,
    greatest,
    lag,
    lit,
    log,
    log1p,
    median,
    min_by,
    regr_slope,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from starmart.functions.numbers import or_zero, sum_non_null, unless_negative
from starmart.functions.quarters import quarter_index
from starmart.operators.latest import get_latest_per_key
from starmart.plans.current import (
    CHANGE_ORDER,
    SERIES_KEY,
    get_current_kindergartens,
    get_valid_changes,
    yearly_births,
)
from starmart.plans.placing import (
    GROUPED_LOOKUP_OPTIONS,
    aggregate_births_by_city,
    aggregate_kindergartens_by_city,
    resolve_earnings_city_ids,
)
from starmart.plans.quality.series import flag_pay_outliers
from starmart.plans.star import AGE_COLUMNS
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

_NUM_AGES = len(AGE_COLUMNS)


@dataclass(frozen=True)
class ProjectionAssumptions:
    """What the projection takes for granted.

    A birth trend is the median yearly change over `trend_years`, which a single step such as a
    boundary change does not move. It fades by `damping` each year, as does the change in places.
    The enrolled share grows by `pay_elasticity` percent for each percent of pay growth above the
    country's. A city counts as full from `full_occupancy`. Its own rates weigh as much as the
    national ones at `prior_size` children or places.
    """

    horizon: int = 5
    trend_years: int = 10
    damping: float = 0.8
    pay_elasticity: float = 0.3
    full_occupancy: float = 0.9
    prior_size: float = 500.0


def build_projection_inputs(
    feeds: Tables, settings: Settings, trend_years: int
) -> DataFrame:
    """What is known of each city's births, pay, enrolment and places, and whether it `is_home`.

    Every home city has a row, and so has any other with births or kindergartens.
    """
    cities = feeds["cities_population"]
    births = _compute_birth_trends(feeds["births"], cities, settings, trend_years)
    pay = _compute_pay_growth(feeds["earnings"], cities, settings)
    supply = _compute_supply_before_and_after(
        feeds["kindergartens"], feeds["kindergarten_changes"], cities
    )
    is_home = col("country").eqNullSafe(settings.home_country).alias("is_home")
    return (
        cities.select(col("id").alias("city_id"), "city_ascii", "population", is_home)
        .join(births, "city_id", "left")
        .join(pay, "city_id", "left")
        .join(supply, "city_id", "left")
        .filter("is_home OR birth_level IS NOT NULL OR places_after IS NOT NULL")
        .fillna(0, subset=["places_before", "places_after"])
        .withColumn("counted", _array_sum(_impute_birth_cohorts()))
    )


def project_shortfall(
    outlook: DataFrame, current_year: int, assumed: ProjectionAssumptions
) -> DataFrame:
    """`children, demand, places, shortfall` for each city of `city_outlook` and each coming year.

    A negative shortfall is a surplus. `basis` tells where a city's children come from: its recent
    `births`, else its `population` or its `enrolment` at the national ratio. With `none` of these,
    only its places are projected.
    """

    def damped(years: Column) -> Column:
        """How many years' worth of a fading trend have accrued."""
        return _array_sum(
            transform(sequence(lit(1), years), lambda n: F.pow(assumed.damping, n))
        )

    def blended(part: Column, whole: Column, national: float) -> Column:
        return (or_zero(part) + assumed.prior_size * national) / (
            or_zero(whole) + assumed.prior_size
        )

    def overall(part: Column, whole: Column) -> Column:
        """The ratio of two sums over the cities that have both."""
        has_both = part.isNotNull() & whole.isNotNull()
        return try_divide(F.sum(when(has_both, part)), F.sum(when(has_both, whole)))

    outlook = materialize(outlook)
    counted = col("counted")
    enrolled = col("enrolled")
    residents = when(col("population") > 0, col("population").cast("double"))
    with_roll = when(enrolled.isNotNull(), counted)
    with_trend = when(col("birth_trend").isNotNull(), counted)
    net_change = col("places_after") - col("places_before")
    per_resident, national_share, national_trend, national_change, national_pay = (
        outlook.filter("is_home")
        .select(
            overall(counted, residents),
            or_zero(overall(enrolled, counted)),
            or_zero(overall(col("birth_trend") * counted, counted)),
            or_zero(overall(net_change, col("places_before"))),
            or_zero(avg("pay_growth")),
        )
        .first()
    )
    levels = {
        "births": col("birth_level"),
        "population": residents * lit(per_resident) / _NUM_AGES,
        "enrolment": try_divide(enrolled, lit(national_share * _NUM_AGES)),
    }
    basis = coalesce(*(when(level.isNotNull(), name) for name, level in levels.items()))
    outlook = outlook.withColumns(
        {
            "basis": coalesce(basis, lit("none")),
            "birth_level": coalesce(*levels.values()),
        }
    ).withColumn("born", _impute_birth_cohorts())

    # Births and enrolment are known to the end of last year, and places to the end of this one.
    ahead = col("calendar_year") - current_year
    trend = blended(col("birth_trend") * with_trend, with_trend, national_trend)

    def cohort(age: Column) -> Column:
        unborn_years = ahead + 1 - age
        projected = col("birth_level") * exp(trend * damped(unborn_years))
        return when(unborn_years > 0, projected).otherwise(get("born", -unborn_years))

    pay_lead = or_zero(col("pay_growth") - national_pay)
    own_share = blended(when(counted.isNotNull(), enrolled), with_roll, national_share)
    is_full = enrolled >= col("places_before") * assumed.full_occupancy
    share = greatest(own_share, when(is_full, national_share))
    place_trend = blended(
        net_change, greatest("places_before", "places_after"), national_change
    )
    years = sequence(lit(current_year + 1), lit(current_year + assumed.horizon))
    projected = outlook.withColumn("calendar_year", explode(years)).select(
        "city_id",
        "city_ascii",
        "calendar_year",
        _array_sum(transform(sequence(lit(0), lit(_NUM_AGES - 1)), cohort)).alias(
            "children"
        ),
        (share * exp(pay_lead * assumed.pay_elasticity * (ahead + 1))).alias(
            "enrolment_rate"
        ),
        (col("places_after") * exp(place_trend * damped(ahead))).alias("places"),
        "basis",
    )
    return projected.selectExpr(
        "city_id",
        "city_ascii",
        "calendar_year",
        "bigint(round(children)) AS children",
        "round(enrolment_rate, 4) AS enrolment_rate",
        "bigint(round(children * enrolment_rate)) AS demand",
        "bigint(round(places)) AS places",
        "demand - bigint(round(places)) AS shortfall",
        "basis",
    )


def forecast_place_shortfall(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 5,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Project each city's shortage of kindergarten places for each of the next five years."""
    assumed = ProjectionAssumptions(horizon=horizon)
    outlook = build_projection_inputs(
        Feeds(spark, data_dir), settings, assumed.trend_years
    )
    projection = project_shortfall(outlook, settings.current_year, assumed)
    return Store(spark, target).replace("place_shortfall", projection)


def _compute_birth_trends(
    births: DataFrame, cities: DataFrame, settings: Settings, trend_years: int
) -> DataFrame:
    """Each city's children `born` by age, its latest yearly births and their rate of change.

    Partly counted years are scaled up. The level is null without a count for any young cohort.
    """
    yearly = yearly_births(births, settings.trailing_years(max(trend_years, _NUM_AGES)))
    year = col("calendar_year")
    age = settings.report_year - year
    in_order = Window.partitionBy(*SERIES_KEY).orderBy(year)
    full_year = col("births") * 4 / col("quarters_observed")
    step = log1p(full_year) - lag(log1p(full_year)).over(in_order)
    change = when(age < trend_years, step / (year - lag(year).over(in_order)))
    # It takes three changes for the median to outvote one step.
    trend = when(count("change") >= 3, median("change"))
    return aggregate_births_by_city(
        yearly.filter("births >= 0").withColumn("change", change),
        cities,
        array(*(F.max(when(age == n, full_year)) for n in range(_NUM_AGES))).alias(
            "born"
        ),
        min_by(full_year, when(age < _NUM_AGES, age)).alias("birth_level"),
        trend.alias("birth_trend"),
    )


def _impute_birth_cohorts() -> Column:
    """The children `born` by age, with the `birth_level` for each age that has no count."""
    return array(
        *(coalesce(get("born", age), "birth_level") for age in range(_NUM_AGES))
    )


def _compute_pay_growth(
    earnings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Each city's yearly rate of pay growth, given two years' sound figures in the last five."""
    quarters = (
        flag_pay_outliers(earnings, settings.trailing_years(5))
        .filter("NOT is_outlier")
        .groupBy("city", "time_id")
        .agg(log(avg("pay")).alias("log_pay"))
    )
    slope = regr_slope("log_pay", quarter_index("time_id") / 4)
    per_name = quarters.groupBy("city").agg(
        when(count("log_pay") >= 8, slope).alias("pay_growth")
    )
    return resolve_earnings_city_ids(
        per_name, cities, settings.home_country, **GROUPED_LOOKUP_OPTIONS
    ).drop("city")


def _compute_supply_before_and_after(
    directory: DataFrame, changes: DataFrame, cities: DataFrame
) -> DataFrame:
    """Each city's `enrolled` children, and its places before and after the changes."""
    listed = get_current_kindergartens(directory).select(
        "ece_id",
        struct("add1_city", "all_children").alias("listed"),
        sum_non_null(map(unless_negative, AGE_COLUMNS)).alias("roll"),
    )
    changed = get_latest_per_key(
        get_valid_changes(changes), ["ece_id"], CHANGE_ORDER
    ).select("ece_id", struct("add1_city", "all_children").alias("changed"))
    # A service counts where it was listed before, and where its last change put it after.
    both = (
        listed.join(changed, "ece_id", "full")
        .withColumn("now", coalesce("changed", "listed"))
        .selectExpr(
            """stack(2, listed.add1_city, roll, greatest(listed.all_children, 0), 0,
                        now.add1_city, NULL, 0, greatest(now.all_children, 0))
               AS (add1_city, enrolled, places_before, places_after)"""
        )
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("enrolled", "places_before", "places_after")
    )
    return aggregate_kindergartens_by_city(both, cities, *totals)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)
