"""Births over time and by place.

Every window here runs over one series after revisions are settled, so the calendar bounds its size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    expr,
    greatest,
    grouping,
    lag,
    row_number,
    struct,
    when,
)

from starmart.functions.numbers import percent_change, ratio
from starmart.functions.quarters import (
    YearRange,
    is_in_year_range,
    quarter_index,
    extract_quarter,
    extract_year,
)
from starmart.operators.joins import join_as_of
from starmart.plans.current import (
    QUARTER_COLUMNS,
    SERIES_KEY,
    births_in_year,
    current_births,
    yearly_births,
)
from starmart.plans.placing import (
    GROUPED_LOOKUP_OPTIONS,
    aggregate_births_by_city,
    resolve_birth_city_ids,
)
from starmart.plans.publishing import ValidationResult, write_quarantine
from starmart.plans.star import CITY_LABEL_SQL
from starmart.settings import Settings
from starmart.sources.exports import export_folder
from starmart.sources.feeds import Feeds
from starmart.sources.files import write_delimited
from starmart.sources.scratch import materialize, allocate_scratch_folder
from starmart.sources.store import Store


def compute_growth_history(
    births: DataFrame, years: YearRange, changes: int = 5
) -> DataFrame:
    """Each series' yearly births with its latest year-on-year changes, jumping empty years."""
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("calendar_year")
    older = {
        f"change_{n + 1}": lag("change_1", n).over(in_order) for n in range(1, changes)
    }
    return (
        _get_non_null_yearly_births(births, years)
        .select(*SERIES_KEY, "calendar_year", "births", "quarters_observed")
        .withColumn("earlier", lag("births").over(in_order))
        .withColumn("change_1", percent_change("births", "earlier"))
        .withColumns(older)
        .drop("earlier")
    )


def pivot_quarters(births: DataFrame, years: YearRange) -> DataFrame:
    """One row per series and year with a column per quarter, and the peak of a complete year."""
    peak = array_position(array(*QUARTER_COLUMNS), greatest(*QUARTER_COLUMNS)).cast(
        "int"
    )
    return yearly_births(births, years).select(
        *SERIES_KEY,
        "calendar_year",
        *QUARTER_COLUMNS,
        "births",
        when(col("quarters_observed") == 4, peak).alias("peak_quarter"),
    )


def rollup_by_region(
    births: DataFrame, cities: DataFrame, years: YearRange
) -> DataFrame:
    """Yearly births and cities per region, per country and overall; `grain` tells which."""
    grain = (
        when(grouping("country") == 1, "all")
        .when(grouping("admin_name") == 1, "country")
        .otherwise("region")
    )
    yearly = _get_non_null_yearly_births(births, years)
    levels = ["calendar_year", "country", "admin_name"]
    return (
        resolve_birth_city_ids(
            yearly, cities, attributes=["admin_name"], **GROUPED_LOOKUP_OPTIONS
        )
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            F.sum("births").alias("births"),
            count("*").alias("cities"),
        )
        .select("calendar_year", "grain", "country", "admin_name", "births", "cities")
    )


def rank_fastest_growing(
    births: DataFrame, cities: DataFrame, years: YearRange, top: int = 3
) -> DataFrame:
    """Each region's cities whose births grew most between two years, both complete.

    Spark keeps only the top of each region in each partition before it shuffles for the ranking.
    """
    first, last = (f"births_{year}" for year in years)
    complete = yearly_births(
        births.filter(extract_year("time_id").isin(*years)), years
    ).filter("quarters_observed = 4")
    totals = births_in_year(years.first).alias(first), births_in_year(years.last).alias(
        last
    )
    ranking = Window.partitionBy("country", "admin_name").orderBy(
        desc("growth_pct"), "city_id"
    )
    return (
        aggregate_births_by_city(complete, cities, *totals)
        .filter(f"{first} > 0 AND {last} IS NOT NULL")
        .join(cities.selectExpr("id AS city_id", "country", "admin_name"), "city_id")
        .withColumn("growth_pct", percent_change(last, first))
        .withColumn("place", row_number().over(ranking))
        .filter(col("place") <= top)
        .select("city_id", "country", "admin_name", "place", first, last, "growth_pct")
    )


def compute_child_cohorts(births: DataFrame, years: YearRange) -> DataFrame:
    """For each series and quarter, the children born in the five and the two years up to it."""
    by_quarter = Window.partitionBy(*SERIES_KEY).orderBy("quarter")
    five_years = by_quarter.rangeBetween(-19, 0)
    two_years = by_quarter.rangeBetween(-7, 0)
    return (
        current_births(births, years)
        .withColumn("quarter", quarter_index("time_id"))
        .select(
            *SERIES_KEY,
            "time_id",
            F.sum("births_count").over(five_years).alias("cohort"),
            count("births_count").over(five_years).alias("quarters_observed"),
            F.sum("births_count").over(two_years).alias("under_two"),
        )
    )


def compute_birth_rates(
    births: DataFrame, cities: DataFrame, history: DataFrame, years: YearRange
) -> DataFrame:
    """Each city's yearly births per 1,000 residents, by the last count taken by the year's end."""
    latest = F.max(struct(col("time_id").alias("population_time_id"), "population"))
    counts = (
        history.filter(is_in_year_range("time_id") & (col("population") > 0))
        .groupBy("city_id", extract_year("time_id").alias("calendar_year"))
        .agg(latest.alias("latest"))
        .select("city_id", "calendar_year", "latest.*")
    )
    placed = resolve_birth_city_ids(
        _get_non_null_yearly_births(births, years), cities, **GROUPED_LOOKUP_OPTIONS
    )
    yearly = placed.select("city_id", "calendar_year", "births")
    return join_as_of(yearly, counts, ["city_id"], "calendar_year").withColumn(
        "birth_rate", ratio("births", "population", per=1000)
    )


def join_birth_dimensions(
    births: DataFrame, cities: DataFrame, years: YearRange
) -> ValidationResult:
    """Current births with their calendar and city attributes, and the rows that have none."""
    described = cities.withColumns(
        {"local": col("city"), "city_country": expr(CITY_LABEL_SQL)}
    )
    attributes = ["local", "admin_name", "city_country"]
    latest = current_births(births, years)
    facts = resolve_birth_city_ids(
        latest, described, attributes=attributes, **GROUPED_LOOKUP_OPTIONS
    ).select(
        "time_id",
        "city_id",
        "births_count",
        extract_year("time_id").alias("calendar_year"),
        extract_quarter("time_id").alias("calendar_quarter_number"),
        col("local").alias("city"),
        "admin_name",
        "country",
        "city_country",
    )
    reason = (
        when(~is_in_year_range("time_id").eqNullSafe(True), "bad_time")
        .when(~is_in_year_range("time_id", years), "outside_calendar")
        .when(col("city_id").isNull(), "unknown_city")
    )
    checked = resolve_birth_city_ids(births, cities).withColumn("reason", reason)
    return ValidationResult(facts, checked.filter("reason IS NOT NULL"))


def birth_growth_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Every city's births in every year, each with five successive year-on-year changes."""
    return compute_growth_history(Feeds(spark, data_dir)["births"], settings.calendar)


def pivot_births_by_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Export births with a column per quarter, as comma-separated files in a new folder."""
    rows = materialize(
        pivot_quarters(Feeds(spark, data_dir)["births"], settings.calendar)
    )
    write_delimited(rows, folder or allocate_scratch_folder(spark, "births-by-quarter"))
    return rows


def births_region_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Yearly births by region, with subtotals by country and a grand total."""
    feeds = Feeds(spark, data_dir)
    return rollup_by_region(
        feeds["births"], feeds["cities_population"], settings.calendar
    )


def top_growth_per_region(
    spark: SparkSession, data_dir: str, *, top: int = 3, settings: Settings = Settings()
) -> DataFrame:
    """The cities of each region whose births grew most over the last five years."""
    feeds = Feeds(spark, data_dir)
    years = YearRange(settings.report_year - 5, settings.report_year)
    return rank_fastest_growing(feeds["births"], feeds["cities_population"], years, top)


def rolling_child_cohort(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """The number of children of kindergarten age in each city, quarter by quarter."""
    return compute_child_cohorts(Feeds(spark, data_dir)["births"], settings.calendar)


def birth_rate_per_thousand(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Yearly births per 1,000 residents, by the population known at the end of each year."""
    feeds = Feeds(spark, data_dir)
    inputs = feeds["births"], feeds["cities_population"], feeds["population_history"]
    return compute_birth_rates(*inputs, settings.calendar)


def export_births_star(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish births with calendar and city attributes for dashboards, partitioned by year.

    The export is the plain Parquet folder `<target>/births_star`, which each run replaces.
    """
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    star, dropped = join_birth_dimensions(
        feeds["births"], feeds["cities_population"], settings.calendar
    )
    with store.release() as release:
        write_quarantine(release, "births_star", dropped)
        return export_folder(star, store.root, "births_star", "calendar_year")


def _get_non_null_yearly_births(births: DataFrame, years: YearRange) -> DataFrame:
    return yearly_births(births, years).filter("births IS NOT NULL")
