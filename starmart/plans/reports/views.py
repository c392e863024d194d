"""Headline reports: birth trend, salary trend, kindergarten count and capacity coverage.

A catalog view must be defined as SQL text to reflect reloaded tables, so each report is defined
once, in Spark SQL, over inputs pre-aggregated to a few rows per city. Those inputs come either
from the staged feeds, as DataFrames, or from the stored warehouse, as subqueries.

The inputs and the gazetteer all grow with the number of cities, so they use sort-merge joins.
Without the hints, Spark would broadcast the gazetteer via the driver on every read of every view.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.numbers import percent_change_sql, ratio, ratio_sql
from starmart.functions.quarters import YearRange
from starmart.functions.text import quote_text
from starmart.operators.reshape import union_with_source_label
from starmart.plans.current import (
    get_pay_records,
    aggregate_quarterly_pay,
    yearly_births,
)
from starmart.plans.loading.population import extract_population_counts
from starmart.plans.loading.warehouse import (
    DEFAULT_NAMESPACE,
    RawInputs,
    write_warehouse,
)
from starmart.plans.placing import (
    GROUPED_LOOKUP_OPTIONS,
    compute_city_supply,
    resolve_birth_city_ids,
    resolve_earnings_city_ids,
)
from starmart.plans.star import TABLES
from starmart.settings import Settings
from starmart.sources.catalog import create_view, qualify_name
from starmart.sources.feeds import Feeds
from starmart.sources.store import Store

BIRTHS_VIEW = "births_analyse"
SALARY_VIEW = "salary_analyse"
FACILITY_VIEW = "population_kindergarten_analyse"
CAPACITY_VIEW = "analysis_of_free_places"

# Lookback window in complete years, covering the birth years of children now under five.
LOOKBACK_YEARS = 5

_CURRENT_YEAR_SQL = (
    "(SELECT least(year(current_date()), max(calendar_year) + 1) FROM {dim_times})"
)
# SQL templates that derive the report inputs from the warehouse tables.
_WAREHOUSE_INPUT_SQL = {
    "cities": "{dim_cities}",
    "population": "(SELECT city_id, population FROM {population} WHERE time_id = {snapshot})",
    "yearly_births": """(
        SELECT city_id, calendar_year, sum(births_count) AS births, count(*) AS birth_rows
        FROM {births} JOIN {dim_times} USING (time_id)
        GROUP BY city_id, calendar_year)""",
    "quarterly_pay": """(
        SELECT city_id, time_id, calendar_year, sum(pay) AS pay_total, count(pay) AS pay_rows
        FROM (SELECT *, ordinary_time_weekly + overtime_weekly AS pay FROM {earnings})
        JOIN {dim_times} USING (time_id)
        GROUP BY city_id, time_id, calendar_year)""",
    "supply": """(
        SELECT city_id, count(*) AS facilities, sum(all_children) AS capacity
        FROM {kindergartens}
        GROUP BY city_id)""",
}


def birth_trend_sql(top: int = 10, num_changes: int = LOOKBACK_YEARS) -> str:
    """Build SQL for the top cities by births last year, with their latest year-on-year changes.

    Each city's yearly totals are collected into an array, newest first and bounded by the calendar
    length, so years without a count are skipped. Percentages are computed only for the top cities.
    """
    pct_change_columns = ", ".join(
        f"{percent_change_sql(f'get(history, {offset - 1})', f'get(history, {offset})')} || '%' "
        f"AS prev_year{offset}"
        for offset in range(1, num_changes + 1)
    )
    order_by = "current_births DESC, city NULLS LAST, country NULLS LAST"
    return f"""
        WITH totals AS (
            SELECT /*+ MERGE(c) */ c.city, c.country, y.calendar_year, sum(y.births) AS births
            FROM {{yearly_births}} y JOIN {{cities}} c ON c.id = y.city_id
            WHERE y.births IS NOT NULL AND y.calendar_year < {{as_of_year}}
            GROUP BY c.city, c.country, y.calendar_year
        ), leaders AS (
            SELECT city, country, max_by(births, calendar_year) AS current_births,
                   sort_array(collect_list(struct(calendar_year, births)), false).births AS history
            FROM totals
            GROUP BY city, country
            HAVING max(calendar_year) = {{as_of_year}} - 1
            ORDER BY {order_by}
            LIMIT {top:d}
        )
        SELECT city, country, current_births, {pct_change_columns} FROM leaders ORDER BY {order_by}"""


def salary_trend_sql(years: int = LOOKBACK_YEARS) -> str:
    """Build SQL for each city's change in mean pay since its previous quarter with data.

    The first reported quarter is compared with one before the lookback window, so the year filter
    is applied last. The index is rounded before subtracting 100, so a drop from 32 to 31 is -3.12.
    """
    pay_index = ratio_sql(
        "pay_total * earlier.pay_rows", "earlier.pay_total * pay_rows", per=100
    )
    return f"""
        WITH steps AS (
            SELECT city_id, time_id, calendar_year, pay_total, pay_rows,
                   lag(struct(pay_total, pay_rows)) OVER series AS earlier
            FROM {{quarterly_pay}}
            WINDOW series AS (PARTITION BY city_id ORDER BY time_id)
        )
        SELECT /*+ MERGE(c) */
               time_id, city_ascii, CAST({pay_index} - 100 AS DECIMAL(24,2)) AS percent_avg_salary
        FROM steps JOIN {{cities}} c ON c.id = steps.city_id
        WHERE {_lookback_filter_sql(years)}"""


def facility_count_sql() -> str:
    """Build SQL for the population and facility count of a country's cities with kindergartens."""
    return """
        SELECT /*+ MERGE(p, c) */
               c.city_ascii, c.admin_name, c.country, p.population, s.facilities AS facility_count
        FROM {supply} s JOIN {population} p USING (city_id) JOIN {cities} c ON c.id = city_id
        WHERE c.country = {country}"""


def capacity_sql(years: int = LOOKBACK_YEARS, *, paired: bool = False) -> str:
    """Build SQL for recent births, licensed capacity and their ratio, for cities that have both.

    With `paired`, the totals reproduce the fan-out of joining every quarter of births to every
    kindergarten. Each side is multiplied by the other's row count instead of running that join.
    """
    births, capacity = "b.births", "s.capacity"
    if paired:
        births = "b.births * s.facilities"
        capacity = "s.capacity * b.birth_rows"
    return f"""
        WITH recent AS (
            SELECT city_id, sum(births) AS births, sum(birth_rows) AS birth_rows
            FROM {{yearly_births}}
            WHERE {_lookback_filter_sql(years)}
            GROUP BY city_id
        ), figures AS (
            SELECT /*+ MERGE(s) */ city_id, {births} AS births, {capacity} AS capacity
            FROM recent b JOIN {{supply}} s USING (city_id)
            WHERE b.births IS NOT NULL
        )
        SELECT /*+ MERGE(c) */ c.city_ascii, c.admin_name, c.country, births, capacity,
               {ratio_sql("capacity", "births", per=100)} AS coverage_pct
        FROM figures JOIN {{cities}} c ON c.id = figures.city_id"""


def compute_birth_trend(
    births: DataFrame, cities: DataFrame, settings: Settings = Settings(), top: int = 10
) -> DataFrame:
    """Run `birth_trend_sql` on the staged feeds."""
    years = YearRange(settings.first_year, settings.trailing_years(1).last)
    return births.sparkSession.sql(
        birth_trend_sql(top),
        yearly_births=_get_yearly_births_with_city_id(births, cities, years),
        cities=cities,
        as_of_year=settings.current_year,
    )


def compute_salary_trend(
    earnings: DataFrame, cities: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Run `salary_trend_sql` on the staged feeds."""
    years = YearRange(settings.first_year, settings.trailing_years(LOOKBACK_YEARS).last)
    pay = aggregate_quarterly_pay(get_pay_records(earnings, years))
    return earnings.sparkSession.sql(
        salary_trend_sql(),
        quarterly_pay=resolve_earnings_city_ids(
            pay, cities, settings.home_country, **GROUPED_LOOKUP_OPTIONS
        ),
        cities=cities,
        as_of_year=settings.current_year,
    )


def compute_facility_count(
    directory: DataFrame, cities: DataFrame, country: str
) -> DataFrame:
    """Run `facility_count_sql` on the staged feeds."""
    return directory.sparkSession.sql(
        facility_count_sql(),
        supply=compute_city_supply(directory, cities),
        population=extract_population_counts(cities),
        cities=cities,
        country=country,
    )


def compute_capacity_coverage(
    births: DataFrame,
    directory: DataFrame,
    cities: DataFrame,
    settings: Settings = Settings(),
    *,
    paired: bool = False,
) -> DataFrame:
    """Run `capacity_sql` on the staged feeds."""
    return births.sparkSession.sql(
        capacity_sql(paired=paired),
        yearly_births=_get_yearly_births_with_city_id(
            births, cities, settings.trailing_years(LOOKBACK_YEARS)
        ),
        supply=compute_city_supply(directory, cities),
        cities=cities,
        as_of_year=settings.current_year,
    )


def create_report_views(
    spark: SparkSession, namespace: str, settings: Settings
) -> None:
    """Create or replace the four report views in the warehouse tables' namespace.

    If `as_of_year` is unset, each query derives it from the current date and `dim_times`.
    """
    tables = {spec.name: qualify_name(namespace, spec.name) for spec in TABLES}
    snapshot = quote_text(settings.snapshot_quarter)
    inputs = {
        name: sql.format(**tables, snapshot=snapshot)
        for name, sql in _WAREHOUSE_INPUT_SQL.items()
    }
    inputs["as_of_year"] = settings.as_of_year or _CURRENT_YEAR_SQL.format(**tables)
    inputs["country"] = quote_text(settings.home_country)
    views = {
        BIRTHS_VIEW: birth_trend_sql(),
        SALARY_VIEW: salary_trend_sql(),
        FACILITY_VIEW: facility_count_sql(),
        CAPACITY_VIEW: capacity_sql(paired=True),
    }
    for name, query in views.items():
        create_view(spark, qualify_name(namespace, name), query.format(**inputs))


def read_headline_metrics(spark: SparkSession, namespace: str) -> DataFrame:
    """Read the four views from the catalog and return the headline metric of every row."""

    def select_metric(
        view: str, city: str, country: str, time_id: str, metric: str
    ) -> DataFrame:
        return spark.table(qualify_name(namespace, view)).selectExpr(
            f"{city} AS city",
            f"string({country}) AS country",
            f"{time_id} AS time_id",
            f"CAST({metric} AS DECIMAL(24,2)) AS figure",
        )

    exprs_by_view = {
        BIRTHS_VIEW: ("city", "country", "'all'", "current_births"),
        SALARY_VIEW: ("city_ascii", "NULL", "time_id", "percent_avg_salary"),
        FACILITY_VIEW: ("city_ascii", "country", "'all'", "facility_count"),
        CAPACITY_VIEW: ("city_ascii", "country", "'all'", "coverage_pct"),
    }
    return union_with_source_label(
        {view: select_metric(view, *exprs) for view, exprs in exprs_by_view.items()},
        "view_name",
    )


def report_birth_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report the cities with the most births last year, each with five year-on-year changes."""
    feeds = Feeds(spark, data_dir)
    report = compute_birth_trend(
        feeds["births"], feeds["cities_population"], settings, top
    )
    return _as_view(report, BIRTHS_VIEW)


def report_salary_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report the quarterly change in mean weekly pay per home-country city, last five years."""
    feeds = Feeds(spark, data_dir)
    report = compute_salary_trend(
        feeds["earnings"], feeds["cities_population"], settings
    )
    return _as_view(report, SALARY_VIEW)


def report_facility_count(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report the population and facility count of each home-country city with a kindergarten."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    cities = feeds["cities_population"]
    return _as_view(
        compute_facility_count(directory, cities, settings.home_country), FACILITY_VIEW
    )


def report_facility_density(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report kindergartens per 10,000 residents for each home-country city with at least one."""
    feeds = Feeds(spark, data_dir)
    directory = feeds["kindergartens"]
    cities = feeds["cities_population"]
    return compute_facility_count(directory, cities, settings.home_country).withColumn(
        "facilities_per_10000", ratio("facility_count", "population", per=10_000)
    )


def report_capacity_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report each city's licensed capacity as a percentage of its births in the last five years."""
    feeds = Feeds(spark, data_dir)
    inputs = feeds["births"], feeds["kindergartens"], feeds["cities_population"]
    return compute_capacity_coverage(*inputs, settings)


def report_capacity_as_written(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report coverage with both sums inflated by join fan-out, to reconcile with legacy figures."""
    feeds = Feeds(spark, data_dir)
    inputs = feeds["births"], feeds["kindergartens"], feeds["cities_population"]
    return _as_view(
        compute_capacity_coverage(*inputs, settings, paired=True), CAPACITY_VIEW
    )


def publish_report_views(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the warehouse from raw inputs, create the four views and return their metrics."""
    inputs = RawInputs.from_feeds(Feeds(spark, data_dir))
    write_warehouse(inputs, Store(spark, target), settings, namespace, strict)
    create_report_views(spark, namespace, settings)
    return read_headline_metrics(spark, namespace).drop("country")


def _lookback_filter_sql(years: int) -> str:
    return f"calendar_year BETWEEN {{as_of_year}} - {years:d} AND {{as_of_year}} - 1"


def _get_yearly_births_with_city_id(
    births: DataFrame, cities: DataFrame, years: YearRange
) -> DataFrame:
    return resolve_birth_city_ids(
        yearly_births(births, years), cities, **GROUPED_LOOKUP_OPTIONS
    )


def _as_view(report: DataFrame, name: str) -> DataFrame:
    report.createOrReplaceTempView(name)
    return report
