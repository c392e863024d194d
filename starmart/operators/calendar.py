"""The quarter calendar, as a DataFrame and as an SQL table function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.quarters import ALL_YEARS, YearRange

_QUARTERS_SQL = """
    SELECT format_string('%04dQ%d', year, quarter) AS time_id,
           date_format(make_date(2000, 3 * quarter - 2, 15), 'MMMM') AS start_month_name,
           3 * quarter - 2 AS start_month_id,
           date_format(make_date(2000, 3 * quarter, 15), 'MMMM') AS end_month_name,
           3 * quarter AS end_month_id,
           quarter AS calendar_quarter_number,
           year AS calendar_year
    FROM (SELECT year, explode(sequence(1, 4)) AS quarter FROM (SELECT explode({years}) AS year))
"""
_INVALID_RANGE_MESSAGE = "a calendar runs forwards, within the years 0 to 9999"


def quarter_calendar(spark: SparkSession, years: YearRange) -> DataFrame:
    """Return one row per quarter with its label, start and end months, quarter number and year."""
    if not ALL_YEARS.first <= years.first <= years.last <= ALL_YEARS.last:
        raise ValueError(f"{_INVALID_RANGE_MESSAGE}: {years}")
    return spark.sql(
        _QUARTERS_SQL.format(years=f"sequence({years.first:d}, {years.last:d})")
    )


def build_calendar_extension(calendar: DataFrame, years: YearRange) -> DataFrame:
    """Return the quarters to append to a calendar. Raise if `years` overlaps existing years."""
    new_quarters = quarter_calendar(calendar.sparkSession, years)
    if not calendar.filter(col("calendar_year").between(*years)).isEmpty():
        raise ValueError(f"the calendar already has some of {years}")
    return new_quarters


def register_calendar_function(spark: SparkSession) -> None:
    """Register `quarter_calendar(start_year, end_year)` as a temporary SQL table function."""
    years_sql = f"""
        CASE WHEN start_year BETWEEN {ALL_YEARS.first} AND end_year AND end_year <= {ALL_YEARS.last}
             THEN sequence(start_year, end_year) ELSE raise_error('{_INVALID_RANGE_MESSAGE}') END"""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION quarter_calendar(start_year INT, end_year INT) "
        f"RETURNS TABLE RETURN {_QUARTERS_SQL.format(years=years_sql)}"
    )
