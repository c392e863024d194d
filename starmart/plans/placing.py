"""Resolve each feed's city names to gazetteer ids.

Births match exactly on city and country. Earnings match exactly on city within the home country.
The directory has no country and matches case-insensitively on city. Names are not trimmed, and
ambiguous names resolve to the smallest id. Each resolver adds `city_id` and forwards its options
to `resolve_key`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper

from starmart.operators.lookup import resolve_key
from starmart.plans.current import SERIES_KEY, get_current_kindergartens

# Lookup options for input already reduced to a few rows per name. Unmatched rows are dropped.
GROUPED_LOOKUP_OPTIONS = {"grouped": True, "on_missing": "drop"}
# Row identifier columns, used to spread a large city's rows across tasks to mitigate skew.
_ROW_ID_COLUMNS = ("row_id", "change_id", "line_no")


def filter_cities_by_country(cities: DataFrame, country: str) -> DataFrame:
    """Return the cities that match `country` exactly, with `id` renamed to `city_id`."""
    return cities.filter(col("country") == country).withColumnRenamed("id", "city_id")


def resolve_birth_city_ids(df: DataFrame, cities: DataFrame, **options) -> DataFrame:
    """Look up `city_id` by `city` and `country`."""
    join_keys = {"city": "city_ascii", "country": "country"}
    return _resolve_city_ids(df, cities, join_keys, **options)


def resolve_earnings_city_ids(
    df: DataFrame, cities: DataFrame, home_country: str, **options
) -> DataFrame:
    """Look up `city_id` by `city` within the home country. The country match is case-insensitive."""
    home_cities = cities.filter(upper("country") == home_country.upper())
    return _resolve_city_ids(df, home_cities, {"city": "city_ascii"}, **options)


def resolve_kindergarten_city_ids(
    df: DataFrame, cities: DataFrame, **options
) -> DataFrame:
    """Look up `city_id` by `add1_city`, case-insensitively and across all countries."""
    return _resolve_city_ids(
        df, cities, {"add1_city": "city_ascii"}, fold_case=True, **options
    )


def aggregate_births_by_city(
    yearly_births: DataFrame, cities: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the output of `yearly_births` per `city_id`."""
    totals_by_name = yearly_births.groupBy(*SERIES_KEY).agg(*aggregates)
    return resolve_birth_city_ids(
        totals_by_name, cities, **GROUPED_LOOKUP_OPTIONS
    ).drop(*SERIES_KEY)


def aggregate_kindergartens_by_city(
    kindergartens: DataFrame, cities: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate kindergartens per `city_id`.

    Rows are aggregated by city name before the lookup, so large cities do not skew the join.
    """
    totals_by_name = kindergartens.groupBy(upper("add1_city").alias("add1_city")).agg(
        *aggregates
    )
    resolved_df = resolve_kindergarten_city_ids(
        totals_by_name, cities, **GROUPED_LOOKUP_OPTIONS
    )
    return resolved_df.select("city_id", *totals_by_name.columns[1:])


def compute_city_supply(directory: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute `facilities` and `capacity` (null if unreported) for each city with a kindergarten."""
    aggregates = count("*").alias("facilities"), F.sum("all_children").alias("capacity")
    return aggregate_kindergartens_by_city(
        get_current_kindergartens(directory), cities, *aggregates
    )


def _resolve_city_ids(
    df: DataFrame, cities: DataFrame, join_keys: dict[str, str], **options
) -> DataFrame:
    id_columns = [name for name in _ROW_ID_COLUMNS if name in df.columns]
    return resolve_key(
        df, cities, join_keys, "id", "city_id", identity=id_columns, **options
    )
