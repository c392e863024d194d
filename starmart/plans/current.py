"""Current state of each feed, after applying revisions and deduplicating repeated deliveries.

In every feed a higher `row_id` supersedes a lower one for the same key, even if the newer
value is null. Each function here costs one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, upper, when

from starmart.functions.numbers import count_non_null, sum_non_null, to_integer
from starmart.functions.quarters import (
    ALL_YEARS,
    QUARTERS,
    YearRange,
    is_in_year_range,
    extract_quarter,
    extract_year,
)
from starmart.functions.text import empty_to_null, remove_characters
from starmart.operators.columns import cast_columns
from starmart.operators.latest import get_latest_per_key, latest_value_where
from starmart.plans.star import COUNT_COLUMNS, GENDERS, gender_id
from starmart.settings import Settings

SERIES_KEY = ("city", "country")
QUARTER_COLUMNS = tuple(f"q{quarter}" for quarter in QUARTERS)
CHANGE_KINDS = ("open", "update", "close")
CHANGE_ORDER = ("changed_at", "change_id")


def is_valid_birth_record(years: YearRange = ALL_YEARS) -> Column:
    """Check that a births row has a non-null series key and a valid quarter within `years`."""
    return (
        is_in_year_range("time_id", years)
        & col("city").isNotNull()
        & col("country").isNotNull()
    )


def current_births(births: DataFrame, years: YearRange) -> DataFrame:
    """Return the latest row for each city, country and quarter."""
    return get_latest_per_key(
        births.filter(is_valid_birth_record(years)),
        [*SERIES_KEY, "time_id"],
        ["row_id"],
    )


def yearly_births(births: DataFrame, years: YearRange) -> DataFrame:
    """Aggregate births to one row per city, country and `calendar_year`. Supports streaming input.

    `q1` to `q4` are the latest counts and `births` is their sum, or null if all are null.
    `quarters_observed` counts the non-null quarters, `birth_rows` counts the quarters that have any
    row, and `last_row_id` is the highest `row_id` seen.
    """
    quarter = col("quarter")
    latest_counts = [
        latest_value_where("births_count", "row_id", quarter == number).alias(name)
        for number, name in zip(QUARTERS, QUARTER_COLUMNS)
    ]
    return (
        births.filter(is_valid_birth_record(years))
        .withColumn("quarter", extract_quarter("time_id"))
        .groupBy(*SERIES_KEY, extract_year("time_id").alias("calendar_year"))
        .agg(
            *latest_counts,
            expr("bit_count(bit_or(shiftleft(1, quarter)))").alias("birth_rows"),
            F.max("row_id").alias("last_row_id"),
        )
        .withColumns(
            {
                "births": sum_non_null(QUARTER_COLUMNS),
                "quarters_observed": count_non_null(QUARTER_COLUMNS),
            }
        )
    )


def get_recent_home_births(
    births: DataFrame, settings: Settings, num_years: int
) -> DataFrame:
    """Return the home country's yearly births for the last `num_years` complete years."""
    home_births = births.filter(col("country") == settings.home_country)
    return yearly_births(home_births, settings.trailing_years(num_years))


def births_in_year(year: int) -> Column:
    """Return an aggregate that sums one year's births over `yearly_births` output."""
    return F.sum(when(col("calendar_year") == year, col("births")))


def get_pay_records(earnings: DataFrame, years: YearRange) -> DataFrame:
    """Return earnings rows with a city, a quarter within `years` and a known sex.

    Superseded rows are included. `pay` is ordinary plus overtime pay, and is null if either is
    null: missing overtime is not treated as zero.
    """
    return (
        earnings.filter(is_in_year_range("time_id", years) & col("city").isNotNull())
        .withColumns(
            {
                "gender_id": gender_id("sex"),
                "pay": col("ordinary_time_weekly") + col("overtime_weekly"),
            }
        )
        .filter(col("gender_id").isNotNull())
        .drop("sex")
    )


def get_current_earnings(earnings: DataFrame, years: YearRange) -> DataFrame:
    """Return the latest `get_pay_records` row for each city, quarter and sex."""
    key_columns = ["city", "time_id", "gender_id"]
    return get_latest_per_key(get_pay_records(earnings, years), key_columns, ["row_id"])


def pay_column_name(gender: int) -> str:
    """Return the name of the `aggregate_quarterly_pay` column that holds one sex's pay."""
    return f"pay_{gender}"


def aggregate_quarterly_pay(pay_records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot `get_pay_records` output to one row per city and quarter. Supports streaming input.

    Each sex has a column with its latest pay. `pay_total` sums the non-null values and `pay_rows`
    counts them, so that means can be computed later without rounding. `extra_aggs` are additional
    aggregate expressions.
    """
    pay_columns = [pay_column_name(gender) for gender in GENDERS]
    latest_pay_by_sex = [
        latest_value_where("pay", "row_id", col("gender_id") == gender).alias(name)
        for gender, name in zip(GENDERS, pay_columns)
    ]
    derived_columns = {
        "calendar_year": extract_year("time_id"),
        "pay_total": sum_non_null(pay_columns, "decimal(19,2)"),
        "pay_rows": count_non_null(pay_columns),
    }
    return (
        pay_records.groupBy("city", "time_id")
        .agg(*latest_pay_by_sex, *extra_aggs)
        .withColumns(derived_columns)
    )


def parse_service_id() -> Column:
    """Parse `ece_id` as a bigint, so that ` 07` and `7` are the same service; null if invalid."""
    return to_integer("ece_id", "bigint")


def filter_valid_service_ids(df: DataFrame) -> DataFrame:
    """Cast `ece_id` to bigint and drop the listings or changes where it is not numeric."""
    return df.withColumn("ece_id", parse_service_id()).filter(col("ece_id").isNotNull())


def get_current_listings(directory: DataFrame) -> DataFrame:
    """Return the latest listing of each service, with only its ID cast from string."""
    return get_latest_per_key(
        filter_valid_service_ids(directory), ["ece_id"], ["row_id"]
    )


def get_current_kindergartens(directory: DataFrame) -> DataFrame:
    """Return each service's latest listing, with places and enrolment by age as int or null."""
    return cast_columns(
        get_current_listings(directory),
        dict.fromkeys(COUNT_COLUMNS, "int"),
        strict=False,
    )


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the state set by each directory change that has a known `op` and a numeric ID.

    For a closure, `is_open` is false and both `add1_city` and `all_children` are null.
    """
    is_open = col("op") != "close"
    return filter_valid_service_ids(
        changes.filter(col("op").isin(*CHANGE_KINDS))
    ).select(
        "ece_id",
        *CHANGE_ORDER,
        is_open.alias("is_open"),
        when(is_open, col("add1_city")).alias("add1_city"),
        when(is_open, to_integer("all_children")).alias("all_children"),
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that `get_valid_changes` filters out, with the rejection `reason`."""
    is_known_op = col("op").isin(*CHANGE_KINDS).eqNullSafe(True)
    reason = when(parse_service_id().isNull(), "bad_ece_id").when(
        ~is_known_op, "bad_op"
    )
    return changes.withColumn("reason", reason).filter("reason IS NOT NULL")


def build_service_events(directory: DataFrame, changes: DataFrame) -> DataFrame:
    """Union listings and changes into one event log, where each event has the full service state."""
    listing_events = filter_valid_service_ids(directory).select(
        "ece_id",
        col("listed_at").alias("happened_at"),
        lit(False).alias("is_change"),
        col("row_id").alias("sequence"),
        lit(True).alias("is_open"),
        upper(empty_to_null("add1_city")).alias("city_name"),
        to_integer("all_children").alias("capacity"),
    )
    change_events = get_valid_changes(changes).selectExpr(
        "ece_id",
        "changed_at AS happened_at",
        "true AS is_change",
        "change_id AS sequence",
        "is_open",
        "upper(nullif(add1_city, '')) AS city_name",
        "all_children AS capacity",
    )
    return listing_events.unionByName(change_events)


def normalize_phone(number: Column | str) -> Column:
    """Remove dashes and spaces from a phone or fax number. It stays a string to keep leading zeros."""
    return remove_characters(number, "- ")


def phone_match_key(number: Column | str) -> Column:
    """Return the normalized number as an operator match key, or null unless it is 7+ digits."""
    normalized = normalize_phone(number)
    return when(normalized.rlike(r"\A[0-9]{7,}\z"), normalized)
