"""Validate the raw feeds against the warehouse's constraints.

Each check returns its violations. With `strict` it raises `IntegrityError` if there are any.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, upper

from starmart.functions.quarters import YearRange
from starmart.functions.text import empty_to_null
from starmart.operators.calendar import quarter_calendar
from starmart.operators.integrity import (
    require_no_violations,
    find_primary_key_violations,
    find_null_violations,
    find_orphan_keys,
    find_unique_violations,
)
from starmart.operators.reshape import union_with_source_label
from starmart.plans.current import parse_service_id
from starmart.plans.star import CITY_LABEL_SQL, build_dim_gender
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables

_MAX_KEY_COLUMNS = 3


def find_missing_values(feeds: Tables) -> DataFrame:
    """`table_name, record_id, column_name` for each required value that a record lacks."""

    def find_nulls(df: DataFrame, id_column: str, *required_columns: str) -> DataFrame:
        violations = find_null_violations(df, required_columns)
        return violations.select(col(id_column).alias("record_id"), "column_name")

    directory = feeds["kindergartens"].withColumn("ece_id", empty_to_null("ece_id"))
    violations_by_table = {
        "cities_population": find_nulls(
            feeds["cities_population"], "id", "city_ascii", "country"
        ),
        "births": find_nulls(feeds["births"], "row_id", "time_id", "city", "country"),
        "earnings": find_nulls(feeds["earnings"], "row_id", "time_id", "city", "sex"),
        "kindergartens": find_nulls(directory, "row_id", "ece_id"),
    }
    return union_with_source_label(violations_by_table, "table_name").distinct()


def find_key_violations(feeds: Tables) -> DataFrame:
    """Find natural keys that are duplicated or contain a null, with total and distinct row counts."""

    def find_invalid_keys(
        df: DataFrame, key: list[str], version_column: str
    ) -> DataFrame:
        """Find key violations, using `version_column` to tell distinct rows from exact duplicates."""
        version_count = count_distinct(
            coalesce(version_column, lit(0)), isnull(version_column)
        )
        key_parts = [col(name) for name in key] + [lit(None)] * (
            _MAX_KEY_COLUMNS - len(key)
        )
        return find_primary_key_violations(
            df, key, version_count.alias("distinct_rows")
        ).select(
            *(
                part.cast("string").alias(f"key_{position}")
                for position, part in enumerate(key_parts, 1)
            ),
            "row_count",
            "distinct_rows",
            "problem",
        )

    history = feeds["population_history"]
    earnings = feeds["earnings"].withColumn("sex", upper("sex"))
    directory = feeds["kindergartens"].withColumn("ece_id", parse_service_id())
    violations_by_table = {
        "population_history": find_invalid_keys(
            history, ["time_id", "city_id"], "population"
        ),
        "births": find_invalid_keys(
            feeds["births"], ["time_id", "city", "country"], "row_id"
        ),
        "earnings": find_invalid_keys(earnings, ["time_id", "city", "sex"], "row_id"),
        "kindergartens": find_invalid_keys(directory, ["ece_id"], "row_id"),
    }
    return union_with_source_label(violations_by_table, "table_name")


def find_duplicate_city_labels(cities: DataFrame) -> DataFrame:
    """Find cities whose label (`city_ascii` and country) is not unique."""
    labelled_df = cities.selectExpr(
        "id", f"{CITY_LABEL_SQL} AS city_country", "admin_name"
    )
    duplicates = find_unique_violations(labelled_df, ["city_country"], "id")
    return duplicates.select(*labelled_df.columns, "group_size", "first_id")


def find_orphan_foreign_keys(feeds: Tables, years: YearRange) -> DataFrame:
    """Find quarters, city ids and sex labels that facts reference but the dimensions lack."""
    history = feeds["population_history"]
    earnings = feeds["earnings"]
    spark = history.sparkSession
    calendar = quarter_calendar(spark, years)
    orphans_by_constraint = {
        "births_time": find_orphan_keys(
            feeds["births"], "time_id", calendar, "time_id"
        ),
        "earnings_time": find_orphan_keys(earnings, "time_id", calendar, "time_id"),
        "population_time": find_orphan_keys(history, "time_id", calendar, "time_id"),
        "population_city": find_orphan_keys(
            history, "city_id", feeds["cities_population"], "id"
        ),
        "earnings_sex": find_orphan_keys(
            earnings, "sex", build_dim_gender(spark), "sex", fold_case=True
        ),
    }
    return union_with_source_label(orphans_by_constraint, "constraint_name")


def check_required_values(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the records that lack a required value."""
    violations = find_missing_values(Feeds(spark, data_dir))
    return (
        require_no_violations(violations, "required values are missing")
        if strict
        else violations
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the keys in the raw feeds that are duplicated or contain a null."""
    violations = find_key_violations(Feeds(spark, data_dir))
    return (
        require_no_violations(violations, "keys are repeated or null")
        if strict
        else violations
    )


def check_unique_city_labels(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the cities with a duplicate "city, country" label."""
    violations = find_duplicate_city_labels(Feeds(spark, data_dir)["cities_population"])
    return (
        require_no_violations(violations, "city labels collide")
        if strict
        else violations
    )


def check_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """List the foreign key values in the feeds that have no matching dimension row."""
    violations = find_orphan_foreign_keys(Feeds(spark, data_dir), settings.calendar)
    return (
        require_no_violations(violations, "foreign keys have no parent")
        if strict
        else violations
    )
