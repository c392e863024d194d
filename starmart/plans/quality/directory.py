"""Profiling and data quality checks for the childcare directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hll_sketch_estimate, length

from starmart.functions.numbers import is_integer_text, sum_non_null, to_integer
from starmart.functions.text import empty_to_null, normalize_alphanumeric
from starmart.operators.columns import with_pushdown_barrier, get_string_columns
from starmart.operators.integrity import find_domain_violations, require_no_violations
from starmart.operators.joins import with_group_aggregates
from starmart.operators.profile import distinct_sketch, profile_columns
from starmart.plans.current import get_current_listings
from starmart.plans.star import (
    AGE_COLUMNS,
    COUNT_COLUMNS,
    ETHNICITY_COLUMNS,
    MAX_TEXT_LENGTH,
)
from starmart.sources.feeds import Feeds


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: completeness, integer count, max length and approximate cardinality."""
    return profile_columns(
        df,
        get_string_columns(df),
        missing=lambda value: count_if(empty_to_null(value).isNull()),
        filled=lambda value: count(empty_to_null(value)),
        integers=lambda value: count_if(is_integer_text(value)),
        max_length=lambda value: F.max(length(value)),
        distinct_values=lambda value: hll_sketch_estimate(
            distinct_sketch(empty_to_null(value))
        ),
    )


def find_invalid_cells(directory: DataFrame) -> DataFrame:
    """Find cells in any listing that do not fit their target column type."""
    column_types = dict.fromkeys(
        get_string_columns(directory), f"varchar({MAX_TEXT_LENGTH})"
    )
    column_types |= {"ece_id": "bigint"} | dict.fromkeys(COUNT_COLUMNS, "int")
    return find_domain_violations(directory, "row_id", column_types).distinct()


def find_enrolment_mismatches(directory: DataFrame) -> DataFrame:
    """Find kindergartens whose reported total differs from the sum of their ethnicity or age counts."""
    totals_df = with_pushdown_barrier(
        get_current_listings(directory),
        stated=to_integer("total").cast("bigint"),
        group_sum=sum_non_null(map(to_integer, ETHNICITY_COLUMNS)),
        age_sum=sum_non_null(map(to_integer, AGE_COLUMNS)),
    )
    return totals_df.filter("stated <> group_sum OR stated <> age_sum").selectExpr(
        "ece_id",
        "stated AS total",
        "group_sum",
        "age_sum",
        "stated - group_sum AS group_excess",
        "stated - age_sum AS age_excess",
    )


def find_duplicate_sites(directory: DataFrame) -> DataFrame:
    """Find kindergartens with the same name and address, ignoring punctuation and case."""
    site_keys = {
        f"{name}_key": normalize_alphanumeric(name)
        for name in ("org_name", "add1_line1", "add1_city")
    }
    keyed_df = with_pushdown_barrier(
        get_current_listings(directory), **site_keys
    ).select("ece_id", *site_keys)
    complete_df = keyed_df.filter(" AND ".join(f"{name} <> ''" for name in site_keys))
    aggregates = [F.min("ece_id").alias("site_id"), count("*").alias("listings")]
    duplicates = with_group_aggregates(
        complete_df, list(site_keys), aggregates, having=col("listings") > 1
    )
    return duplicates.select("ece_id", "site_id", "listings")


def profile_directory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the directory to help choose its types and keys."""
    return column_profile(Feeds(spark, data_dir).as_landed("kindergartens"))


def check_directory_types(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the directory's malformed or overflowing integers and strings over the length limit."""
    violations = find_invalid_cells(Feeds(spark, data_dir).as_landed("kindergartens"))
    return (
        require_no_violations(violations, "directory cells do not fit their columns")
        if strict
        else violations
    )


def check_enrolment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the kindergartens whose enrolment total does not match its breakdowns."""
    return find_enrolment_mismatches(Feeds(spark, data_dir)["kindergartens"])


def find_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites listed under several ids, which inflate counts and capacity."""
    return find_duplicate_sites(Feeds(spark, data_dir)["kindergartens"])
