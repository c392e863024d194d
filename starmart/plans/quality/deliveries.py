"""Preview the impact of newly delivered files on the warehouse before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from starmart.functions.numbers import or_zero
from starmart.operators.merge import find_changed_values
from starmart.operators.reshape import union_with_source_label
from starmart.plans.current import current_births
from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.births import screen_birth_lines
from starmart.plans.loading.cities import validate_city_lines
from starmart.plans.loading.earnings import screen_earnings_lines
from starmart.plans.placing import GROUPED_LOOKUP_OPTIONS, resolve_birth_city_ids
from starmart.plans.star import BIRTHS
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables


def count_rejections(feeds: Tables, settings: Settings) -> DataFrame:
    """Count rejected lines or cells, and the files affected, per source and reason."""
    dimensions = Dimensions.standard(feeds["cities_population"], settings.calendar)
    validation_results = {
        "city_lines": validate_city_lines(feeds["city_lines"]),
        "birth_lines": screen_birth_lines(feeds["birth_lines"], dimensions, settings),
        "earnings_lines": screen_earnings_lines(
            feeds["earnings_lines"], dimensions, settings
        ),
    }
    rejected_by_source = {
        name: rejected.select("file_id", "reason")
        for name, (_, rejected) in validation_results.items()
    }
    return (
        union_with_source_label(rejected_by_source, "source")
        .groupBy("source", "reason")
        .agg(
            count("*").alias("rejections"),
            count_distinct("file_id").alias("files"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def summarize_birth_restatements(feeds: Tables, settings: Settings) -> DataFrame:
    """Compare incoming birth counts with the staged counts for each quarter the files cover."""
    cities = feeds["cities_population"]
    key = list(BIRTHS.key)
    dimensions = Dimensions.standard(cities, settings.calendar)
    incoming_df = screen_birth_lines(
        feeds["birth_lines"], dimensions, settings
    ).accepted
    staged_df = resolve_birth_city_ids(
        current_births(feeds["births"], settings.calendar),
        cities,
        **GROUPED_LOOKUP_OPTIONS
    )
    is_staged = col("row_id").isNotNull()
    counts_match = col("births_count").eqNullSafe(col("staged_count"))
    change = col("births_count").cast("bigint") - col("staged_count")
    return (
        incoming_df.join(
            staged_df.selectExpr(*key, "row_id", "births_count AS staged_count"),
            key,
            "left",
        )
        .groupBy("time_id")
        .agg(
            count_if(~is_staged).alias("added"),
            count_if(is_staged & counts_match).alias("confirmed"),
            count_if(is_staged & ~counts_match).alias("restated"),
            or_zero(F.sum(change)).alias("net_change"),
        )
    )


def summarize_rejections(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Count what the three file loads would reject, by reason, for follow-up with the publishers."""
    return count_rejections(Feeds(spark, data_dir), settings)


def reconcile_birth_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Reconcile new files with staged births, counting added, confirmed and restated rows per quarter."""
    return summarize_birth_restatements(Feeds(spark, data_dir), settings)


def preview_city_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new values of every field that the next gazetteer release would change."""
    feeds = Feeds(spark, data_dir)
    incoming_df = validate_city_lines(feeds["city_lines"]).accepted
    return find_changed_values(feeds["cities_population"], incoming_df, ["id"])
