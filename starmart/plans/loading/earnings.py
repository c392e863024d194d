"""Load earnings files into the earnings fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, split_part, when

from starmart.operators.columns import parse_column_types
from starmart.operators.latest import get_latest_per_key
from starmart.operators.reshape import parse_delimited_lines
from starmart.plans.dimensions import Dimensions
from starmart.plans.placing import resolve_earnings_city_ids
from starmart.plans.publishing import (
    ValidationResult,
    write_quarantine,
    write_and_validate,
    write_with_quarantine,
)
from starmart.plans.star import DIM_GENDER, EARNINGS
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import LINE_ORDER, Feeds
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store

# The fields of an earnings line, in file order.
_FIELD_TYPES = {
    "time_id": "string",
    "city": "string",
    "sex": "string",
    "ordinary_time_weekly": "decimal(18,2)",
    "overtime_weekly": "decimal(18,2)",
}


def screen_earnings_lines(
    lines: DataFrame, dimensions: Dimensions, settings: Settings
) -> ValidationResult:
    """Return the latest valid line per quarter, city and sex, along with the rejected lines.

    A rejected line gets the first reason that applies: `layout`, `amount`, `time`, `sex` or `city`.
    Lines are parsed once and materialized to shared storage.
    """
    parsed = parse_delimited_lines(lines.filter("line_no > 1"), _FIELD_TYPES, ";")
    with_gender = parsed.withColumn("gender_id", dimensions.gender_id("sex"))
    reason = (
        when(~col("well_formed"), "layout")
        .when(col("misfit").isNotNull(), "amount")
        .when(~dimensions.has_quarter("time_id"), "time")
        .when(col("gender_id").isNull(), "sex")
        .when(col("city_id").isNull(), "city")
    )
    # A split that ignores quoting is accurate enough to detect hot keys and avoids a second parse.
    city = btrim(split_part("line", lit(";"), lit(2)), lit('"')).alias("city")
    resolved = resolve_earnings_city_ids(
        with_gender, dimensions.cities, settings.home_country, census=lines.select(city)
    )
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    validated = materialize(
        resolved.withColumn("reason", reason).select(
            *parse_column_types(EARNINGS.schema), *LINE_ORDER, rejected_line, "reason"
        )
    )
    valid_rows = validated.filter("reason IS NULL").drop("line", "reason")
    return ValidationResult(
        get_latest_per_key(valid_rows, EARNINGS.key, LINE_ORDER),
        validated.filter("reason IS NOT NULL").select(*LINE_ORDER, "line", "reason"),
    )


def load_earnings(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load earnings files into `earnings`, replacing city and sex labels with dimension keys."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    dimensions = Dimensions.of(store, feeds["cities_population"], settings.calendar)
    with temporary_scratch(), store.release() as release:
        validation = screen_earnings_lines(
            feeds.lines("earnings_lines", files), dimensions, settings
        )
        written, _ = run_concurrently(
            spark,
            lambda: write_with_quarantine(
                release, EARNINGS, validation, dimensions.tables, strict
            ),
            lambda: write_and_validate(
                release, DIM_GENDER, dimensions.tables[DIM_GENDER.name]
            ),
        )
    return written


def check_earnings_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Dry-run the earnings load: quarantine and return the lines it would reject, with reasons."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    dimensions = Dimensions.of(store, feeds["cities_population"], settings.calendar)
    with temporary_scratch(), store.release() as release:
        validation = screen_earnings_lines(
            feeds["earnings_lines"], dimensions, settings
        )
        return write_quarantine(
            release, "earnings_rehearsal", validation.rejected, strict
        )
