"""Load wide-format births files (one column per city) into the births fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from starmart.functions.numbers import to_integer
from starmart.functions.text import extract_before_suffix
from starmart.operators.latest import get_latest_per_key
from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.wide_lines import Outline
from starmart.plans.placing import resolve_birth_city_ids
from starmart.plans.publishing import ValidationResult, write_with_quarantine
from starmart.plans.star import BIRTHS
from starmart.settings import Settings
from starmart.sources.feeds import LINE_ORDER, Feeds
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store


def screen_birth_lines(
    lines: DataFrame, dimensions: Dimensions, settings: Settings
) -> ValidationResult:
    """Return one count per quarter and city, along with the rejected lines and cells.

    The latest line takes precedence, even if its cell is empty. If it has several columns for one
    city, the leftmost non-null count is used, with the new series of a boundary change ranked last.
    This splices a split series without summing counts. Lines are parsed once and materialized to
    shared storage.
    """
    outline = Outline.of(lines)
    headers = _resolve_header_cities(outline, dimensions.cities, settings)
    validated = materialize(
        _validate_cells(
            outline.attach(lines.filter("line_no > 1"), headers), dimensions
        )
    )
    count = col("births_count")
    precedence = [*LINE_ORDER, count.isNotNull(), ~col("is_new"), -col("column_no")]
    deduplicated = get_latest_per_key(
        validated.filter("reason IS NULL"), BIRTHS.key, precedence
    )
    return ValidationResult(
        deduplicated.select(*BIRTHS.key, count),
        validated.filter("reason IS NOT NULL").select(
            *LINE_ORDER, "column_no", "name", "text", "reason"
        ),
    )


def load_births(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the home country's wide births files into `births`, splicing split series."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    dimensions = Dimensions.of(store, feeds["cities_population"], settings.calendar)
    with temporary_scratch(), store.release() as release:
        validation = screen_birth_lines(
            feeds.lines("birth_lines", files), dimensions, settings
        )
        return write_with_quarantine(
            release, BIRTHS, validation, dimensions.tables, strict
        )


def _validate_cells(lines_with_header: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per cell of a valid line and one per invalid line, with any error `reason`."""
    line_error = (
        when(col("header").isNull(), "no_header")
        .when(~col("fits"), "field_count")
        .when(~dimensions.has_quarter("time_id"), "bad_time")
    )
    pairs = when(col("line_fault").isNull(), arrays_zip("header", "fields"))
    cell = col("pair.fields")
    is_rejected = col("reason").isNotNull()
    cell_error = when((cell != "") & col("births_count").isNull(), "bad_count").when(
        col("city_id").isNull(), "unknown_city"
    )
    return (
        lines_with_header.withColumn("time_id", substring_index("line", ",", 1))
        .withColumn("line_fault", line_error)
        .withColumn("line", when(col("line_fault").isNotNull(), col("line")))
        .select("*", posexplode_outer(pairs).alias("position", "pair"))
        .filter("position IS DISTINCT FROM 0")
        .select("*", "pair.header.*", to_integer(cell).alias("births_count"))
        .withColumn("reason", coalesce("line_fault", cell_error))
        .select(
            *LINE_ORDER,
            (col("position") + 1).alias("column_no"),
            *BIRTHS.key,
            "is_new",
            "births_count",
            when(is_rejected, col("name")).alias("name"),
            when(is_rejected, coalesce("line", cell)).alias("text"),
            "reason",
        )
    )


def _resolve_header_cities(
    outline: Outline, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Resolve each file's header columns to `name, city_id, is_new`, avoiding per-cell lookups."""
    old_name = extract_before_suffix("name", settings.old_series_suffix)
    new_name = extract_before_suffix("name", settings.new_series_suffix)
    names = outline.names.withColumns(
        {
            "city": coalesce(old_name, new_name, "name"),
            "country": lit(settings.home_country),
            "is_new": new_name.isNotNull(),
        }
    )
    # The collected list is bounded by the number of fields in a single line.
    header = sort_array(collect_list(struct("column_no", "name", "city_id", "is_new")))
    resolved = (
        resolve_birth_city_ids(names, cities)
        .groupBy("file_id")
        .agg(header.alias("header"))
    )
    return materialize(
        resolved.withColumn(
            "header", transform("header", lambda x: x.dropFields("column_no"))
        )
    )
