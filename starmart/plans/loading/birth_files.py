"""Inspect and validate wide-format births files before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    inline,
    length,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from starmart.functions.numbers import to_integer
from starmart.functions.text import extract_before_suffix
from starmart.operators.ordering import with_running_total
from starmart.plans.loading.wide_lines import Outline, explode_cells
from starmart.plans.publishing import write_quarantine
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store

_TIME_ID_LENGTH = 6
_BIRTH_COLUMNS_TABLE = "birth_columns"


def unpivot_birth_lines(lines: DataFrame) -> DataFrame:
    """Unpivot lines that match their header into cells with lineage and a count, if numeric."""
    return _cast_birth_cells(explode_cells(Outline.of(lines).attach(lines)))


def validate_birth_files(lines_with_header: DataFrame) -> DataFrame:
    """Report whether each file would pass a strict bulk copy, with the reason if it would not.

    Expects the output of `Outline.attach`.
    """
    names = col("header")
    values = F.slice("fields", 2, array_size("fields"))
    distinct_name_count = array_size(array_distinct(transform(names, upper)))
    is_bad_header = array_contains(names, "") | (
        distinct_name_count < array_size(names)
    )
    error = (
        when(col("line_no") == 1, when(is_bad_header, "bad_header"))
        .when(names.isNull(), "no_header")
        .when(~col("fits"), "field_count")
        .when(~length(col("fields")[0]).between(1, _TIME_ID_LENGTH), "bad_time")
        .when(exists(values, _is_malformed), "bad_count")
    )
    error_line_no = when(col("fault") == "no_header", 1).when(
        col("fault").isNotNull(), col("line_no")
    )
    is_accepted = col("reason").isNull()
    return (
        lines_with_header.withColumn("fault", error)
        .groupBy("file_id")
        .agg(
            F.min(error_line_no).alias("first_bad_line"),
            min_by("fault", error_line_no).alias("reason"),
            count_if(col("line_no") > 1).alias("data_lines"),
        )
        .select(
            "file_id",
            is_accepted.alias("accepted"),
            "first_bad_line",
            "reason",
            when(is_accepted, col("data_lines")).otherwise(0).alias("lines_loaded"),
        )
    )


def audit_series_splices(
    lines: DataFrame, old_suffix: str, new_suffix: str
) -> DataFrame:
    """Compute splice metrics for each file and city with both an old and a new series column."""

    def first_column_no(suffix: str) -> Column:
        return F.min(when(col("name").endswith(suffix), col("column_no")))

    city = coalesce(
        extract_before_suffix("name", old_suffix),
        extract_before_suffix("name", new_suffix),
    )
    outline = Outline.of(lines)
    # The collected list is bounded by the number of columns in the file's header.
    column_pairs = (
        outline.names.filter((col("column_no") > 1) & city.isNotNull())
        .groupBy("file_id", city.alias("city"))
        .agg(
            first_column_no(old_suffix).alias("old_no"),
            first_column_no(new_suffix).alias("new_no"),
        )
        .dropna()
        .groupBy("file_id")
        .agg(collect_list(struct("city", "old_no", "new_no")).alias("pairs"))
    )

    # Keep unused lines, including the header, so that a pair with no data still produces a row.
    is_used = col("used")
    old = col("old")
    new = col("new")
    values = (
        outline.attach(
            lines, materialize(outline.headers.join(column_pairs, "file_id"))
        )
        .select(
            "*", (col("fits") & (col("line_no") > 1)).alias("used"), inline("pairs")
        )
        .withColumns(
            {
                series: when(
                    is_used, to_integer(try_element_at("fields", f"{series}_no"))
                )
                for series in ("old", "new")
            }
        )
    )
    is_from_new = old.isNull() & new.isNotNull()
    first_new = min_by(new, when(is_from_new, col("line_no")))
    last_old = max_by(old, when(old.isNotNull(), col("line_no")))
    return values.groupBy("file_id", "city").agg(
        count(old).alias("from_old"),
        count_if(is_from_new).alias("from_new"),
        count_if(is_used & old.isNull() & new.isNull()).alias("still_null"),
        count_if(old != new).alias("conflicts"),
        F.sum(coalesce(old, new)).alias("spliced_total"),
        try_divide(first_new, last_old).alias("jump_ratio"),
    )


def detect_new_columns(lines: DataFrame, known_columns: DataFrame) -> DataFrame:
    """Find the header names that first appear in each file, ignoring case.

    `known_columns` holds the `name` of each existing column. Returns `file_id, names_given, added`
    and `columns_after`, the total column count after adding the file's new columns.
    """
    outline = Outline.of(lines)
    names = outline.names.filter("column_no > 1 AND name <> ''")
    earliest = F.min(struct("file_id", "column_no", "name")).alias("first")
    first_seen = (
        names.groupBy(upper("name").alias("folded"))
        .agg(earliest)
        .select("folded", "first.*")
    )
    added_columns = (
        first_seen.join(
            known_columns.select(upper("name").alias("folded")), "folded", "left_anti"
        )
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(struct("column_no", "name")))["name"].alias("added")
        )
    )
    files = (
        outline.headers.selectExpr("file_id", "array_size(header) - 1L AS names_given")
        .join(added_columns, "file_id", "left")
        .withColumn("added", coalesce("added", array()))
    )
    with_totals = with_running_total(
        files, ["file_id"], array_size("added"), "columns_after"
    )
    return with_totals.withColumn(
        "columns_after", col("columns_after") + known_columns.count()
    )


def unpivot_birth_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide files with different city columns into one long table of cells."""
    return unpivot_birth_lines(Feeds(spark, data_dir)["birth_lines"])


def gate_birth_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stage or quarantine each births file in full, and return the per-file validation results."""
    lines = Feeds(spark, data_dir)["birth_lines"]
    store = Store(spark, target)
    with temporary_scratch(), store.release() as release:
        outline = Outline.of(lines)
        file_results = release.replace(
            "birth_file_verdicts", validate_birth_files(outline.attach(lines))
        )
        validated = outline.attach(
            lines, materialize(file_results.join(outline.headers, "file_id", "left"))
        )
        staged = _cast_birth_cells(explode_cells(validated.filter("accepted"))).drop(
            "malformed"
        )
        rejected = validated.filter("NOT accepted").select(
            *lines.columns, "first_bad_line", "reason"
        )
        run_concurrently(
            spark,
            lambda: release.replace("gated_births", staged),
            lambda: write_quarantine(release, "gated_births", rejected),
        )
    return file_results


def audit_spliced_series(
    spark: SparkSession, data_dir: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Report overlaps, gaps and the level shift in each series split by a boundary change."""
    lines = Feeds(spark, data_dir)["birth_lines"]
    return audit_series_splices(
        lines, settings.old_series_suffix, settings.new_series_suffix
    )


def evolve_birth_columns(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Evolve the stored schema of the wide births table and report the columns each file added.

    The schema is stored as a table because it grows with the number of cities. To apply the same
    rule to an actual DataFrame, use `add_missing_columns`.
    """
    store = Store(spark, target)
    initial_columns = create_inline_table(
        spark, [(1, "time_id", "string")], "position long, name string, type string"
    )
    known_columns = store.read_or(_BIRTH_COLUMNS_TABLE, initial_columns)
    files = detect_new_columns(Feeds(spark, data_dir)["birth_lines"], known_columns)
    new_columns = files.selectExpr(
        "columns_after - array_size(added) AS before",
        "posexplode(added) AS (place, name)",
    ).selectExpr("before + place + 1 AS position", "name", "'int' AS type")
    store.replace(_BIRTH_COLUMNS_TABLE, known_columns.unionByName(new_columns))
    return files.select(
        "file_id",
        "names_given",
        array_size("added").cast("bigint").alias("columns_added"),
        array_join("added", ",").alias("added_names"),
        "columns_after",
    )


def _is_malformed(cell: Column) -> Column:
    return (cell != "") & to_integer(cell).isNull()


def _cast_birth_cells(raw_cells: DataFrame) -> DataFrame:
    return raw_cells.select(
        "file_id",
        "line_no",
        "column_no",
        "time_id",
        col("heading").alias("city"),
        to_integer("cell").alias("births_count"),
        _is_malformed(col("cell")).alias("malformed"),
    )
