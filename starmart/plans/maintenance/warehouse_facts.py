"""Maintain the fact tables of a stored warehouse: merge feeds and load a new year.

Each job first builds the warehouse if its target has none. All tables are updated in one atomic
release after their keys are validated, so an interrupted run leaves the previous warehouse intact.
"""

import zlib
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.quarters import YearRange, is_in_year_range
from starmart.operators.calendar import build_calendar_extension
from starmart.operators.columns import nullify_empty_strings
from starmart.operators.latest import get_latest_per_key
from starmart.operators.merge import upsert_rows
from starmart.operators.reshape import union_with_source_label
from starmart.operators.table_spec import TableSpec
from starmart.plans.current import CHANGE_ORDER, get_rejected_changes, get_valid_changes
from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.births import screen_birth_lines
from starmart.plans.loading.earnings import screen_earnings_lines
from starmart.plans.loading.warehouse import DEFAULT_NAMESPACE, get_or_create_warehouse
from starmart.plans.placing import (
    resolve_birth_city_ids,
    resolve_earnings_city_ids,
    resolve_kindergarten_city_ids,
)
from starmart.plans.publishing import (
    ValidationResult,
    enforce_constraints,
    write_quarantine,
    write_and_validate,
)
from starmart.plans.reports.views import create_report_views, read_headline_metrics
from starmart.plans.star import (
    BIRTHS,
    DIM_CITIES,
    DIM_TIMES,
    EARNINGS,
    KINDERGARTENS,
    TABLES,
)
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import Feeds, Tables
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store


def validate_fact_rows(
    spec: TableSpec, fact_rows: DataFrame, dimensions: Dimensions
) -> ValidationResult:
    """Keep the latest births or earnings row per key, rejecting unknown quarters and null keys."""
    reason = when(~dimensions.has_quarter("time_id"), "bad_time")
    for key_col in spec.key:
        reason = reason.when(
            col(key_col).isNull(), f"unknown_{key_col.removesuffix('_id')}"
        )
    flagged = materialize(fact_rows.withColumn("reason", reason))
    latest = get_latest_per_key(flagged.filter("reason IS NULL"), spec.key, ["row_id"])
    return ValidationResult(spec.conform(latest), flagged.filter("reason IS NOT NULL"))


def merge_feeds(store: Store, feeds: Tables, settings: Settings) -> None:
    """Merge `births`, `earnings` and `kindergarten_changes` into the warehouse fact tables.

    A feed row overwrites the measures for its key, even with nulls, or is inserted if the key is
    new. Invalid rows are written to `<fact>_feed_quarantine`. The merge is idempotent.
    """
    dimensions = Dimensions.of(store, store.read(DIM_CITIES.name), settings.calendar)

    def merge_fact(
        spec: TableSpec, batch: ValidationResult, is_delete=lambda row: lit(False)
    ) -> None:
        merged = upsert_rows(
            store.read(spec.name),
            batch.accepted,
            spec.key,
            lambda _, new: {"_ends": is_delete(new)},
        )
        remaining = merged.filter("_ends IS NOT TRUE").drop("_ends")
        write_and_validate(release, spec, remaining, dimensions.tables)
        write_quarantine(release, f"{spec.name}_feed", batch.rejected)

    def merge_births() -> None:
        with_city_ids = resolve_birth_city_ids(feeds["births"], dimensions.cities)
        merge_fact(BIRTHS, validate_fact_rows(BIRTHS, with_city_ids, dimensions))

    def merge_earnings() -> None:
        with_gender_ids = feeds["earnings"].withColumn(
            "gender_id", dimensions.gender_id("sex")
        )
        with_city_ids = resolve_earnings_city_ids(
            with_gender_ids, dimensions.cities, settings.home_country
        )
        merge_fact(EARNINGS, validate_fact_rows(EARNINGS, with_city_ids, dimensions))

    def merge_directory() -> None:
        changes = feeds["kindergarten_changes"]
        latest = nullify_empty_strings(
            get_latest_per_key(get_valid_changes(changes), ["ece_id"], CHANGE_ORDER)
        )
        with_city_ids = resolve_kindergarten_city_ids(
            latest, dimensions.cities, census=changes
        )
        updates = with_city_ids.select("ece_id", "is_open", "city_id", "all_children")
        merge_fact(
            KINDERGARTENS,
            ValidationResult(updates, get_rejected_changes(changes)),
            lambda row: ~row["is_open"],
        )

    with temporary_scratch(), store.release() as release:
        run_concurrently(store.spark, merge_births, merge_earnings, merge_directory)


def load_new_year(
    store: Store, feeds: Tables, year: int, settings: Settings
) -> DataFrame:
    """Add a year to the stored calendar, load its births and earnings, and return all new rows.

    Fails if the calendar already contains the year. Rows for earlier quarters are unchanged, and
    each quarantine table is overwritten with the rows still rejected under the extended calendar.
    """
    years = YearRange(year, year)

    def load_fact(spec: TableSpec, validate_lines, lines: DataFrame) -> DataFrame:
        accepted, rejected = validate_lines(lines, dimensions, settings)
        appended = release.append(
            spec.name, spec.conform(accepted.filter(is_in_year_range("time_id", years)))
        )
        enforce_constraints(spec, release.read(spec.name), dimensions.tables)
        write_quarantine(release, spec.name, rejected)
        return appended

    with temporary_scratch(), store.release() as release:
        new_quarters = release.append(
            DIM_TIMES.name, build_calendar_extension(store.read(DIM_TIMES.name), years)
        )
        enforce_constraints(DIM_TIMES, release.read(DIM_TIMES.name))
        dimensions = Dimensions.of(
            release, store.read(DIM_CITIES.name), settings.calendar
        )
        births, earnings = run_concurrently(
            store.spark,
            partial(load_fact, BIRTHS, screen_birth_lines, feeds["birth_lines"]),
            partial(
                load_fact, EARNINGS, screen_earnings_lines, feeds["earnings_lines"]
            ),
        )
    new_rows = {
        DIM_TIMES.name: new_quarters.select("time_id"),
        BIRTHS.name: births,
        EARNINGS.name: earnings,
    }
    labelled = (df.withColumn("table_name", lit(name)) for name, df in new_rows.items())
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).select(
        "table_name",
        "time_id",
        "city_id",
        "gender_id",
        "births_count",
        "ordinary_time_weekly",
        "overtime_weekly",
    )


def diff_headline_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `read_headline_metrics` snapshots, returning old and new values and a status."""

    def get_side_value(side: str, value: Column) -> Column:
        return F.max(when(col("side") == side, value))

    old = get_side_value("before", col("figure"))
    new = get_side_value("after", col("figure"))
    status = (
        when(get_side_value("before", lit(True)).isNull(), "added")
        .when(get_side_value("after", lit(True)).isNull(), "removed")
        .when(old.eqNullSafe(new), "same")
        .otherwise("changed")
    )
    return (
        union_with_source_label({"before": before, "after": after}, "side")
        .groupBy("view_name", "city", "country", "time_id")
        .agg(old.alias("old_figure"), new.alias("new_figure"), status.alias("status"))
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    namespace: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge births, earnings and directory changes into the warehouse; return a diff of its views.

    By default, views are read from the warehouse's existing namespace. If it has none, a namespace
    is derived from the store's root path.
    """
    feeds = Feeds(spark, data_dir)
    store = get_or_create_warehouse(feeds, target, settings)
    fallback_namespace = f"{DEFAULT_NAMESPACE}_{zlib.crc32(store.root.encode()):08x}"
    namespace = namespace or store.namespace(BIRTHS.name) or fallback_namespace
    if namespace == store.namespace(BIRTHS.name):
        store.update_catalog()
    else:
        with store.release() as release:
            for spec in TABLES:
                release.expose(spec.name, namespace)
    create_report_views(spark, namespace, settings)
    before = materialize(read_headline_metrics(spark, namespace))
    merge_feeds(store, feeds, settings)
    return store.replace(
        "view_changes",
        diff_headline_metrics(before, read_headline_metrics(spark, namespace)),
    )


def roll_warehouse_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Add a calendar year (`last_year + 1` by default) and load its births and earnings."""
    feeds = Feeds(spark, data_dir)
    store = get_or_create_warehouse(feeds, target, settings)
    return load_new_year(
        store, feeds, settings.last_year + 1 if year is None else year, settings
    )
