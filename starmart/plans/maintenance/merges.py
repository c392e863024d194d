"""Merge incremental batches into stored tables.

Each job merges into the table in `target`, initializing it from the staged feed if it does not
exist. Merges are idempotent, and each is published atomically with its quarantine table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from starmart.functions.quarters import (
    ALL_YEARS,
    QUARTERS,
    YearRange,
    is_in_year_range,
    extract_year,
)
from starmart.operators.merge import classify_merge_action, upsert_rows
from starmart.plans.current import (
    SERIES_KEY,
    current_births,
    get_current_earnings,
    is_valid_birth_record,
    yearly_births,
)
from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.cities import validate_city_lines
from starmart.plans.loading.earnings import screen_earnings_lines
from starmart.plans.placing import GROUPED_LOOKUP_OPTIONS, resolve_earnings_city_ids
from starmart.plans.publishing import ValidationResult, publish_merge
from starmart.plans.star import DIM_CITIES, EARNINGS
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import temporary_scratch
from starmart.sources.store import Store

NAMED_BIRTHS = "births_by_name"
YEARLY_BIRTHS = "yearly_births"

_BIRTH_KEY = (*SERIES_KEY, "time_id")
_YEAR_KEY = (*SERIES_KEY, "calendar_year")


def merge_births(store: Store, batch: DataFrame, rejected: DataFrame) -> DataFrame:
    """Upsert births into `births_by_name`; only a higher `row_id` overwrites a stored row."""

    def build_audit_columns(old: Column, new: Column) -> dict[str, Column]:
        is_newer = new["row_id"] > old["row_id"]
        action = (
            when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
        )
        return {"action": action, "previous_count": when(is_newer, old["births_count"])}

    existing = store.read(NAMED_BIRTHS)
    latest = current_births(batch, ALL_YEARS)
    merged = upsert_rows(
        existing, latest, _BIRTH_KEY, build_audit_columns, version="row_id"
    )
    return publish_merge(store, NAMED_BIRTHS, ValidationResult(merged, rejected))


def merge_earnings(store: Store, batch: ValidationResult) -> DataFrame:
    """Upsert validated earnings lines into `earnings`; an incoming row overwrites both amounts."""
    merged = upsert_rows(
        store.read(EARNINGS.name),
        EARNINGS.conform(batch.accepted),
        EARNINGS.key,
        lambda old, new: {"action": classify_merge_action(old, new, untouched="kept")},
    )
    return publish_merge(
        store, EARNINGS.name, ValidationResult(merged, batch.rejected), EARNINGS.key
    )


def merge_cities(store: Store, batch: ValidationResult) -> DataFrame:
    """Upsert validated gazetteer lines into `dim_cities`, reporting which attributes changed."""
    existing = store.read(DIM_CITIES.name)
    attribute_cols = existing.drop(*DIM_CITIES.key, *DIM_CITIES.generated).columns

    def build_audit_columns(old: Column, new: Column) -> dict[str, Column]:
        action = classify_merge_action(old, new, untouched="absent")
        changed_names = (
            when(~old[name].eqNullSafe(new[name]), name) for name in attribute_cols
        )
        changed_columns = when(action == "updated", concat_ws(",", *changed_names))
        return {"action": action, "changed_columns": changed_columns}

    merged = upsert_rows(
        existing,
        DIM_CITIES.conform(batch.accepted),
        DIM_CITIES.key,
        build_audit_columns,
    )
    return publish_merge(
        store, DIM_CITIES.name, ValidationResult(merged, batch.rejected)
    )


def compute_yearly_totals(births: DataFrame, years: YearRange) -> DataFrame:
    """Return total births per city, country and year, excluding null totals."""
    return (
        yearly_births(births, years)
        .filter("births IS NOT NULL")
        .select(*_YEAR_KEY, "births")
    )


def refresh_totals(
    store: Store, births: DataFrame, is_new: Column, years: YearRange
) -> DataFrame:
    """Overwrite the `yearly_births` partitions affected by new rows; return the changed totals."""
    new_records = births.filter(is_new & is_valid_birth_record(years))
    # Safe to collect: there is at most one row per calendar year.
    affected_years = [
        year
        for (year,) in new_records.select(extract_year("time_id")).distinct().collect()
    ]
    time_ids = [
        f"{year:04d}Q{quarter}" for year in affected_years for quarter in QUARTERS
    ]
    old_totals = store.read(YEARLY_BIRTHS).filter(
        col("calendar_year").isin(affected_years)
    )
    recomputed = compute_yearly_totals(
        births.filter(col("time_id").isin(time_ids)), years
    )
    with store.release() as release:
        new_totals = release.replace_partitions(
            YEARLY_BIRTHS, recomputed, affected_years
        )
    return (
        old_totals.withColumnRenamed("births", "old_births")
        .join(
            new_totals.withColumnRenamed("births", "new_births"),
            list(_YEAR_KEY),
            "full",
        )
        .filter("old_births IS DISTINCT FROM new_births")
    )


def upsert_births(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2020-07-01",
    target: str | None = None,
) -> DataFrame:
    """Upsert births published on or after `since`, keeping the latest record for each key."""
    births = Feeds(spark, data_dir)["births"]
    store = Store(spark, target)
    is_new = _is_published_since(since)
    store.read_or_create(
        NAMED_BIRTHS, lambda: current_births(births.filter(~is_new), ALL_YEARS)
    )
    reason = when(is_in_year_range("time_id"), "missing_name").otherwise("bad_time")
    rejected = births.filter(~is_valid_birth_record().eqNullSafe(True)).withColumn(
        "reason", reason
    )
    merged = merge_births(store, births.filter(is_new), rejected)
    return merged.select(
        *_BIRTH_KEY, "row_id", "births_count", "action", "previous_count"
    )


def upsert_earnings(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert earnings files into the fact table, labelling rows as new, changed or unchanged."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    dimensions = Dimensions.of(store, feeds["cities_population"], settings.calendar)

    def build_initial_earnings() -> DataFrame:
        latest = get_current_earnings(feeds["earnings"], settings.calendar)
        with_city_ids = resolve_earnings_city_ids(
            latest, dimensions.cities, settings.home_country, **GROUPED_LOOKUP_OPTIONS
        )
        return EARNINGS.conform(with_city_ids)

    store.read_or_create(EARNINGS.name, build_initial_earnings)
    with temporary_scratch():
        batch = screen_earnings_lines(feeds["earnings_lines"], dimensions, settings)
        return merge_earnings(store, batch)


def merge_city_release(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge a new gazetteer release into the city dimension, and report the changes per city."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    store.read_or_create(
        DIM_CITIES.name, lambda: DIM_CITIES.conform(feeds["cities_population"])
    )
    with temporary_scratch():
        merged = merge_cities(store, validate_city_lines(feeds["city_lines"]))
    return merged.select("id", "action", "changed_columns", "city_country")


def refresh_yearly_births(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2021-04-01",
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally refresh the stored yearly totals with births published on or after `since`."""
    births = Feeds(spark, data_dir)["births"]
    store = Store(spark, target)
    is_new = _is_published_since(since)
    years = settings.calendar
    store.read_or_create(
        YEARLY_BIRTHS,
        lambda: compute_yearly_totals(births.filter(~is_new), years),
        "calendar_year",
    )
    return refresh_totals(store, births, is_new, years)


def _is_published_since(cutoff: str) -> Column:
    return col("published_at") >= lit(cutoff).cast("timestamp_ntz")
