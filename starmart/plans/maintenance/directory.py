"""Update the stored kindergarten directory and track its change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, first, when

from starmart.functions.text import quote_name
from starmart.operators.columns import (
    get_string_columns,
    update_where,
    nullify_empty_strings,
)
from starmart.operators.joins import join_lookup
from starmart.operators.latest import get_latest_per_key
from starmart.operators.merge import find_differing_cells, upsert_rows
from starmart.operators.ordering import collapse_runs, split_hot_keys, with_previous
from starmart.plans.current import (
    CHANGE_ORDER,
    normalize_phone,
    get_current_kindergartens,
    filter_valid_service_ids,
    build_service_events,
    get_rejected_changes,
    get_valid_changes,
)
from starmart.plans.publishing import ValidationResult, publish_merge
from starmart.plans.star import PHONE_COLUMNS
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

DIRECTORY = "directory"
LISTINGS = "directory_listings"


def merge_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Apply each service's latest change to `directory`; return its rows with the `action` taken."""

    def build_audit_columns(old: Column, new: Column) -> dict[str, Column]:
        action = when(new.isNull(), "kept").when(~new["is_open"], "closed")
        return {"action": action.when(old.isNull(), "inserted").otherwise("updated")}

    latest_changes = get_latest_per_key(
        get_valid_changes(changes), ["ece_id"], CHANGE_ORDER
    )
    merged = upsert_rows(
        store.read(DIRECTORY),
        nullify_empty_strings(latest_changes),
        ["ece_id"],
        build_audit_columns,
    )
    open_services = merged.filter("action <> 'closed'")
    return publish_merge(
        store, DIRECTORY, ValidationResult(open_services, get_rejected_changes(changes))
    )


def build_service_history(directory: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each service's open state, city and capacity.

    For events with the same timestamp, a change takes precedence over a listing, and then the
    highest sequence number wins.
    """
    epoch_seconds = expr("happened_at - TIMESTAMP_NTZ '1970-01-01'").cast(
        "decimal(24,6)"
    )
    events = split_hot_keys(
        build_service_events(directory, changes), "ece_id", epoch_seconds
    )
    deduplicated = get_latest_per_key(
        events, ["ece_id", "happened_at"], ["is_change", "sequence"]
    )
    return collapse_runs(
        deduplicated, "ece_id", "happened_at", ["is_open", "city_name", "capacity"]
    )


def detect_field_changes(directory: DataFrame) -> DataFrame:
    """Return one row per string field that differs between consecutive listings of a service.

    Listings are paired using only their ids, so string values are shuffled only for paired rows.
    """
    listings = filter_valid_service_ids(directory)
    string_cols = get_string_columns(listings)
    ids = split_hot_keys(
        listings.select("ece_id", "row_id"), "ece_id", col("row_id")
    ).distinct()
    pairs = with_previous(ids, "ece_id", "row_id", "earlier").filter(
        "earlier IS NOT NULL"
    )
    pair_members = materialize(
        pairs.selectExpr(
            "row_id AS later", "earlier", "explode(array(earlier, row_id)) AS row_id"
        )
    )
    field_values = listings.select(
        "ece_id", "row_id", array(*map(quote_name, string_cols)).alias("texts")
    )

    def get_field_values(id_col: str) -> Column:
        return first(when(col("row_id") == col(id_col), col("texts")), ignorenulls=True)

    paired_values = (
        join_lookup(field_values, pair_members, ["row_id"], "inner")
        .groupBy("later", "earlier", "ece_id")
        .agg(
            get_field_values("earlier").alias("old_value"),
            get_field_values("later").alias("new_value"),
        )
        .withColumnsRenamed({"later": "row_id", "earlier": "previous_row_id"})
    )
    changes = nullify_empty_strings(find_differing_cells(paired_values, string_cols))
    return changes.filter("coalesce(old_value, new_value) IS NOT NULL").select(
        "row_id", "column_name", "ece_id", "previous_row_id", "old_value", "new_value"
    )


def normalize_phone_numbers(store: Store) -> DataFrame:
    """Remove dashes and spaces from phone numbers in `directory_listings`; return changed rows."""
    normalized = {name: normalize_phone(name) for name in PHONE_COLUMNS}
    is_changed = array(*normalized.values()) != array(*PHONE_COLUMNS)
    flagged = store.read(LISTINGS).withColumn("changed", is_changed)
    updated = update_where(flagged, normalized, col("changed"))
    with store.release() as release:
        written = release.replace(LISTINGS, updated, side_columns=["changed"])
    return written.filter("changed").drop("changed")


def apply_directory_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply openings, updates and closures to the stored directory in event-time order."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    store.read_or_create(
        DIRECTORY,
        lambda: nullify_empty_strings(
            get_current_kindergartens(feeds["kindergartens"])
        ),
    )
    merged = merge_changes(store, feeds["kindergarten_changes"])
    return merged.select("ece_id", "add1_city", "all_children", "action")


def kindergarten_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write each kindergarten's history of open state, city and capacity, with validity periods."""
    feeds = Feeds(spark, data_dir)
    history = build_service_history(
        feeds["kindergartens"], feeds["kindergarten_changes"]
    )
    return Store(spark, target).replace("kindergarten_history", history)


def directory_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of field changes between consecutive listings of each kindergarten."""
    return detect_field_changes(Feeds(spark, data_dir).as_landed("kindergartens"))


def rewrite_phone_numbers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Remove separators from the stored phone and fax numbers, and return the changed listings."""
    store = Store(spark, target)
    store.read_or_create(
        LISTINGS, lambda: Feeds(spark, data_dir).as_landed("kindergartens")
    )
    return (
        normalize_phone_numbers(store)
        .select("row_id", "ece_id", *PHONE_COLUMNS)
        .distinct()
    )
