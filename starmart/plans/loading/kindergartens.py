"""Load the childcare directory from delimited files into a raw string table, then a typed table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, ltrim, struct, when

from starmart.functions.text import column
from starmart.operators.columns import (
    drop_columns,
    require_columns,
    cast_columns,
    get_string_columns,
    nullify_empty_strings,
)
from starmart.operators.integrity import require_no_violations
from starmart.operators.profile import profile_columns
from starmart.operators.reshape import unpivot_wide
from starmart.plans.current import (
    normalize_phone,
    get_current_listings,
    parse_service_id,
)
from starmart.plans.placing import resolve_kindergarten_city_ids
from starmart.plans.publishing import (
    ValidationResult,
    enforce_constraints,
    write_quarantine,
)
from starmart.plans.star import (
    COUNT_COLUMNS,
    DIM_CITIES,
    ETHNICITY_COLUMNS,
    KINDERGARTENS,
    PHONE_COLUMNS,
)
from starmart.session import run_concurrently
from starmart.sources.feeds import Feeds
from starmart.sources.files import LINEAGE_COLUMNS, read_as_text
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Release, Store

log = logging.getLogger(__name__)

# The enrollment total often contradicts its breakdown by ethnicity, so neither is loaded.
_UNRELIABLE_COLUMNS = ("roll_date", "total", *ETHNICITY_COLUMNS)
# Target types for columns that are cast when they arrive as strings.
_COLUMN_TYPES = dict.fromkeys(COUNT_COLUMNS, "int") | {"listed_at": "timestamp_ntz"}
_UNPARSED_PREFIX = "unread_"

LOAD_LOG_TABLE = "kindergartens_load_log"


def land_directory(
    spark: SparkSession, folder: str, *, separator: str = ",", target: str | None = None
) -> DataFrame:
    """Ingest delimited files with an unknown schema into `directory_landing` as raw strings."""
    return Store(spark, target).replace(
        "directory_landing", read_as_text(spark, folder, separator)
    )


def validate_directory(directory: DataFrame, cities: DataFrame) -> ValidationResult:
    """Return one typed row per service with its city id, and reject listings without a numeric id.

    An unknown city or non-numeric count becomes null and the row is kept. The unparsed value is
    preserved in a column named `unread_<column>`.

    A first pass materializes the rejected listings and only the ids and city names of the rest.
    Cities are resolved on that projection, so full listings are shuffled only once, by service.
    """
    require_columns(
        directory, ["row_id", "ece_id", "add1_city", *PHONE_COLUMNS, *COUNT_COLUMNS]
    )
    listings = drop_columns(directory, _UNRELIABLE_COLUMNS).drop(*LINEAGE_COLUMNS)
    rejected_row = when(
        parse_service_id().isNull(), struct(*map(column, directory.columns))
    )
    projected = materialize(
        directory.select("ece_id", "row_id", "add1_city", rejected_row.alias("refused"))
    )
    latest = nullify_empty_strings(get_current_listings(projected.drop("refused")))
    city_ids = resolve_kindergarten_city_ids(latest, cities, census=projected).select(
        "ece_id", "city_id"
    )

    resolved = nullify_empty_strings(get_current_listings(listings)).join(
        city_ids, "ece_id"
    )
    string_columns = {name.lower() for name in get_string_columns(resolved)}
    cast_types = {
        name: dtype for name, dtype in _COLUMN_TYPES.items() if name in string_columns
    }
    raw_to_parsed = {"add1_city": "city_id"} | {name: name for name in cast_types}
    with_raw_values = resolved.withColumns(
        {name: normalize_phone(name) for name in PHONE_COLUMNS}
        | {_UNPARSED_PREFIX + raw_name: col(raw_name) for raw_name in raw_to_parsed}
    )
    unparsed_columns = {
        _UNPARSED_PREFIX
        + raw_name: when(isnull(parsed_name), col(_UNPARSED_PREFIX + raw_name))
        for raw_name, parsed_name in raw_to_parsed.items()
    }
    return ValidationResult(
        cast_columns(with_raw_values, cast_types, strict=False)
        .withColumns(unparsed_columns)
        .drop("add1_city"),
        projected.filter("refused IS NOT NULL").select(
            "refused.*", lit("bad_ece_id").alias("reason")
        ),
    )


def write_kindergartens(
    release: Release, directory: DataFrame, cities: DataFrame, strict: bool = False
) -> DataFrame:
    """Write `kindergartens`, quarantine listings without a valid id, and log unparsed values.

    In strict mode, an invalid id or a failed cast aborts the release.
    """
    cleaned, rejected = validate_directory(directory, cities)
    unparsed_columns = {
        c: c.removeprefix(_UNPARSED_PREFIX)
        for c in cleaned.columns
        if c.startswith(_UNPARSED_PREFIX)
    }
    cleaned = KINDERGARTENS.conform(cleaned)
    written, _ = run_concurrently(
        release.spark,
        lambda: release.replace(
            KINDERGARTENS.name, cleaned, side_columns=list(unparsed_columns)
        ),
        lambda: write_quarantine(release, KINDERGARTENS.name, rejected, strict),
    )
    unparsed_values = written.select("ece_id", *unparsed_columns).withColumnsRenamed(
        unparsed_columns
    )
    load_log = unpivot_wide(unparsed_values, ["ece_id"], "column_name", "value").filter(
        "value IS NOT NULL"
    )
    _, load_log = run_concurrently(
        release.spark,
        lambda: enforce_constraints(KINDERGARTENS, written, {"dim_cities": cities}),
        lambda: release.replace(LOAD_LOG_TABLE, load_log),
    )
    if strict:
        require_no_violations(
            load_log.filter("column_name <> 'add1_city'"),
            "directory values were rejected",
        )
    log.info(
        "unmatched cities and non-numeric counts are in %s below %s",
        LOAD_LOG_TABLE,
        release.root,
    )
    return written.drop(*unparsed_columns)


def rewrite_blanks_as_nulls(df: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Write a table with empty strings replaced by null, and report changes per string column."""
    string_columns = get_string_columns(df)
    written = store.replace(table_name, nullify_empty_strings(df))
    profile_before = profile_columns(
        df,
        string_columns,
        row_count=lambda _: count("*"),
        nulls_before=lambda value: count_if(value.isNull()),
        blanks_changed=lambda value: count_if(value == ""),
    )
    profile_after = profile_columns(
        written,
        string_columns,
        nulls_after=lambda value: count_if(value.isNull()),
        spaces_kept=lambda value: count_if(ltrim(value) == ""),
    )
    return profile_before.join(profile_after, "column_name")


def load_kindergartens(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the raw directory and load it into `kindergartens`, one typed row per service."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    cities = store.read_or(DIM_CITIES.name, feeds["cities_population"])
    with temporary_scratch(), store.release() as release:
        return write_kindergartens(
            release, feeds.as_landed("kindergartens"), cities, strict
        )


def blanks_to_null(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "kindergartens",
    target: str | None = None,
) -> DataFrame:
    """Rewrite a table with empty strings replaced by null, and count changes per string column."""
    df = Feeds(spark, data_dir).as_landed(table)
    return rewrite_blanks_as_nulls(df, Store(spark, target), f"{table}_without_blanks")
