"""Fail-fast loads for files that are expected to be clean: the first bad value fails the job.

No rows are filtered out or quarantined, so these loads use Spark's built-in parsers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from starmart.operators.calendar import quarter_calendar
from starmart.operators.columns import (
    drop_columns,
    rename_columns,
    cast_columns,
    with_defaults,
)
from starmart.operators.reshape import coalesce_columns, unpivot_json, unpivot_wide
from starmart.plans.current import QUARTER_COLUMNS, SERIES_KEY
from starmart.plans.placing import resolve_birth_city_ids
from starmart.plans.publishing import write_and_validate
from starmart.plans.star import BIRTHS, GAZETTEER
from starmart.settings import Settings
from starmart.sources.files import read_typed, read_wide
from starmart.sources.store import Store


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read semicolon-delimited gazetteer files, mapping fields to the schema by position."""
    return read_typed(spark, path, GAZETTEER.schema, ";", multiline=True)


def unpivot_birth_panel(panel: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot a table of `time_id` and city columns to one row per cell, splicing split series."""
    old_suffix = settings.old_series_suffix
    new_suffix = settings.new_series_suffix
    columns_by_city: dict[str, list[str]] = {}
    for name in sorted(panel.columns, key=lambda name: name.endswith(new_suffix)):
        columns_by_city.setdefault(
            name.removesuffix(old_suffix).removesuffix(new_suffix), []
        ).append(name)
    for name, columns in columns_by_city.items():
        if columns != [name]:
            panel = coalesce_columns(panel, columns, into=name)
    cells = unpivot_wide(panel, ["time_id"], "city", "births_count")
    return with_defaults(cells, {"country": settings.home_country})


def explode_birth_documents(documents: DataFrame, settings: Settings) -> DataFrame:
    """Explode the JSON `document` column (`time_id` plus city counts) to one row per count."""
    cells = unpivot_json(documents, "document", "time_id", "city", "births_count")
    return with_defaults(
        cast_columns(cells, {"births_count": "int"}), {"country": settings.home_country}
    )


def copy_gazetteer(
    spark: SparkSession, path: str, *, target: str | None = None
) -> DataFrame:
    """Copy semicolon-delimited gazetteer files into the typed `gazetteer` table by position."""
    with Store(spark, target).release() as release:
        return write_and_validate(release, GAZETTEER, read_gazetteer(spark, path))


def copy_birth_panel(
    spark: SparkSession, path: str, target: str, *, settings: Settings = Settings()
) -> DataFrame:
    """Copy wide births files that share one header into `births`.

    City ids are resolved against the target's `gazetteer` table.
    """
    store = Store(spark, target)
    cities = store.read(GAZETTEER.name)
    unpivoted = unpivot_birth_panel(read_wide(spark, path, "time_id string"), settings)
    resolved = resolve_birth_city_ids(unpivoted, cities, on_missing="error")
    parent_tables = {
        "dim_times": quarter_calendar(spark, settings.calendar),
        "dim_cities": cities,
    }
    with store.release() as release:
        return write_and_validate(release, BIRTHS, resolved, parent_tables)


def read_quarter_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files in the `pivot_births_by_quarter` layout as one row per city and quarter."""
    key_schema = "city string, country string, calendar_year int"
    exported = read_wide(spark, path, key_schema, "bigint", multiline=True)
    yearly_rows = drop_columns(exported, ["births", "peak_quarter"])
    renamed = rename_columns(
        yearly_rows, {name: name.upper() for name in QUARTER_COLUMNS}
    )
    cells = unpivot_wide(
        renamed, [*SERIES_KEY, "calendar_year"], "quarter", "births_count"
    )
    time_id = format_string("%04d%s", "calendar_year", "quarter")
    return cells.select(
        *SERIES_KEY, time_id.alias("time_id"), col("births_count").cast("int")
    )
