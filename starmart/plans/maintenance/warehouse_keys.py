"""Key changes for a stored warehouse, with ON UPDATE CASCADE and ON DELETE RESTRICT semantics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starmart.operators.columns import parse_column_types, cast_columns
from starmart.operators.integrity import require_no_violations, remap_ids
from starmart.operators.joins import join_lookup
from starmart.operators.rekeying import count_rows_per_key, validate_rekey_requests
from starmart.operators.reshape import union_with_source_label
from starmart.operators.table_spec import TableSpec
from starmart.plans.loading.warehouse import (
    get_or_create_warehouse,
    read_warehouse_tables,
)
from starmart.plans.publishing import enforce_constraints, write_and_validate
from starmart.plans.star import (
    DIM_CITIES,
    DIM_GENDER,
    DIM_TIMES,
    DIMENSIONS,
    FACTS,
    ROW_COUNT_COLUMNS,
)
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store

KEY_CHANGES_TABLE = "key_changes"


def apply_key_changes(
    store: Store, requests: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Apply each dimension's requests (`op, old_id, new_id`) in one release and return a report.

    All rekeys accepted by `validate_rekey_requests` are applied simultaneously. Deletes are then
    evaluated against the result: a key is `deleted` unless it is `unknown` or `blocked` by a fact
    reference. The report counts the rows in each updated fact table that reference the new key for
    an applied request, or the old key otherwise. In strict mode, any rejected request aborts the
    release.
    """
    spark = store.spark
    tables = read_warehouse_tables(store)
    requested_dimensions = [spec for spec in DIMENSIONS if spec.name in requests]

    def run_per_table(specs: list[TableSpec], func) -> dict[str, DataFrame]:
        results = run_concurrently(spark, *(partial(func, spec) for spec in specs))
        return {spec.name: result for spec, result in zip(specs, results)}

    def validate_rekeys(dimension: TableSpec) -> DataFrame:
        rekey_requests = (
            requests[dimension.name]
            .filter("op = 'rekey'")
            .dropna(subset=["old_id", "new_id"])
        )
        return materialize(
            validate_rekey_requests(
                rekey_requests, tables[dimension.name].select(*dimension.key)
            )
        )

    def apply_rekeys(df: DataFrame, key_column: str, dimension_name: str) -> DataFrame:
        if dimension_name not in rekeys:
            return df
        return remap_ids(
            df, key_column, rekeys[dimension_name].filter("status = 'applied'"), "_new"
        ).drop("_new")

    def cascade_rekeys(fact: TableSpec) -> DataFrame:
        df = tables[fact.name]
        for foreign_key, parent, _ in fact.foreign_keys:
            df = apply_rekeys(df, foreign_key, parent)
        return release.replace(fact.name, fact.conform(df))

    def update_dimension(dimension: TableSpec) -> DataFrame:
        name, (key,) = dimension.name, dimension.key
        df = apply_rekeys(tables[name], key, name)
        report = materialize(
            _build_key_change_report(
                requests[name],
                rekeys[name],
                df.select(key),
                _count_key_references(dimension, facts),
            )
        )
        deleted_keys = report.filter("status = 'deleted'").select(
            col("old_id").alias(key)
        )
        write_and_validate(release, dimension, df.join(deleted_keys, key, "left_anti"))
        key_exprs = ["string(old_id) AS old_key", "string(new_id) AS new_key"]
        return report.selectExpr(
            "op", *key_exprs, "status", *ROW_COUNT_COLUMNS.values()
        )

    with temporary_scratch(), store.release() as release:
        rekeys = run_per_table(requested_dimensions, validate_rekeys)
        facts = run_per_table(list(FACTS), cascade_rekeys)
        reports = union_with_source_label(
            run_per_table(requested_dimensions, update_dimension), "dimension"
        )
        report = release.replace(KEY_CHANGES_TABLE, reports)
        if strict:
            require_no_violations(
                report.filter("status NOT IN ('applied', 'deleted')"),
                "requests were refused",
            )
        parents = {spec.name: release.read(spec.name) for spec in DIMENSIONS}
        run_per_table(
            list(FACTS),
            lambda fact: enforce_constraints(fact, facts[fact.name], parents),
        )
    return report


def change_warehouse_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    quarters: str = "",
    genders: str = "",
    target: str | None = None,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rekey or delete cities, quarters and genders while preserving referential integrity.

    City requests come from the `city_changes` feed. `quarters` and `genders` are comma-separated
    lists of `old=new` (rekey) or `old` (delete). If the target has no warehouse, one is built first.
    """
    feeds = Feeds(spark, data_dir)
    requests = {
        DIM_CITIES.name: feeds["city_changes"],
        DIM_TIMES.name: _build_requests_df(spark, quarters, DIM_TIMES),
        DIM_GENDER.name: _build_requests_df(spark, genders, DIM_GENDER),
    }
    return apply_key_changes(
        get_or_create_warehouse(feeds, target, settings), requests, strict
    )


def _build_requests_df(
    spark: SparkSession, requests_csv: str, dimension: TableSpec
) -> DataFrame:
    parts = [request.partition("=") for request in requests_csv.split(",") if request]
    rows = [
        ("rekey", old, new) if separator else ("delete", old, None)
        for old, separator, new in parts
    ]
    dtype = parse_column_types(dimension.schema)[dimension.key[0]]
    raw_df = create_inline_table(spark, rows, "op string, old_id string, new_id string")
    return cast_columns(raw_df, {"old_id": dtype, "new_id": dtype})


def _count_key_references(
    dimension: TableSpec, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows in each fact table for every referenced dimension key (column `held`)."""
    references = {
        ROW_COUNT_COLUMNS[fact.name]: facts[fact.name].select(
            col(foreign_key).alias("held")
        )
        for fact in FACTS
        for foreign_key, parent, _ in fact.foreign_keys
        if parent == dimension.name
    }
    missing_count_columns = ROW_COUNT_COLUMNS.values() - references.keys()
    counts = count_rows_per_key(references, "held").withColumn("is_used", lit(True))
    return counts.withColumns(
        dict.fromkeys(missing_count_columns, lit(0).cast("bigint"))
    )


def _build_key_change_report(
    requests: DataFrame, rekeys: DataFrame, keys: DataFrame, reference_counts: DataFrame
) -> DataFrame:
    """Combine validated rekeys with deletes checked against the updated `keys` and their references."""
    deletes = (
        requests.filter("op = 'delete' AND old_id IS NOT NULL")
        .select("op", "old_id")
        .distinct()
        .join(keys.toDF("old_id").withColumn("is_known", lit(True)), "old_id", "left")
    )
    changes = rekeys.withColumn("op", lit("rekey")).unionByName(
        deletes, allowMissingColumns=True
    )
    effective_key = when(col("status") == "applied", col("new_id")).otherwise(
        col("old_id")
    )
    delete_status = (
        when(col("is_known").isNull(), "unknown")
        .when(col("is_used"), "blocked")
        .otherwise("deleted")
    )
    return (
        join_lookup(
            changes.withColumn("held", effective_key), reference_counts, ["held"]
        )
        .withColumn("status", coalesce("status", delete_status))
        .fillna(0, subset=list(ROW_COUNT_COLUMNS.values()))
    )
