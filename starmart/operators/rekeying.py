"""Validation of requests to change a table's keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from starmart.operators.columns import with_defaults
from starmart.operators.joins import join_lookup
from starmart.operators.reshape import union_with_source_label


def validate_rekey_requests(requests_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return `old_id, new_id, status` for each distinct request to change a key in `keys_df`.

    The status is `unknown` if the old key does not exist, `taken` if the new key already exists,
    `conflict` if another request has the same old or new key, and `applied` otherwise. All requests
    are validated against the table as it was before any change.
    """
    requests_df = requests_df.select("old_id", "new_id").distinct()
    ids_by_source = {
        "stored": keys_df.toDF("id"),
        "leaving": requests_df.selectExpr("old_id AS id"),
        "arriving": requests_df.selectExpr("new_id AS id"),
    }
    counts_df = count_rows_per_key(ids_by_source, "id")
    old_counts_df = counts_df.selectExpr(
        "id AS old_id", "stored > 0 AS old_exists", "leaving"
    )
    new_counts_df = counts_df.selectExpr(
        "id AS new_id", "stored > 0 AS new_exists", "arriving"
    )
    status = (
        when(~col("old_exists"), "unknown")
        .when(col("new_exists"), "taken")
        .when(greatest("leaving", "arriving") > 1, "conflict")
        .otherwise("applied")
    )
    enriched_df = join_lookup(
        join_lookup(requests_df, old_counts_df, ["old_id"]), new_counts_df, ["new_id"]
    )
    return enriched_df.select("old_id", "new_id", status.alias("status"))


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per non-null key, with a row count column for each table.

    If a table has a `_rows` column, it is used as the row weight.
    """
    weighted_tables = {
        label: with_defaults(df, {"_rows": 1}).select(key, "_rows")
        for label, df in tables.items()
    }
    count_cols = (
        F.sum(when(col("label") == label, col("_rows")).otherwise(0)).alias(label)
        for label in tables
    )
    return (
        union_with_source_label(weighted_tables, "label")
        .dropna(subset=key)
        .groupBy(key)
        .agg(*count_cols)
    )
