"""Operators for merging a batch into a target table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions.text import column, quote_name
from starmart.operators.sizing import estimate_size_bytes, can_broadcast

# Broadcasting recomputes the batch several times, so it only pays off when the target table is at
# least this many times larger.
_SMALL_BATCH_RATIO = 100


def upsert_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    build_audit_columns: Callable[[Column, Column], dict[str, Column]],
    version: str | None = None,
) -> DataFrame:
    """Upsert a batch into the target table and append audit columns describing each row's outcome.

    Both inputs must have one row per non-null key, so the join cannot be skewed. A batch row is
    inserted or overwrites the target row, including with nulls. If a `version` column is given, it
    overwrites only when its version is higher. Columns missing from the batch keep their target
    value, and batch-only columns are dropped. `build_audit_columns` receives the target row and the
    batch row as structs, each null if absent.
    """
    old, new = col("_stored"), col("_batch")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_cols = [
            quote_name(col_name) for col_name in df.columns if col_name not in key
        ]
        return df.select(*key, struct(*value_cols).alias(name))

    should_replace = new.isNotNull()
    if version:
        should_replace &= old.isNull() | (new[version] > old[version])

    def merge_column(name: str) -> Column:
        if name in key:
            return col(name)
        if name not in batch_df.columns:
            return old[name].alias(name)
        return when(should_replace, new[name]).otherwise(old[name]).alias(name)

    audit_cols = [
        expr.alias(name) for name, expr in build_audit_columns(old, new).items()
    ]
    joined_df = _full_outer_join(
        pack_values(target_df, "_stored"), pack_values(batch_df, "_batch"), list(key)
    )
    return joined_df.select(*map(merge_column, target_df.columns), *audit_cols)


def classify_merge_action(old: Column, new: Column, untouched: str) -> Column:
    """Classify a row as `inserted`, `updated` or `unchanged`.

    Target rows that are missing from the batch get the label passed as `untouched`.
    """
    return (
        when(old.isNull(), "inserted")
        .when(new.isNull(), untouched)
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )


def find_changed_values(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the key and `column_name, old_value, new_value` (as strings) for each changed value."""
    value_cols = target_df.drop(*key).columns
    string_values = array(*(column(name).cast("string") for name in value_cols))
    old_df = target_df.select(*key, string_values.alias("old_value"))
    new_df = batch_df.select(*key, string_values.alias("new_value"))
    return find_differing_cells(old_df.join(new_df, list(key)), value_cols)


def find_differing_cells(pairs_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per index at which the `old_value` and `new_value` arrays differ.

    `column_names` supplies the `column_name` for each index. The comparison is null-safe.
    """
    cells = arrays_zip(
        lit(list(column_names)).alias("column_name"), "old_value", "new_value"
    )
    other_cols = pairs_df.drop("old_value", "new_value").columns
    return pairs_df.select(*other_cols, inline(cells)).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def _full_outer_join(
    target_df: DataFrame, batch_df: DataFrame, key: list[str]
) -> DataFrame:
    """Full outer join that, unlike Spark's, avoids shuffling a large table for a small batch."""
    if estimate_size_bytes(target_df) < _SMALL_BATCH_RATIO * estimate_size_bytes(
        batch_df
    ) or not can_broadcast(batch_df):
        return target_df.join(batch_df, key, "full")
    matched_keys_df = target_df.select(key).join(broadcast(batch_df), key, "left_semi")
    inserted_df = batch_df.join(broadcast(matched_keys_df), key, "left_anti")
    existing_df = target_df.join(broadcast(batch_df), key, "left")
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)
