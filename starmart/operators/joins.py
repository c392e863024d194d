"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    last,
    lit,
    nvl,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.sizing import can_broadcast, hot_keys, is_estimated_small
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize

# Maximum number of salts per key, which also caps the replication of its lookup rows.
MAX_SALTS = 4_096
# Maximum number of rows, of 64 bits each, in the bitmap that `join_sparse_lookup` broadcasts.
SIEVE_BLOCKS = 2**19


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    census: DataFrame | None = None,
    identity: Sequence[str] = (),
    by_hash: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with one row, or a small bounded number, per key.

    The lookup is broadcast if it is small enough. Otherwise the join keys are scanned for hot keys,
    including null, and each is salted in proportion to its row count. If `df` is expensive to
    compute, pass a `census` DataFrame with a similar key distribution to scan instead. The
    `identity` columns vary the salt within an input partition; without them, a key's rows in one
    partition share a salt. `by_hash` selects a shuffle hash join, which sorts neither side.
    """
    on = list(on)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep rows of its own, as a {how} join would")
    types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    if mismatched := [name for name in on if types[name] != lookup_types[name]]:
        raise TypeError(
            f"the join columns {mismatched} have different types on the two sides"
        )
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    # Spark may still auto-broadcast a side, as its size estimate ignores compression and explodes.
    must_shuffle = is_estimated_small(lookup) or (
        how == "inner" and is_estimated_small(df)
    )
    if skewed_keys := hot_keys(df.select(on) if census is None else census, on):
        df, lookup = _salt_join_inputs(df, lookup, on, skewed_keys, identity)
        on.append("_salt")
    if by_hash or must_shuffle:
        lookup = lookup.hint("shuffle_hash" if by_hash else "merge")
    return df.join(lookup, on, how).drop("_salt")


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, key: str, name: str, usual: tuple
) -> DataFrame:
    """Add the column `name` from a lookup of any size to wide rows, without shuffling most of them.

    `key` must be a non-null hash, and the lookup must have one row per key in `df`, with that key's
    row count in `_rows`. `usual` holds the two dominant values, most frequent first. Keys are hashed
    into a bounded number of buckets, and a broadcast bitmap identifies the buckets that contain
    only the first value or only the second. Only rows in the remaining buckets go through
    `join_lookup`. The result is exact: more bucket collisions only mean that more rows are joined.
    """
    block = pmod(shiftright(key, 6), lit(SIEVE_BLOCKS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key, lit(64)).cast("int")
    )
    bitmap_cols = {"_not_first": usual[0], "_not_second": usual[1]}
    aggs = (
        bit_or(when(~col(name).eqNullSafe(value), mask)).alias(alias)
        for alias, value in bitmap_cols.items()
    )
    bitmap = materialize(
        lookup.groupBy(block.alias("_block")).agg(*aggs).filter("_not_first <> 0")
    )
    not_first, not_second = (
        nvl(alias, lit(0)).bitwiseAND(mask) != 0 for alias in bitmap_cols
    )
    needs_join = not_first & not_second

    def with_bitmap(side: DataFrame) -> DataFrame:
        return side.withColumn("_block", block).join(
            broadcast(bitmap), "_block", "left"
        )

    value = when(not_first, usual[1]).otherwise(usual[0]).alias(name)
    resolved = with_bitmap(df).filter(~needs_join).select(*df.columns, value)
    residual_lookup = materialize(
        with_bitmap(lookup).filter(needs_join).select(key, name, "_rows")
    )
    if residual_lookup.isEmpty():
        return resolved
    unresolved = with_bitmap(df).filter(needs_join).select(df.columns)
    return resolved.unionByName(
        join_lookup(
            unresolved, residual_lookup.drop("_rows"), [key], census=residual_lookup
        )
    )


def with_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    aggs: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    This is a skew-resistant alternative to an unordered window. Groups that fail `having` and rows
    with a null in their key are dropped.
    """

    def aggregate_groups(source: DataFrame) -> DataFrame:
        groups = source.groupBy(*key).agg(*aggs)
        return groups if having is None else groups.filter(having)

    groups = aggregate_groups(df)
    if not is_estimated_small(groups):
        df = materialize(df)
        groups = materialize(aggregate_groups(df))
    return join_lookup(df, groups, key, "inner")


def join_as_of(
    df: DataFrame, history: DataFrame, key: Sequence[str], period_col: str
) -> DataFrame:
    """Join each row to the latest `history` row for its key at or before its period.

    Both sides must have at most one row per key and period, so the number of periods bounds each
    window partition. The sides are unioned and forward-filled, which avoids a range join.
    """
    value_cols = [name for name in history.columns if name not in (*key, period_col)]
    versions = history.select(*key, period_col, struct(*value_cols).alias("_known"))
    is_left_row = col("_known").isNull()
    window = Window.partitionBy(*key).orderBy(period_col, is_left_row)
    return (
        df.unionByName(versions, allowMissingColumns=True)
        .withColumn("_latest", last("_known", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )


def _salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    hot: dict[int, int],
    identity: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign a `_salt` to each row of `df` and replicate each lookup row for its key's salts."""
    salt_counts = [
        (key_hash, min(num_tasks, MAX_SALTS)) for key_hash, num_tasks in hot.items()
    ]
    salts = create_inline_table(
        df.sparkSession, salt_counts, "_hash bigint, _salts int"
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_hash", xxhash64(*on)).join(
            broadcast(salts), "_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    # Salting by input partition id spreads even identical rows and is stable across task retries.
    row_hash = F.hash(*identity).cast("bigint") if identity else 0
    salted = with_salt(df, pmod(spark_partition_id() + row_hash, num_salts).cast("int"))
    return salted, with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
