"""Scalable alternatives to ordered window functions that would bottleneck on a single task.

An unpartitioned window sends the whole table to one task, and a partitioned window does the same
with all rows of a hot key. These operators split the sort order into blocks, process each block
independently, and propagate only a per-block summary to the next block.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import join_lookup
from starmart.operators.sizing import compute_range_boundaries, hot_keys
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize

BLOCK_COLUMN = "_key_block"
# Maximum number of blocks for hot keys, which also caps the block summaries that one task merges.
MAX_BLOCKS = 10_000


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add a global running total of the integer `amount`. `order_by` must have no ties.

    Each range partition is a block. The partitions are materialized to keep block assignments
    stable, and one total per partition is collected to compute each block's starting offset.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks_df = materialize(partitioned_df)
    block_totals = sorted(blocks_df.groupBy("_block").agg(F.sum(amount)).collect())
    prefix_sums = accumulate((total or 0 for _, total in block_totals), initial=0)
    offsets = [(block, offset) for (block, _), offset in zip(block_totals, prefix_sums)]
    offsets_df = create_inline_table(
        df.sparkSession, offsets, "_block int, _before bigint"
    )
    block_running_total = F.sum(amount).over(
        Window.partitionBy("_block").orderBy(*order_by)
    )
    return (
        blocks_df.join(broadcast(offsets_df), "_block")
        .withColumn(output_col, col("_before") + coalesce(block_running_total, lit(0)))
        .drop("_block", "_before")
    )


def with_ranks(df: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """Add a global rank for each non-null measure: 1 plus the number of rows with a smaller value.

    All measures are ranked in one pass. Equal values are aggregated before sorting, so a large tie
    becomes one row. `key` must be unique. `df` is read several times, so it should be materialized.
    """
    values_df = df.select(
        key, posexplode(array(*measures.values())).alias("_measure", "_value")
    )
    group_cols = ["_measure", "_value"]
    counts_df = with_running_total(
        values_df.groupBy(*group_cols).count(), group_cols, col("count"), "_through"
    )
    # The running total includes every row once for each preceding measure.
    measure_offset = col("_measure").cast("bigint") * (
        df.count() if len(measures) > 1 else 0
    )
    ranks_df = counts_df.select(
        *group_cols,
        (col("_through") - col("count") - measure_offset + 1).alias("_rank"),
    )
    rank_cols = [
        F.max(when(col("_measure") == index, col("_rank"))).alias(name)
        for index, name in enumerate(measures)
    ]
    return df.join(
        join_lookup(values_df, ranks_df, group_cols, "inner")
        .groupBy(key)
        .agg(*rank_cols),
        key,
    )


def split_hot_keys(df: DataFrame, key: str, sort_value: Column) -> DataFrame:
    """Add `BLOCK_COLUMN` if any key is hot, for use by `with_previous` and `collapse_runs`.

    `sort_value` must be a non-null number that increases with the row order. Hot keys are bucketed
    by its quantiles, so blocks are balanced for any distribution. Other keys get a single block.
    """
    tasks_by_hash = hot_keys(df, [key])
    if not tasks_by_hash:
        return df
    is_hot = xxhash64(key).isin(list(tasks_by_hash))
    num_blocks = min(sum(tasks_by_hash.values()), MAX_BLOCKS)
    positioned_df = df.withColumn(
        "_position", when(is_hot, sort_value.cast("double")).otherwise(0)
    )
    boundaries = compute_range_boundaries(
        positioned_df.filter(is_hot), "_position", num_blocks
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol=BLOCK_COLUMN,
    )
    return (
        bucketizer.transform(positioned_df)
        .withColumn(BLOCK_COLUMN, col(BLOCK_COLUMN).cast("int"))
        .drop("_position")
    )


def with_previous(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Add the previous `order_col` value within each key, or null for the key's first row.

    `order_col` must be unique within a key. After `split_hot_keys`, each window partition holds
    either one block of a key or the first and last rows of that key's blocks.
    """
    if BLOCK_COLUMN not in df.columns:
        return df.withColumn(
            output_col, lag(order_col).over(Window.partitionBy(key).orderBy(order_col))
        )
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(order_col)
    prev_value = lag(order_col).over(block_window)
    next_value = lead(order_col).over(block_window)
    inner_block = when(
        prev_value.isNotNull() & next_value.isNotNull(), col(BLOCK_COLUMN)
    )
    boundary_window = Window.partitionBy(key, "_inner_block").orderBy(order_col)
    return (
        df.withColumns({output_col: prev_value, "_inner_block": inner_block})
        .withColumn(
            output_col, coalesce(output_col, lag(order_col).over(boundary_window))
        )
        .drop(BLOCK_COLUMN, "_inner_block")
    )


def collapse_runs(
    events_df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive events with equal state into one row with `version, valid_from, valid_to`.

    `time_col` must be unique within a key. After `split_hot_keys`, runs are detected within each
    block and then merged across block boundaries.
    """
    partition_cols = [key, BLOCK_COLUMN] if BLOCK_COLUMN in events_df.columns else [key]
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    runs_df = (
        events_df.select(
            *partition_cols,
            col(time_col).alias("valid_from"),
            struct(*state_cols).alias("_state"),
        )
        .withColumn("_repeats", col("_state").eqNullSafe(lag("_state").over(window)))
        .filter(~col("_repeats"))
        .withColumns(
            {
                "version": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
    )
    if BLOCK_COLUMN in partition_cols:
        runs_df = _merge_block_runs(runs_df, key)
    return runs_df.select(key, "version", "valid_from", "valid_to", "_state.*")


def _merge_block_runs(runs_df: DataFrame, key: str) -> DataFrame:
    """Merge per-block runs into per-key runs.

    A summary row per block records whether its first run continues from the previous block, its
    version offset, and the start of the first new run after the block.
    """
    block_window = Window.partitionBy(key, BLOCK_COLUMN)
    first_runs_df = runs_df.withColumns(
        {
            "_runs": count("*").over(block_window),
            "_last": max_by("_state", "version").over(block_window),
        }
    ).filter("version = 1")

    asc_window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    desc_window = Window.partitionBy(key).orderBy(desc(BLOCK_COLUMN))
    later_blocks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("_continues")
    first_new_run_start = when(is_continuation, col("valid_to")).otherwise(
        col("valid_from")
    )
    cumulative_runs = F.sum(col("_runs") - is_continuation.cast("int")).over(asc_window)
    block_summary_df = first_runs_df.withColumn(
        "_continues", col("_state").eqNullSafe(lag("_last").over(asc_window))
    ).select(
        key,
        BLOCK_COLUMN,
        is_continuation,
        (cumulative_runs - col("_runs")).cast("int").alias("_offset"),
        F.min(first_new_run_start).over(later_blocks_window).alias("_next"),
    )

    adjusted_cols = {
        "version": col("version") + col("_offset"),
        "valid_to": coalesce("valid_to", "_next"),
    }
    merged_df = runs_df.join(block_summary_df, [key, BLOCK_COLUMN]).filter(
        (col("version") > 1) | ~is_continuation
    )
    return merged_df.withColumns(adjusted_cols)
