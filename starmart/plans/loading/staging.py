"""Stage wide-format files in batches so that an interrupted load can resume."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from starmart.operators.joins import join_lookup
from starmart.operators.sizing import compute_range_boundaries
from starmart.plans.loading.wide_lines import Outline, explode_cells
from starmart.sources.feeds import Feeds
from starmart.sources.scratch import temporary_scratch
from starmart.sources.store import Store

CELLS, LEDGER = "birth_cells", "birth_file_ledger"
# Roughly the most work an interruption can lose. A file is never split across batches.
LINES_PER_BATCH = 100_000_000


class LoadCancelled(Exception):
    """Raised on cancellation. Committed batches are kept and the current one is discarded."""


def stage_files(
    lines: DataFrame,
    store: Store,
    lines_per_batch: int = LINES_PER_BATCH,
    should_stop: Callable[[int], bool] | None = None,
) -> None:
    """Stage the cells of every file not yet recorded in the ledger.

    Each batch commits its cells and ledger rows atomically, so an interruption never loses or
    duplicates a cell. `should_stop` is called between the two writes of each batch with the number
    of remaining batches.
    """
    staged_files = store.read(LEDGER).select("file_id") if LEDGER in store else None

    def filter_pending(df: DataFrame) -> DataFrame:
        if staged_files is None:
            return df
        return join_lookup(
            df, staged_files, ["file_id"], "left_anti", identity=["line_no"]
        )

    pending_lines = filter_pending(lines)
    line_count = pending_lines.count()
    if line_count == 0 and staged_files is not None:
        return
    batch_filters = _build_file_range_filters(
        pending_lines, math.ceil(line_count / lines_per_batch)
    )
    for batch_no, batch_filter in enumerate(batch_filters, start=1):
        batch = lines.filter(batch_filter)
        with temporary_scratch(), store.release() as release:
            lines_with_header = Outline.of(batch).attach(filter_pending(batch))
            release.append(
                CELLS,
                explode_cells(lines_with_header).withColumnRenamed("heading", "city"),
            )
            if should_stop and should_stop(len(batch_filters) - batch_no):
                raise LoadCancelled(
                    f"stopped in batch {batch_no} of {len(batch_filters)}"
                )
            release.append(LEDGER, _build_ledger_rows(lines_with_header))


def build_staging_report(store: Store) -> DataFrame:
    """Return the ledger joined with per-file cell counts from the staging table."""
    aggregates = count("*").alias("cells"), count_if(col("cell") == "").alias(
        "empty_cells"
    )
    cell_counts = store.read(CELLS).groupBy("file_id").agg(*aggregates)
    return store.read(LEDGER).join(cell_counts, "file_id", "left").fillna(0)


def stage_birth_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lines_per_batch: int = LINES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Stage births files not yet in the ledger in batches, and return per-file cell counts."""
    store = Store(spark, target)
    stage_files(Feeds(spark, data_dir)["birth_lines"], store, lines_per_batch)
    return build_staging_report(store)


def _build_file_range_filters(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Build `file_id` range filters that cover all ids with roughly equal line counts.

    The filters support predicate pushdown to the scan.
    """
    file_id = col("file_id")
    filters = []
    lower_bound_filter = lit(True)
    for boundary in compute_range_boundaries(lines, "file_id", num_ranges):
        upper_bound = lit(boundary).try_cast("bigint")
        filters.append(lower_bound_filter & (file_id <= upper_bound))
        lower_bound_filter = file_id > upper_bound
    return [*filters, lower_bound_filter]


def _build_ledger_rows(lines_with_header: DataFrame) -> DataFrame:
    is_data = col("line_no") > 1
    return lines_with_header.groupBy("file_id").agg(
        count_if(is_data).alias("data_lines"),
        count_if(is_data & ~col("fits")).alias("rejected_lines"),
    )
