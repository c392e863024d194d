"""Size and skew estimates for choosing an execution strategy. The choice never affects results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, xxhash64
from pyspark.sql.types import NumericType

# A key is hot if it has more rows than this, the most that a single task should process.
HOT_KEY_ROWS = 50_000
# Only this many of the hottest keys are reported. Any other holds too small a share to matter.
MAX_HOT_KEYS = 10_000
# Maximum decoded size of a broadcast table, unless the session's threshold is higher.
MAX_BROADCAST_BYTES = 128 * 2**20
# Skip measuring a table if exceeding that limit would require a higher compression ratio than this.
MAX_COMPRESSION_RATIO = 256


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is derived from file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_decoded_bytes(df: DataFrame) -> int:
    """Measure decoded size in one scan: 8 bytes per value, plus the string size of non-numerics."""
    renamed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    byte_lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in renamed_df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(byte_lengths, lit(8 * len(df.columns)).cast("bigint"))
    return renamed_df.agg(F.sum(row_bytes)).first()[0] or 0


def is_estimated_small(df: DataFrame) -> bool:
    """Whether Spark's estimate is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `is_estimated_small` holds and the decoded size is also safe to broadcast."""
    threshold = _get_broadcast_threshold(df)
    estimate = estimate_size_bytes(df)
    if estimate > threshold:
        return False
    limit = max(threshold, MAX_BROADCAST_BYTES)
    return (
        estimate * MAX_COMPRESSION_RATIO <= limit or measure_decoded_bytes(df) <= limit
    )


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each hot key, including null, to the number of tasks its rows need.

    If there is a `_rows` column, it is used as the row weight.
    """
    row_count = F.sum("_rows") if "_rows" in rows.columns else F.count("*")
    hot_key_counts = (
        rows.groupBy(xxhash64(*key))
        .agg(row_count.alias("count"))
        .filter(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key_hash: math.ceil(count / HOT_KEY_ROWS) for key_hash, count in hot_key_counts
    }


def compute_range_boundaries(
    rows: DataFrame, name: str, num_ranges: int
) -> list[float]:
    """Return sorted boundaries that split a numeric column into up to `num_ranges` balanced ranges."""
    if num_ranges < 2:
        return []
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        set(rows.approxQuantile(name, probabilities, relativeError=0.05 / num_ranges))
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
