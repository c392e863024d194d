"""Column profiling: compute the same statistics for many columns in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, hll_sketch_agg, posexplode

from starmart.functions.text import column
from starmart.sources.inline import create_inline_table

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
_SKETCH_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(value, _SKETCH_PRECISION)


def profile_columns(
    df: DataFrame, column_names: Sequence[str], **statistics: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per string column with its `column_name` and each statistic (0 if null).

    Each statistic maps a column to an aggregate expression. Values are unpivoted and grouped by
    source column, which keeps the generated code small regardless of table width.
    """
    columns_df = create_inline_table(
        df.sparkSession, list(enumerate(column_names)), "place int, column_name string"
    )
    values = array(*map(column, column_names)).cast("array<string>")
    stats_df = (
        df.select(posexplode(values).alias("place", "value"))
        .groupBy("place")
        .agg(
            *(
                statistic(col("value")).alias(name)
                for name, statistic in statistics.items()
            )
        )
    )
    # Safe to broadcast: there is one row per column, regardless of table size.
    return columns_df.join(broadcast(stats_df), "place", "left").drop("place").fillna(0)
