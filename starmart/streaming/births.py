"""Streaming aggregations of births, alone and combined with earnings.

Figures can be revised years later, so no watermark is set. The state store holds one fixed-width
row per output row on disk, and each micro-batch writes only the rows it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.numbers import ratio
from starmart.functions.quarters import YearRange
from starmart.operators.latest import latest_value_where
from starmart.plans.current import (
    SERIES_KEY,
    is_valid_birth_record,
    get_pay_records,
    aggregate_quarterly_pay,
    yearly_births,
)
from starmart.settings import Settings
from starmart.sources.feeds import Feeds
from starmart.sources.inline import create_inline_table
from starmart.sources.store import Store
from starmart.streaming.keyed_table import KeyedTable
from starmart.streaming.runner import read_feed_stream, start_stream


def birth_totals(store: Store) -> KeyedTable:
    """Return the table of yearly births per city."""
    return KeyedTable(
        store, "birth_totals", [*SERIES_KEY, "calendar_year"], ["batch_id"]
    )


def get_birth_pay_panel_table(store: Store) -> KeyedTable:
    """Return the table of births and mean pay per home-country city and quarter."""
    return KeyedTable(store, "birth_pay_panel", ["city", "time_id"], ["batch_id"])


def start_birth_totals(
    births_df: DataFrame, store: Store, years: YearRange, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts `birth_totals` from a births stream."""
    totals_df = yearly_births(births_df, years).select(
        *SERIES_KEY, "calendar_year", "births", "quarters_observed", "last_row_id"
    )
    return _start_upsert_stream(totals_df, birth_totals(store), every)


def start_birth_pay_panel(
    births_df: DataFrame,
    earnings_df: DataFrame,
    store: Store,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts `birth_pay_panel` from the births and earnings streams.

    A stream-stream join would retain every version of both sides and emit every pair. Instead, the
    streams are unioned into one aggregation whose state is the latest figures per city and quarter.
    """
    is_home_country = col("country") == settings.home_country
    counts_df = births_df.filter(
        is_valid_birth_record(settings.calendar) & is_home_country
    )
    union_df = get_pay_records(earnings_df, settings.calendar).unionByName(
        counts_df, allowMissingColumns=True
    )
    is_birth_row = col("gender_id").isNull()
    quarterly_df = aggregate_quarterly_pay(
        union_df,
        latest_value_where("births_count", "row_id", is_birth_row).alias(
            "births_count"
        ),
        (bool_or(is_birth_row) & bool_or(~is_birth_row)).alias("in_both"),
    )
    panel_df = quarterly_df.filter("in_both").select(
        "city",
        "time_id",
        "births_count",
        ratio("pay_total", "pay_rows").alias("mean_pay"),
    )
    return _start_upsert_stream(panel_df, get_birth_pay_panel_table(store), every)


def stream_birth_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally aggregate yearly births per city, handling revisions and duplicates."""
    store = Store(spark, target)
    births_df = read_feed_stream(Feeds(spark, data_dir), "births", store, batches)
    start_birth_totals(births_df, store, settings.calendar).awaitTermination()
    return birth_totals(store).read().drop("batch_id")


def stream_births_with_pay(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally build a quarterly panel of births and pay from both feeds."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    births_df, earnings_df = (
        read_feed_stream(feeds, name, store, batches) for name in ("births", "earnings")
    )
    start_birth_pay_panel(births_df, earnings_df, store, settings).awaitTermination()
    return get_birth_pay_panel_table(store).read().drop("batch_id")


def _start_upsert_stream(
    agg_df: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    store = table.store
    schema = f"{agg_df.schema.toDDL()}, batch_id bigint"
    store.read_or_create(
        table.name, lambda: create_inline_table(store.spark, [], schema)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.release() as release:
            table.upsert(
                release, batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )

    return start_stream(agg_df, store, table.name, process_batch, every)
