"""Streaming ingestion of raw lines from earnings files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.dimensions import Dimensions
from starmart.plans.loading.earnings import screen_earnings_lines
from starmart.plans.star import EARNINGS
from starmart.session import run_concurrently
from starmart.settings import Settings
from starmart.sources.feeds import LINE_ORDER, Feeds
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import temporary_scratch
from starmart.sources.store import Store
from starmart.streaming.keyed_table import KeyedTable
from starmart.streaming.runner import read_feed_stream, start_stream


def get_earnings_table(store: Store) -> KeyedTable:
    """Return the earnings fact table, which records each row's source file and line."""
    return KeyedTable(store, "streamed_earnings", EARNINGS.key, LINE_ORDER)


def get_earnings_quarantine_table(store: Store) -> KeyedTable:
    """Return the quarantine table of rejected lines, deduplicated by source file and line."""
    return KeyedTable(store, "streamed_earnings_quarantine", LINE_ORDER, ["reason"])


def start_earnings_load(
    lines_df: DataFrame,
    cities_df: DataFrame,
    store: Store,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts lines passing the batch load's checks and quarantines the rest."""
    dimensions = Dimensions.of(store, cities_df, settings.calendar)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_scratch(), store.release() as release:
            valid_df, rejected_df = screen_earnings_lines(
                batch_df, dimensions, settings
            )
            run_concurrently(
                store.spark,
                lambda: get_earnings_table(store).upsert(release, valid_df),
                lambda: get_earnings_quarantine_table(store).upsert(
                    release, rejected_df
                ),
            )

    return start_stream(
        lines_df, store, get_earnings_table(store).name, process_batch, every
    )


def stream_earnings_files(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    target: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stream earnings lines: parse, resolve dimension keys, upsert facts and quarantine rejects."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    lines_df = read_feed_stream(feeds, "earnings_lines", store, batches)
    start_earnings_load(
        lines_df, feeds["cities_population"], store, settings
    ).awaitTermination()
    fact_table = get_earnings_table(store)
    schema = f"{EARNINGS.schema}, file_id bigint, line_no bigint"
    return (
        fact_table.read()
        if fact_table.name in store
        else create_inline_table(spark, [], schema)
    )
