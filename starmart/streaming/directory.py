"""Streaming aggregations of kindergarten directory changes: city capacity and arrival latency.

Each job commits its totals atomically with a record of the input it has processed, so a replayed
micro-batch is never counted twice.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, shiftright, trunc, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from starmart.functions.numbers import to_integer
from starmart.operators.columns import parse_column_types
from starmart.operators.reshape import union_tables
from starmart.plans.current import (
    CHANGE_KINDS,
    filter_valid_service_ids,
    get_valid_changes,
)
from starmart.plans.placing import aggregate_kindergartens_by_city
from starmart.sources.feeds import Feeds
from starmart.sources.inline import create_inline_table
from starmart.sources.scratch import materialize, temporary_scratch
from starmart.sources.store import Store
from starmart.streaming.keyed_table import KeyedTable
from starmart.streaming.runner import read_feed_stream, start_stream

CITY_CAPACITY = "city_capacity"
WEEKLY_CHANGES = "weekly_changes"

# Services whose IDs differ only in this many low-order bits share one state store entry.
_BLOCK_BITS = 8
_EVENT_SCHEMA = "id bigint, moment bigint, sequence bigint, city string, capacity int"
_LATE_AFTER_SECONDS = 86_400
_WEEKLY_SCHEMA = """week_start timestamp_ntz, kind string, changes bigint, late_changes bigint,
    max_delay_seconds bigint"""


def compute_capacity_deltas(listings_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Convert the listing and change streams into `add1_city, facilities, capacity` deltas.

    Keyed state holds each service's latest event. A newer event retracts the previous values and
    adds its own, so the cost scales with the batch size rather than the directory size. Changes
    always take precedence over listings, so the two streams may arrive in either order.
    """
    epoch_seconds = expr("changed_at - TIMESTAMP_NTZ '1970-01-01'").cast(
        "decimal(24,6)"
    )
    listing_events_df = filter_valid_service_ids(listings_df).select(
        "ece_id", lit(-(2**63)), "row_id", "add1_city", to_integer("all_children")
    )
    change_events_df = get_valid_changes(changes_df).select(
        "ece_id",
        (epoch_seconds * 10**6).cast("bigint"),
        "change_id",
        "add1_city",
        "all_children",
    )
    events_df = (
        listing_events_df.union(change_events_df)
        .toDF(*parse_column_types(_EVENT_SCHEMA))
        .fillna(0, subset="capacity")
    )
    blocks = events_df.select(
        shiftright("id", _BLOCK_BITS).alias("block"), "*"
    ).groupBy("block")
    return blocks.applyInPandasWithState(
        _make_block_state_updater(),
        "add1_city string, facilities bigint, capacity bigint",
        f"services array<struct<{_EVENT_SCHEMA}>>",
        "update",
        "NoTimeout",
    )


def start_city_capacity(
    changes_df: DataFrame,
    listings_df: DataFrame,
    cities_df: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `city_capacity` from the listing and change streams."""
    spark = store.spark
    commit_table = f"{CITY_CAPACITY}_batch"
    schema = "city_id bigint, facilities bigint, capacity bigint"
    store.read_or_create(CITY_CAPACITY, lambda: create_inline_table(spark, [], schema))
    sums = [F.sum(name).alias(name) for name in ("facilities", "capacity")]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            # Materialize even a replayed batch: Spark commits state only if the batch is computed.
            by_name_df = materialize(batch_df.groupBy("add1_city").agg(*sums))
            if (
                commit_table in store
                and store.read(commit_table).first()["batch_id"] >= batch_id
            ):
                return
            by_city_df = aggregate_kindergartens_by_city(by_name_df, cities_df, *sums)
            totals_df = (
                store.read(CITY_CAPACITY)
                .unionByName(by_city_df)
                .groupBy("city_id")
                .agg(*sums)
            )
            with store.release() as release:
                release.replace(CITY_CAPACITY, totals_df.where("facilities > 0"))
                release.replace(
                    commit_table,
                    create_inline_table(spark, [[batch_id]], "batch_id bigint"),
                )

    deltas_df = compute_capacity_deltas(listings_df, changes_df)
    return start_stream(deltas_df, store, CITY_CAPACITY, process_batch, every)


def start_weekly_changes(
    changes_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `weekly_changes`, deduplicating the stream on `change_id`.

    Duplicates can arrive at any time, so all IDs are kept in a table rather than in executor state.
    IDs increase over time, so filtering on a batch's ID range skips nearly all of its files.
    """
    seen_table = KeyedTable(store, "seen_changes", ["change_id"], ["change_id"])
    delay = (col("received_at") - col("changed_at")).cast("decimal(24,6)")
    enriched_df = changes_df.select(
        "change_id",
        trunc(col("changed_at").cast("date"), "week")
        .cast("timestamp_ntz")
        .alias("week_start"),
        when(col("op").isin(*CHANGE_KINDS), col("op")).otherwise("other").alias("kind"),
        floor(delay).cast("bigint").alias("delay"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df, existing_totals = batch_df.distinct(), []
        if seen_table.name in store:
            min_id, max_id = batch_df.select(
                F.min("change_id"), F.max("change_id")
            ).first()
            seen_df = store.read(seen_table.name).where(
                col("change_id").between(min_id, max_id)
            )
            new_df = new_df.join(seen_df, "change_id", "left_anti")
            existing_totals.append(store.read(WEEKLY_CHANGES))
        with store.release() as release:
            inserted_df = seen_table.upsert(
                release, new_df, side_columns=["week_start", "kind", "delay"]
            )
            increments_df = inserted_df.selectExpr(
                "week_start",
                "kind",
                "1L AS changes",
                f"bigint(delay > {_LATE_AFTER_SECONDS}) AS late_changes",
                "delay AS max_delay_seconds",
            )
            release.replace(
                WEEKLY_CHANGES,
                _aggregate_weekly_totals(increments_df, *existing_totals),
            )

    return start_stream(enriched_df, store, WEEKLY_CHANGES, process_batch, every)


def stream_city_capacity(
    spark: SparkSession, data_dir: str, *, batches: int = 3, target: str | None = None
) -> DataFrame:
    """Incrementally aggregate open kindergartens and capacity per city from directory changes."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark, target)
    changes_df = read_feed_stream(feeds, "kindergarten_changes", store, batches)
    listings_df = read_feed_stream(feeds, "kindergartens", store, batches=1)
    start_city_capacity(
        changes_df, listings_df, feeds["cities_population"], store
    ).awaitTermination()
    return store.read(CITY_CAPACITY)


def stream_weekly_changes(
    spark: SparkSession, data_dir: str, *, batches: int = 3, target: str | None = None
) -> DataFrame:
    """Incrementally count directory changes per week and kind, with late-arrival metrics."""
    store = Store(spark, target)
    changes_df = read_feed_stream(
        Feeds(spark, data_dir), "kindergarten_changes", store, batches
    )
    start_weekly_changes(changes_df, store).awaitTermination()
    return store.read_or_create(
        WEEKLY_CHANGES, lambda: create_inline_table(spark, [], _WEEKLY_SCHEMA)
    )


def _make_block_state_updater() -> Callable:
    """Build the `applyInPandasWithState` function that tracks each service's latest event."""

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            {event[0]: tuple(event) for event in state.get[0]} if state.exists else {}
        )
        latest = dict(previous)
        for pdf in pdfs:
            for event in zip(*(pdf[name].tolist() for name in pdf.columns[1:])):
                if event[0] not in latest or event[:3] > latest[event[0]][:3]:
                    latest[event[0]] = event
        state.update((list(latest.values()),))
        retracted = {*previous.values()} - {*latest.values()}
        added = {*latest.values()} - {*previous.values()}
        deltas = [(city, -1, -capacity) for *_, city, capacity in retracted]
        deltas += [(city, 1, capacity) for *_, city, capacity in added]
        if deltas:
            yield pd.DataFrame(deltas, columns=["add1_city", "facilities", "capacity"])

    return update_state


def _aggregate_weekly_totals(*dfs: DataFrame) -> DataFrame:
    return (
        union_tables(dfs)
        .groupBy("week_start", "kind")
        .agg(
            F.sum("changes").alias("changes"),
            F.sum("late_changes").alias("late_changes"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )
