"""Helpers for reading feeds as streams and running streaming queries that write to a store."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.feeds import SCHEMAS, Feeds
from starmart.sources.filesystem import FileSystem
from starmart.sources.store import Store

# Maximum input bytes per micro-batch, regardless of the backlog size.
MAX_BATCH_BYTES = 2**33

# Use RocksDB to keep state on disk and off-heap, unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def read_feed_stream(feeds: Feeds, name: str, store: Store, batches: int) -> DataFrame:
    """Stream a feed with its declared schema, spreading the backlog over `batches` or more batches.

    A directory is streamed in place. A micro-batch cannot read part of a file, so a single-file
    feed is split, preserving row order, into the store's inbox directory once per file version.
    """
    path = feeds.path(name)
    source_fs = FileSystem(feeds.spark, path)
    backlog_bytes = source_fs.size(path)
    if source_fs.is_file(path):
        version = f"{backlog_bytes}-{source_fs.modified_at(path)}"
        path = f"{store.root}/inbox/{name}"
        inbox_fs = FileSystem(feeds.spark, path)
        marker_path = f"{path}/_delivered-{version}"
        if not inbox_fs.exists(marker_path):
            num_files = max(batches, math.ceil(backlog_bytes / MAX_BATCH_BYTES))
            rows_per_file = max(math.ceil(feeds[name].count() / num_files), 1)
            feeds[name].write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, "append"
            )
            inbox_fs.create_text(marker_path, "")
    batch_bytes = min(
        math.ceil(backlog_bytes / batches) or MAX_BATCH_BYTES, MAX_BATCH_BYTES
    )
    reader = feeds.spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to `process_batch`, checkpointing in the store.

    The query stops after processing all available data, unless `every` sets a trigger interval
    such as "5 minutes". Spark replays an unfinished batch on restart, so `process_batch` must be
    idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_state_store_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults; a query copies the session config on start."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
