"""Test that streams match batch results across micro-batch sizes, restarts and redeliveries."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart import streaming
from starmart.crosscheck import get_expected_sql
from starmart.jobs import JOBS
from starmart.settings import Settings
from starmart.sources.feeds import SCHEMAS
from starmart.streaming import keyed_table, runner
from starmart.streaming.births import birth_totals, start_birth_totals
from starmart.streaming.keyed_table import KeyedTable
from tests.support import (
    assert_matches_sql,
    make_birth,
    list_data_files,
    failing_release,
    collect_rows,
    values,
)

parametrize_streams = pytest.mark.parametrize("name", streaming.__all__)


@parametrize_streams
@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_restart_does_not_lose_or_duplicate_records(
    spark, odd_dir, store, name, published
):
    job = partial(JOBS[name], spark, odd_dir, target=store.root)
    with failing_release(number=3, published=published), pytest.raises(
        StreamingQueryException
    ):
        job()
    assert_matches_sql(job(), get_expected_sql(JOBS[name]), odd_dir)


@parametrize_streams
def test_new_files_are_ingested_incrementally_across_runs(
    spark, odd_dir, tmp_path, store, monkeypatch, name
):
    monkeypatch.setattr(keyed_table, "BATCHES_BEFORE_COMPACTION", 2)
    streaming_feeds = ("births", "earnings", "earnings_lines", "kindergarten_changes")
    landing_dir = tmp_path / "landing"
    shutil.copytree(
        odd_dir,
        landing_dir,
        ignore=lambda *_: [f"{feed}.parquet" for feed in streaming_feeds],
    )
    for new_parts in ([], [3], [2, 0], [1]):
        for feed in streaming_feeds:
            records = pq.read_table(f"{odd_dir}/{feed}.parquet")
            (landing_dir / f"{feed}.parquet").mkdir(exist_ok=True)
            for part in new_parts:
                pq.write_table(
                    records[part::4],
                    landing_dir / f"{feed}.parquet" / f"{part}.parquet",
                )
        result_df = JOBS[name](spark, str(landing_dir), target=store.root, batches=4)
    assert_matches_sql(result_df, get_expected_sql(JOBS[name]), odd_dir)


def test_each_batch_writes_only_changed_totals(spark, feeds, store):
    data_dir = feeds(
        births=[
            make_birth("A", "2020Q1", 1),
            make_birth("B", "2020Q1", 2),
            make_birth("A", "2020Q1", 3),
        ]
    )
    streaming.stream_birth_totals(spark, data_dir, target=store.root)
    written_df = store.read("birth_totals")
    assert values(written_df, "batch_id") == [0, 1, 2]
    assert collect_rows(birth_totals(store).read(), "city", "births") == [
        ("A", 3),
        ("B", 2),
    ]


@parametrize_streams
def test_rerun_without_new_input_is_noop(spark, odd_dir, store, name):
    JOBS[name](spark, odd_dir, target=store.root, batches=1)
    files_before = list_data_files(store)
    JOBS[name](spark, odd_dir, target=store.root, batches=1)
    assert list_data_files(store) == files_before


def test_backlog_is_split_by_max_batch_bytes(
    spark, feeds, store, tmp_path, monkeypatch
):
    (tmp_path / "births.parquet").mkdir()
    for name in "ABCDEF":
        feed_file = Path(
            feeds(births=[make_birth(name, "2020Q1", 1)]), "births.parquet"
        )
        monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 2 * feed_file.stat().st_size)
        feed_file.rename(tmp_path / "births.parquet" / f"{name}.parquet")
    streaming.stream_birth_totals(spark, str(tmp_path), target=store.root, batches=1)
    assert values(store.read("birth_totals"), "batch_id") == [0, 0, 1, 1, 2, 2]


def test_running_stream_on_rocksdb_applies_late_revision(spark, feeds, store, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    births_df = spark.readStream.schema(SCHEMAS["births"]).parquet(str(landing_dir))
    query = start_birth_totals(
        births_df, store, Settings().calendar, every="100 milliseconds"
    )
    try:
        for row_id, count, expected in [(2, 5, 5), (3, None, None), (1, 9, None)]:
            data_dir = feeds(births=[make_birth("A", "1995Q1", count, row_id=row_id)])
            Path(data_dir, "births.parquet").rename(landing_dir / f"{row_id}.parquet")
            query.processAllAvailable()
            assert values(birth_totals(store).read(), "births") == [expected]
        assert (
            "rocksdbCommitFlushLatency"
            in query.lastProgress.stateOperators[0].customMetrics
        )
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
    finally:
        query.stop()


def test_compaction_removes_superseded_rows_and_keeps_latest(table, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_BEFORE_COMPACTION", 3)
    counters = KeyedTable(store, "counters", ["k"], ["version"])
    for version in (1, 7, 2, 3, 4, 5):
        with store.release() as release:
            counters.upsert(release, table("k int, version int", (1, version)))
    assert (
        collect_rows(counters.read()) == [(1, 7)]
        and store.read("counters").count() <= 3
    )
