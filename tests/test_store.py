"""Test atomic table commits and materialization of intermediate results to shared storage."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starmart.session import run_concurrently
from starmart.sources.scratch import (
    materialize,
    materialize_result,
    shared_folder,
    temporary_scratch,
)
from starmart.sources.store import Store
from tests.support import list_data_files, local_path, collect_rows, values


def test_table_can_be_overwritten_from_itself(spark, table, store):
    original_df = store.replace("t", table("n int", (1,)))
    store.replace("t", original_df.selectExpr("n + 1 AS n"))
    assert collect_rows(original_df) == [(1,)]
    assert collect_rows(Store(spark, store.root).read("t")) == [(2,)]


def test_append_returns_only_appended_rows(table, store):
    store.append("t", table("a int, b string", (1, "x")))
    assert collect_rows(store.append("t", table("b string, a int", ("y", 2)))) == [
        ("y", 2)
    ]
    assert collect_rows(store.read("t")) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", table("a bigint, b string"))


def test_failed_release_rolls_back_without_orphan_files(table, store):
    store.replace("t", table("n int", (1,)))
    files_before = list_data_files(store)
    with pytest.raises(
        PySparkException, match="DIVIDE_BY_ZERO"
    ), store.release() as release:
        release.replace("u", table("n int", (2,)))
        release.replace("t", store.read("t").selectExpr("1 / (n - 1) AS n"))
    assert store.tables() == ["t"] and list_data_files(store) == files_before


def test_interrupted_write_leaves_table_intact(spark, table, store):
    store.replace("t", table("n int", (1,)))
    with pytest.raises(KeyboardInterrupt), store.release() as release:
        release.append("t", table("n int", (2,)))
        raise KeyboardInterrupt
    reopened_store = Store(spark, store.root)
    reopened_store.append("t", table("n int", (3,)))
    assert values(reopened_store.read("t"), "n") == [1, 3]


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, table, store):
    with pytest.raises(FileExistsError), store.release() as stale_release:
        stale_release.replace("t", table("n int", (1,)))
        Store(spark, store.root).replace("t", table("n int", (2,)))
    assert collect_rows(store.read("t")) == [(2,)]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, store):
    store.replace(
        "t", table("year int, n int", (1, 1), (2, 2), (3, 3), (None, 4)), "year"
    )
    with store.release() as release:
        release.replace_partitions("t", table("year int, n int", (2, 20)), [2, 3])
    assert collect_rows(store.read("t")) == [(1, 1), (2, 20), (None, 4)]
    assert sum("year=1" in path.parts for path in list_data_files(store)) == 1


def test_side_columns_are_returned_but_not_published(table, store):
    with store.release() as release:
        written_df = release.replace(
            "t", table("n int, note string", (1, "x")), side_columns=["note"]
        )
    assert collect_rows(written_df) == [(1, "x")] and collect_rows(store.read("t")) == [
        (1,)
    ]


def test_catalog_stays_in_sync_with_exposed_table(spark, table, store, namespace):
    with store.release() as release:
        release.replace("t", table("n int", (1,)))
        release.expose("t", namespace)
    assert collect_rows(spark.table(f"{namespace}.t")) == [(1,)]
    Store(spark, store.root).append("t", table("n int", (2,)))
    assert collect_rows(spark.table(f"{namespace}.t")) == [(1,), (2,)]
    with pytest.raises(ValueError, match="another namespace"):
        store.replace("t", table("other string"))
    assert store.read("t").columns == ["n"]


def test_update_catalog_restores_dropped_entries(spark, table, store, namespace):
    with store.release() as release:
        release.replace("t", table("n int", (1,)))
        release.expose("t", namespace)
    spark.sql(f"DROP SCHEMA {namespace} CASCADE")
    Store(spark, store.root).update_catalog()
    assert collect_rows(spark.table(f"{namespace}.t")) == [(1,)]


def test_temporary_scratch_deletes_only_files_from_its_scope_and_threads(spark, table):
    outer_df = materialize(table("n int", (1,)))
    with temporary_scratch():
        (temp_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        (temp_file,) = temp_df.inputFiles()
    assert not local_path(temp_file).exists() and collect_rows(outer_df) == [(1,)]


def test_materialize_result_keeps_result_and_deletes_intermediates(spark, table):
    input_df = materialize(table("n int", (1,)))
    intermediate_files = []

    def compute():
        intermediate_df = materialize(input_df.selectExpr("n + 1 AS n"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("n * 10 AS n")

    assert collect_rows(materialize_result(spark, compute)) == [(20,)]
    assert intermediate_files and not any(
        local_path(file).exists() for file in intermediate_files
    )
    assert collect_rows(input_df) == [(1,)]


def test_only_auto_created_local_checkpoint_dir_is_deleted_on_exit(tmp_path):
    script = """
import sys
from types import SimpleNamespace
from starmart.sources.scratch import shared_folder

folders = [None]
context = SimpleNamespace(
    master="local", getCheckpointDir=lambda: folders[-1], setCheckpointDir=folders.append
)
for settings in ({"spark.checkpoint.dir": sys.argv[1]}, {}):
    print(shared_folder(SimpleNamespace(conf=settings, sparkContext=context)))
"""
    command = [sys.executable, "-c", script, str(tmp_path)]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    assert [Path(directory).exists() for directory in stdout.splitlines()] == [
        True,
        False,
    ]


def test_intermediate_results_are_written_to_session_checkpoint_dir(
    spark, table, tmp_path
):
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert shared_folder(stub_session) == str(tmp_path)
    (file,) = materialize(table("n int", (1,))).inputFiles()
    assert local_path(file).is_relative_to(local_path(shared_folder(spark)))


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
