"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local
from starmart.sources.filesystem import FolderAllocator

# Scratch folder allocators by parent folder, scoped to the process or a `temporary_scratch` block.
_PROCESS_ALLOCATORS: dict[str, FolderAllocator] = {}
_ACTIVE_ALLOCATORS = ContextVar("scratch_folders", default=_PROCESS_ALLOCATORS)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured, a local session falls back to a temporary folder that is deleted at
    process exit. Any other session raises `RuntimeError`.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(sc):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path in `<spark.checkpoint.dir>/starmart-<application id>`."""
    parent = f"{shared_folder(spark)}/starmart-{spark.sparkContext.applicationId}"
    allocators = _ACTIVE_ALLOCATORS.get()
    allocator = allocators.get(parent) or allocators.setdefault(
        parent, FolderAllocator(spark, parent)
    )
    return f"{parent}/{allocator.new(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics and enables column pruning for downstream reads.
    """
    return _write_and_read_back(
        rows, allocate_scratch_folder(rows.sparkSession, "rows")
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch tables."""
    folder = allocate_scratch_folder(spark, "rows")
    with temporary_scratch():
        return _write_and_read_back(compute(), folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete only the scratch folders allocated inside the block."""
    allocators: dict[str, FolderAllocator] = {}
    token = _ACTIVE_ALLOCATORS.set(allocators)
    try:
        yield
    finally:
        _ACTIVE_ALLOCATORS.reset(token)
        for allocator in allocators.values():
            allocator.discard()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
