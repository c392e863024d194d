"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "starmart") -> SparkSession:
    """Get or create the Spark session. Master, memory and partitions come from spark-submit."""
    spark = SparkSession.builder.appName(app_name).config(map=_SPARK_CONF).getOrCreate()
    sc = spark.sparkContext
    if is_local(sc) and not sc.getConf().contains("spark.sql.shuffle.partitions"):
        # Stateful streams never coalesce partitions, and the default 200 is far too many locally.
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is running in local mode."""
    return sc.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Executors left idle near the end of one job can run tasks from another. All actions have
    finished by the time this returns or raises, so the caller can safely clean up after a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
