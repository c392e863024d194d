"""Shared fixtures: a local Spark session, sample data, and factories for small inputs."""

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from starmart.sources.inline import create_inline_table
from starmart.sources.store import Store
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import shrunk_thresholds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame: `table(schema, *rows)`."""
    return lambda schema, *rows: create_inline_table(spark, rows, schema)


@pytest.fixture
def feeds(spark, tmp_path_factory):
    """Return a data directory factory: `feeds(births=[...], ...)`. Omitted feeds are empty."""
    return lambda **records: write_feeds(tmp_path_factory.mktemp("feeds"), **records)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def namespace() -> str:
    """Return a unique name for a catalog namespace that does not exist yet."""
    return f"test_{uuid4().hex}"


@pytest.fixture
def as_if_large(spark):
    with shrunk_thresholds(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with default size thresholds, and with `as_if_large` lowering them."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
