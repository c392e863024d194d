"""Test helpers for writing small feeds and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators import graph, sizing, spatial
from starmart.sources.feeds import SCHEMAS
from starmart.sources.filesystem import FileSystem
from starmart.sources.store import Store
from starmart.streaming import keyed_table

# Default field values, which tests can override. Ids default to a sequence starting at 1.
_DEFAULTS = {
    "country": "Homeland",
    "published_at": datetime(2020, 1, 1),
    "listed_at": datetime(2020, 1, 1),
    "changed_at": datetime(2021, 1, 1),
    "received_at": datetime(2021, 1, 1),
    "requested_at": datetime(2021, 1, 1),
}


def write_feeds(folder: Path, **records: list[dict]) -> str:
    """Write every feed to `folder` as Parquet and return the directory path."""
    assert records.keys() <= SCHEMAS.keys()
    for name, ddl in SCHEMAS.items():
        rows = [
            {**_DEFAULTS, "row_id": number, "change_id": number, "id": number, **record}
            for number, record in enumerate(records.get(name, []), start=1)
        ]
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def city(name: str | None, **others) -> dict:
    return {"city": name, "city_ascii": name, **others}


def make_birth(name: str | None, time_id: str, count: int | None, **others) -> dict:
    return {"city": name, "time_id": time_id, "births_count": count, **others}


def make_earnings(
    name: str | None, time_id: str, sex: str | None, ordinary, overtime=0, **others
) -> dict:
    amounts = {"ordinary_time_weekly": ordinary, "overtime_weekly": overtime}
    decimal_amounts = {
        key: None if value is None else Decimal(str(value))
        for key, value in amounts.items()
    }
    return {"city": name, "time_id": time_id, "sex": sex, **decimal_amounts, **others}


def make_listing(ece_id, name: str | None = None, places=None, **others) -> dict:
    fields = {"ece_id": ece_id, "all_children": places}
    string_fields = {
        key: None if value is None else str(value) for key, value in fields.items()
    }
    return {**string_fields, "add1_city": name, **others}


def make_file_lines(*files: list[str | None]) -> list[dict]:
    """Build one record per line from files given as lists of lines. None marks a missing line."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def collect_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    columns = (df.select(*column_names) if column_names else df).toArrow().columns
    return sort_nulls_last(zip(*(column.to_pylist() for column in columns)))


def values(df: DataFrame, name: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_rows(df, name)]


def sort_nulls_last(records) -> list[tuple]:
    """Sort tuples in ascending order with nulls last."""
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the feeds in `data_dir` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [name for name, *_ in result.description], sort_nulls_last(
            result.fetchall()
        )


def expected_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Return the `run_sql` result with a comparison tolerance applied to doubles only."""
    column_names, records = run_sql(sql, data_dir)
    return column_names, [tuple(map(_approx_if_float, record)) for record in records]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert (df.columns, collect_rows(df)) == expected_result(sql, data_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def list_data_files(store: Store) -> set[Path]:
    """Return all Parquet files under the store's root, including unpublished ones."""
    return set(local_path(store.root).rglob("*.parquet"))


def group_by_label(labelled_members: list[tuple]) -> set[frozenset]:
    """Group `(member, label)` pairs by label and return the member sets without their labels."""
    members_by_label = defaultdict(set)
    for member, label in labelled_members:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def interrupt(*_) -> None:
    raise KeyboardInterrupt


@contextmanager
def failing_release(number: int, published: bool = False):
    """Make release `number` fail just before it is committed, or just after if `published` is set."""
    original_create_text = FileSystem.create_text

    def create_or_fail(fs: FileSystem, path: str, text: str) -> None:
        should_fail = Path(path).name == f"{number:010d}.json"
        if published or not should_fail:
            original_create_text(fs, path, text)
        if should_fail:
            raise OSError("storage went away")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create_text", create_or_fail)
        yield


def haversine_km(point_a: tuple, point_b: tuple) -> float:
    """Return the great-circle distance in kilometres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(degrees) for degrees in (*point_a, *point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    lat_term = math.sin((lat_a - lat_b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(lat_term + lon_term)))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def shrunk_thresholds(spark):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "HOT_KEY_ROWS", 3)
        patch.setattr(graph, "LINKS_PER_CHUNK", 16)
        patch.setattr(spatial, "POSITIONS_PER_CUBE", 4)
        patch.setattr(spatial, "CONTENDERS_PER_CUBE", 2)
        patch.setattr(spatial, "TILE_RADII", 3)
        patch.setattr(keyed_table, "BATCHES_BEFORE_COMPACTION", 2)
        yield


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-8) if isinstance(value, float) else value
    )
