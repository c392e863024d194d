"""Versioned Parquet tables with atomic commits, using the write-audit-publish pattern.

Overwriting a Parquet directory deletes the old rows before the new ones are complete, and a job
cannot overwrite the directory it reads. Every write therefore goes to a new directory, and a
numbered manifest lists the current ones. Creating the manifest commits a release atomically::

    <root>/births/5f0c.../part-*.parquet
    <root>/_releases/0000000007.json

Superseded directories are retained, so active readers are unaffected. A store supports only one
writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import column, quote_name
from starmart.sources import catalog
from starmart.sources.filesystem import FileSystem, FolderAllocator
from starmart.sources.scratch import allocate_scratch_folder


@dataclass(frozen=True)
class _TableManifest:
    """Table metadata. `folders` maps each data directory to its superseded partition values."""

    schema_json: str
    folders: dict[str, list] = field(default_factory=dict)
    partition_by: str | None = None
    namespace: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        schema = self.schema
        if not self.partition_by:
            return spark.read.schema(schema).parquet(
                *(f"{root}/{name}" for name in self.folders)
            )
        dfs = []
        for name, superseded in self.folders.items():
            df = spark.read.schema(schema).parquet(f"{root}/{name}")
            dfs.append(
                df.filter(~column(self.partition_by).isin(superseded).eqNullSafe(True))
            )
        return reduce(DataFrame.unionByName, dfs).select(*map(quote_name, schema.names))


class Store:
    """Named tables under a root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root) if root else allocate_scratch_folder(spark, "store")
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        latest_file = self._files.last_name(f"{self.root}/_releases/*.json")
        self._next_number = int(latest_file.removesuffix(".json")) if latest_file else 1
        self._listings: dict[str, _TableManifest] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._current()

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._current())

    def folders(self, name: str) -> list[str]:
        """Return the table's current data directories. Retention jobs must not delete these."""
        return [f"{self.root}/{folder}" for folder in self._listing(name).folders]

    def namespace(self, name: str) -> str | None:
        """Return the catalog namespace the table is registered in, if any."""
        return self._listing(name).namespace

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the published table. Later releases do not affect the DataFrame."""
        return self._listing(name).read(self.spark, self.root)

    def read_or(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read the table, or return `default_df` if it does not exist."""
        return self.read(name) if name in self else default_df

    def read_or_create(
        self,
        name: str,
        df_factory: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Read the table, creating it from `df_factory()` if it does not exist."""
        return (
            self.read(name)
            if name in self
            else self.replace(name, df_factory(), partition_by)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table in a new release and return the written rows."""
        with self.release() as release:
            return release.replace(name, df, partition_by=partition_by)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to the table in a new release and return only the written rows."""
        with self.release() as release:
            return release.append(name, df)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Commit the block's writes atomically on exit, or roll them back if it raises."""
        previous = self._current()
        version = self._next_number
        allocator = FolderAllocator(self.spark, self.root)
        release = Release(self.spark, self.root, allocator, dict(previous))
        try:
            yield release
            changed = {
                name: m
                for name, m in release.listings.items()
                if m != previous.get(name)
            }
            for name, manifest in changed.items():
                if manifest.namespace:
                    catalog.check_table_schema(
                        self.spark, manifest.namespace, name, manifest.schema
                    )
        except Exception:
            allocator.discard()
            raise
        content = {
            name: asdict(manifest) for name, manifest in release.listings.items()
        }
        self._files.create_text(
            self._release_file(version), json.dumps(content, indent=1)
        )
        self.update_catalog(changed)

    def update_catalog(self, names: Iterable[str] | None = None) -> None:
        """Register exposed tables in the catalog. Sessions with no persistent catalog need this."""
        manifests = self._current()
        for name in manifests if names is None else names:
            namespace, (folder, *_) = manifests[name].namespace, self.folders(name)
            if namespace:
                catalog.create_namespace(
                    self.spark, namespace, f"{self.root}/_namespace"
                )
                catalog.register_external_table(
                    self.spark, namespace, name, manifests[name].schema, folder
                )

    def _listing(self, name: str) -> _TableManifest:
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}")
        return self._listings[name]

    def _current(self) -> dict[str, _TableManifest]:
        while self._files.exists(path := self._release_file(self._next_number)):
            content = json.loads(self._files.read_text(path))
            self._listings = {
                name: _TableManifest(**entry) for name, entry in content.items()
            }
            self._next_number += 1
        return self._listings

    def _release_file(self, version: int) -> str:
        return f"{self.root}/_releases/{version:010d}.json"


@dataclass(frozen=True)
class Release:
    """Staged, uncommitted writes. Each write returns the written rows for auditing.

    `side_columns` are written and returned but excluded from the table schema. They let a merge
    report its action on each row without being recomputed. Different tables may be written from
    different threads.
    """

    spark: SparkSession
    root: str
    folders: FolderAllocator
    listings: dict[str, _TableManifest]

    def __contains__(self, name: str) -> bool:
        return name in self.listings

    def read(self, name: str) -> DataFrame:
        """Read the table, including the writes staged in this release."""
        return self.listings[name].read(self.spark, self.root)

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        side_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `df`."""
        folder, written_df = self._write(name, df, partition_by)
        schema = StructType(
            [f for f in written_df.schema if f.name not in side_columns]
        )
        namespace = self.listings[name].namespace if name in self.listings else None
        self.listings[name] = _TableManifest(
            schema.json(), {folder: []}, partition_by, namespace
        )
        return written_df

    def append(
        self, name: str, df: DataFrame, *, side_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the table, creating the table if needed."""
        if name not in self.listings:
            return self.replace(name, df, side_columns=side_columns)
        return self._add(name, df, [], side_columns)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Sequence
    ) -> DataFrame:
        """Overwrite the given partitions with `df`, clearing those that receive no rows."""
        if not self.listings[name].partition_by:
            raise ValueError(f"{name} is not partitioned")
        return self._add(name, df, partitions, ())

    def expose(self, name: str, namespace: str) -> None:
        """Keep the table registered in the catalog as `namespace.name` from this release on."""
        self.listings[name] = replace(self.listings[name], namespace=namespace)
        self._fit_catalog(name)

    def _add(
        self,
        name: str,
        df: DataFrame,
        superseded: Sequence,
        side_columns: Sequence[str],
    ) -> DataFrame:
        manifest = self.listings[name]
        expected_types = {f.name: f.dataType.simpleString() for f in manifest.schema}
        actual_types = {
            col: dtype for col, dtype in df.dtypes if col not in side_columns
        }
        if actual_types != expected_types:
            raise ValueError(
                f"{name} has the columns {expected_types}, not {actual_types}"
            )
        folder, written_df = self._write(name, df, manifest.partition_by)
        existing = {
            path: sorted({*vals, *superseded})
            for path, vals in manifest.folders.items()
        }
        self.listings[name] = replace(manifest, folders={**existing, folder: []})
        self._fit_catalog(name)
        return written_df

    def _fit_catalog(self, name: str) -> None:
        """Compact an exposed table into one unpartitioned directory, as its catalog table needs."""
        manifest = self.listings[name]
        if manifest.namespace and (len(manifest.folders) > 1 or manifest.partition_by):
            self.replace(name, manifest.read(self.spark, self.root))

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> tuple[str, DataFrame]:
        folder = self.folders.new(name)
        if partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", F.col(partition_by))
        df.write.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        manifest = _TableManifest(df.schema.json(), {folder: []}, partition_by)
        return folder, manifest.read(self.spark, self.root)
