"""A merge-on-read table whose upsert cost scales with the batch size, not the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.operators.latest import get_latest_per_key
from starmart.sources.store import Release, Store

# Number of batches that can accumulate before compaction removes superseded rows.
BATCHES_BEFORE_COMPACTION = 32


@dataclass(frozen=True)
class KeyedTable:
    """A table that appends batches and deduplicates on read, keeping the highest `order` per `key`.

    Writes are therefore idempotent, so replaying a batch after a restart is safe.
    """

    store: Store
    name: str
    key: Sequence[str]
    order: Sequence[str]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to `keys`."""
        df = self.store.read(self.name)
        if keys is not None:
            df = df.join(keys.distinct(), list(self.key), "left_semi")
        return get_latest_per_key(df, self.key, self.order)

    def upsert(
        self, release: Release, df: DataFrame, side_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a batch in the release, compacting first if needed, and return the written rows."""
        num_batches = (
            len(self.store.folders(self.name)) if self.name in self.store else 0
        )
        if num_batches >= BATCHES_BEFORE_COMPACTION:
            release.replace(self.name, self.read())
        return release.append(self.name, df, side_columns=side_columns)
