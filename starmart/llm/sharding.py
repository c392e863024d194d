"""Shard assignment with Maglev consistent hashing.

Each shard has its own permutation of the lookup table's slots, and shards claim their next free
slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore differ by at most
one, and adding or removing a shard reassigns very few other slots. Rows map to slots by key hash.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, xxhash64

from starmart.functions.text import column
from starmart.llm.expressions import constant_array, pack_row, unpack_row

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table, which does not depend on the data.
MAX_SLOTS = 2**21


def assign_slots_to_shards(
    shards: Sequence[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot. Order and duplicates in `shards` are ignored."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime below {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(shards) <= slots:
        raise ValueError(f"a table of {slots} slots cannot serve {len(shards)} shards")
    assignments: list[int | None] = [None] * slots
    preferences = {shard: _preferences(shard, slots) for shard in shards}
    for shard in islice(cycle(shards), slots):
        assignments[
            next(slot for slot in preferences[shard] if assignments[slot] is None)
        ] = shard
    return assignments


def with_shards(
    docs: DataFrame,
    shards: Sequence[int],
    *,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `shard` and `shard_order`, a pseudo-random sort key within the shard, without a shuffle.

    Both depend only on the key's string value, so they are deterministic across runs and equal for
    equal keys. Null is a valid key, and the other columns may have any type. Existing columns of
    the same names are replaced. Empty input gives empty output.
    """
    assignments = constant_array(assign_slots_to_shards(shards, slots), "int")
    lookup = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(assignments).alias("slot", "shard")
    )
    key_hash = xxhash64(column(key).cast("string"))
    slot = pmod(key_hash, lit(slots)).cast("int")
    rows = pack_row(docs, slot=slot, shard_order=xxhash64(key_hash))
    return unpack_row(rows.join(broadcast(lookup), "slot"), "shard", "shard_order")


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Repartition and sort `with_shards` output by shard. Spark splits large shards across tasks."""
    return sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "shard_order"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write `with_shards` output to a new folder as sorted Parquet files partitioned by `shard`."""
    sort_by_shard(sharded).write.partitionBy("shard").parquet(folder)


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any step visits every slot because `slots` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
