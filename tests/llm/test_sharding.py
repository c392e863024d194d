from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_digest

from starmart.llm import jobs, sharding
from starmart.llm.sharding import (
    DEFAULT_SLOTS,
    assign_slots_to_shards,
    with_shards,
    write_shards,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_preserves_conflicting_columns,
    assert_runs_in_the_jvm,
    read_records,
    with_conflicting_columns,
)
from tests.support import sort_nulls_last, physical_plan, collect_rows


def test_assigns_first_free_preferred_slot_round_robin(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert assign_slots_to_shards([2, 0, 1, 1], 7) == [1, 0, 1, 0, 2, 2, 0]


def test_shard_sizes_differ_by_at_most_one_slot():
    slot_counts = Counter(assign_slots_to_shards(range(100)))
    assert slot_counts.keys() == set(range(100))
    assert max(slot_counts.values()) - min(slot_counts.values()) == 1


def test_removing_shard_reassigns_few_other_slots():
    before = assign_slots_to_shards(range(64))
    after = assign_slots_to_shards(range(1, 64))
    assert (
        sum(old not in (0, new) for old, new in zip(before, after))
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (range(8), 7), ([0], 9), ([0], 1), ([0], 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        assign_slots_to_shards(shards, slots)


def test_routes_documents_unchanged_to_shard_of_hash_slot(spark, corpus_dir):
    def expected_shard(doc_id: int) -> int:
        return slot_to_shard[
            int.from_bytes(xxh64_digest(str(doc_id).encode(), 42), signed=True)
            % DEFAULT_SLOTS
        ]

    slot_to_shard = assign_slots_to_shards(jobs.SHARDS)
    sharded_df = jobs.shard_documents(spark, corpus_dir)
    assert collect_rows(sharded_df, "doc_id", "text", "shard") == sort_nulls_last(
        (doc["doc_id"], doc["text"], expected_shard(doc["doc_id"]))
        for doc in read_records(corpus_dir, "documents")
    )
    assert_runs_in_the_jvm(sharded_df)


def test_equal_keys_get_same_shard_without_shuffle(table):
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, (1, "a"), (1, None), (None, "b"), (None, ""))
    )
    sharded_df = with_shards(docs, range(50), slots=101)
    assert sorted(
        Counter(collect_rows(sharded_df, "doc_id", "shard", "shard_order")).values()
    ) == [2, 2]
    assert_preserves_conflicting_columns(sharded_df, "shard")
    assert "Exchange hashpartitioning" not in physical_plan(sharded_df)


def test_written_shards_are_sorted_and_complete(spark, tmp_path):
    write_shards(
        with_shards(spark.range(300), [7, 9], key="id", slots=11), str(tmp_path / "out")
    )
    tables_by_file = {
        file: pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")
    }
    assert {file.parent.name for file in tables_by_file} == {"shard=7", "shard=9"}
    assert sorted(
        n
        for shard_table in tables_by_file.values()
        for n in shard_table["id"].to_pylist()
    ) == list(range(300))
    assert all(
        shard_table == shard_table.sort_by("shard_order")
        for shard_table in tables_by_file.values()
    )
