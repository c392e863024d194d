import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import jobs, simhash
from starmart.llm.simhash import (
    ALL_BITS_MASK,
    build_covering_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_preserves_conflicting_columns,
    lower_ascii,
    make_random_text,
    read_records,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import reference_connected_components, physical_plan, collect_rows


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_near_pairs(fingerprints, radius: int = 4) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS_MASK).bit_count() <= radius]


@pytest.mark.parametrize("radius", range(5))
@pytest.mark.parametrize(
    "bits", [ALL_BITS_MASK, ALL_BITS_MASK ^ build_covering_masks(4)[11]]
)
def test_masks_cover_every_bit_difference_within_radius(radius, bits):
    bit_values = [1 << bit for bit in range(64) if bits >> bit & 1]
    uncovered_diffs = np.array(
        [sum(flipped_bits) for flipped_bits in combinations(bit_values, radius)],
        np.uint64,
    )
    for mask in build_covering_masks(radius, bits):
        uncovered_diffs = uncovered_diffs[uncovered_diffs & np.uint64(mask) != 0]
    assert not len(uncovered_diffs)


def test_two_level_masks_select_most_bits():
    for mask in build_covering_masks(4):
        assert mask.bit_count() >= 32
        assert all(
            (mask | second_mask).bit_count() >= 47
            for second_mask in build_covering_masks(4, ALL_BITS_MASK ^ mask)
        )


def test_clusters_match_brute_force_comparison(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_records(corpus_dir, "documents")
    }
    edges = reference_near_pairs(set(fingerprints.values())) + [
        (fp, fp) for fp in fingerprints.values()
    ]
    expected = []
    for component in reference_connected_components(edges):
        doc_ids = [doc_id for doc_id, fp in fingerprints.items() if fp in component]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert collect_rows(jobs.group_near_copies(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize("crowded_bucket", [6, simhash.CROWDED_BUCKET])
def test_edges_preserve_connectivity_in_dense_clusters(
    table, as_if_large, monkeypatch, crowded_bucket
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded_bucket)
    monkeypatch.setattr(simhash, "CENSUS_STEP", 1)
    rng, fingerprints = random.Random(1), set()
    for centre in [rng.getrandbits(64) for _ in range(2)] * 60:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.add((centre ^ flip_mask) - 2**63)
    edges = collect_rows(
        simhash.find_near_duplicate_edges(
            table("fingerprint bigint", *zip(fingerprints)), 4
        )
    )
    assert reference_connected_components(edges) == reference_connected_components(
        reference_near_pairs(fingerprints)
    )


def test_clusters_null_ids_and_duplicate_rows(table):
    docs = table(
        DOCS_SCHEMA,
        (7, make_random_text(1)),
        (7, make_random_text(1)),
        (None, make_random_text(1)),
        (None, make_random_text(2)),
    )
    clusters_df = cluster_near_duplicates(with_conflicting_columns(docs))
    assert collect_rows(clusters_df, "doc_id", "component_id") == [
        (7, 7),
        (7, 7),
        (None, 7),
        (None, None),
    ]


def test_keeps_exactly_one_row_per_cluster(table, as_if_large):
    duplicates = [
        (doc_id, make_random_text(1)) for doc_id in (None, 7, 7, 8, 9, 10, 11)
    ]
    other_docs = [
        (None, make_random_text(2)),
        (None, make_random_text(2)),
        (8, make_random_text(3)),
        (2, None),
        (1, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(DOCS_SCHEMA, *duplicates, *other_docs))
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, ""),
        (7, make_random_text(1)),
        (8, make_random_text(3)),
        (None, make_random_text(2)),
    ]
    assert_preserves_conflicting_columns(deduplicated_df)


def test_deduplication_shuffles_text_once(table, as_if_large):
    plan = physical_plan(drop_near_duplicates(table(DOCS_SCHEMA, (1, "a"))))
    assert "Exchange" not in plan[: plan.index("Window")]
