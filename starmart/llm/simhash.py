"""Near-duplicate detection with SimHash and covering locality-sensitive hashing.

A covering family guarantees that, for any two fingerprints within the Hamming radius, some mask
clears all the bits in which they differ (Pagh, "Locality-sensitive Hashing without False
Negatives", 2016). Comparing fingerprints that match under a mask therefore finds every such pair.

Exact duplicates are collapsed to one fingerprint first. Tasks emit a spanning forest of the edges
they find rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from starmart.llm.batches import configure_arrow_batch_size
from starmart.llm.expressions import constant_array, null_to_empty, pack_row, unpack_row
from starmart.operators.graph import connected_components
from starmart.operators.joins import join_lookup
from starmart.sources.scratch import materialize

ALL_BITS_MASK = 2**64 - 1
HASH_SEED = 42
# The number of masks doubles with each bit of radius.
MAX_HAMMING_RADIUS = 5
# A bucket with more distinct fingerprints than this is skewed and split by a second covering family.
CROWDED_BUCKET = 2_048
# Sample one in this many fingerprints to detect skewed buckets. Does not affect results.
CENSUS_STEP = 32


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. A text shorter than `shingle_words` is one shingle. Null and blank texts give zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "bigint")(null_to_empty(text).cast("binary"))


def build_covering_masks(radius: int, bits: int = ALL_BITS_MASK) -> list[int]:
    """Build masks that each keep about half of `bits`, so any `radius` bits are cleared by one mask.

    Every bit gets a non-zero label of `radius + 1` binary digits, and mask `v` keeps the bits whose
    label has an odd dot product with `v`. Any `radius` labels are orthogonal to some non-zero `v`.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_HAMMING_RADIUS} bits")
    vectors = range(1, 2 ** (radius + 1))
    positions = [pos for pos in range(64) if bits >> pos & 1]
    labels = dict(zip(positions, cycle(reversed(vectors))))
    return [
        sum(
            1 << pos
            for pos, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return `source, target` edges between distinct near-duplicate `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `radius`.

    Members of a skewed bucket match on the bits of its mask, so a covering family over the
    remaining bits splits it without losing a pair. That leaves about 16 free bits, which caps a
    bucket at about 2^16 members regardless of the number of near duplicates.
    """
    masks = build_covering_masks(radius)
    refined_masks = [
        mask | submask
        for mask in masks
        for submask in build_covering_masks(radius, ALL_BITS_MASK ^ mask)
    ]
    fingerprint = col("fingerprint")
    bucket_cols = ["table", "key"]

    def assign_buckets(df: DataFrame) -> DataFrame:
        masked = df.select(
            fingerprint, posexplode(_masks_to_array(masks)).alias("table", "mask")
        )
        return masked.withColumn("key", fingerprint.bitwiseAND(col("mask")))

    sample = assign_buckets(
        fingerprints.filter(xxhash64(fingerprint) % CENSUS_STEP == 0)
    )
    skewed_buckets = materialize(
        sample.groupBy(*bucket_cols)
        .count()
        .filter(col("count") * CENSUS_STEP > CROWDED_BUCKET)
    )
    bucketed = assign_buckets(fingerprints)
    if not skewed_buckets.isEmpty():
        split_masks = F.slice(
            _masks_to_array(refined_masks), col("table") * len(masks) + 1, len(masks)
        )
        row_masks = when(col("count").isNull(), array("mask")).otherwise(split_masks)
        bucketed = join_lookup(bucketed, skewed_buckets, bucket_cols).withColumn(
            "mask", explode(row_masks)
        )
    return (
        bucketed.select(
            xxhash64("mask", fingerprint.bitwiseAND(col("mask"))).alias("bucket"),
            fingerprint,
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_bucket_edges, radius=radius), "source bigint, target bigint"
        )
    )


def cluster_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` per row, using each cluster's smallest id.

    A cluster is a connected component of fingerprints that differ in at most `radius` bits. Null
    and empty texts share fingerprint zero. Duplicate rows are preserved. Null ids are clustered
    normally, but `component_id` is null only if there is no other id. Other columns are ignored.
    """
    clustered = _with_representatives(docs, shingle_words, radius)
    return clustered.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, per `cluster_near_duplicates` cluster: the smallest id.

    Ties are broken by the smallest text hash. Texts are shuffled once.
    """
    clustered = _with_representatives(docs, shingle_words, radius)
    representatives = clustered.filter(col("identity") == col("leader")).select(
        "identity"
    )
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    # Cast to the exact type of the materialized column so the join can reuse the window's shuffle.
    identity = _row_identity().cast(representatives.schema["identity"].dataType)
    numbered = pack_row(docs, identity=identity).withColumn(
        "repeat", row_number().over(dedup_window)
    )
    return unpack_row(
        numbered.filter("repeat = 1").join(representatives, "identity", "left_semi")
    )


def _row_identity() -> Column:
    """Return a struct that identifies a row and sorts preferred representatives first."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `leader` (its cluster's smallest identity)."""
    configure_arrow_batch_size(docs.sparkSession)
    rows = materialize(
        docs.select(
            _row_identity().alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    aggregations = F.min("identity").alias("first"), F.count("*").alias("rows")
    distinct_fingerprints = materialize(rows.groupBy("fingerprint").agg(*aggregations))
    edges = materialize(find_near_duplicate_edges(distinct_fingerprints, radius))
    components = materialize(
        distinct_fingerprints.join(
            connected_components(edges).toDF("fingerprint", "component"), "fingerprint"
        )
    )
    representatives = materialize(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = join_lookup(components, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    duplicate_lookup = materialize(
        distinct_fingerprints.join(assignments, "fingerprint", "left")
        .filter("rows > 1 OR leader IS NOT NULL")
        .select("fingerprint", coalesce("leader", "first").alias("leader"))
    )
    joined = join_lookup(rows, duplicate_lookup, ["fingerprint"], identity=["identity"])
    return joined.withColumn("leader", coalesce("leader", "identity"))


def _masks_to_array(masks: list[int]) -> Column:
    return constant_array(np.array(masks, np.uint64).view(np.int64), "bigint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = b"".join(
        map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within each bucket. Input is sorted, so only a batch's last bucket is buffered."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        yield _build_spanning_forest(*complete, radius)
    yield _build_spanning_forest(*pending, radius)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run union-find on near pairs in each bucket, vectorized across buckets one offset at a time."""
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(buckets))
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            break
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        sources = row_to_node[matches]
        targets = row_to_node[matches + offset]
        while ((left := root[sources]) != (right := root[targets])).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[root[has_parent]]}
    )
