"""Graph algorithms whose iteration count is logarithmic in the depth of the graph.

Each iteration is materialized to shared storage, so losing an executor only reruns its tasks from
that iteration.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    xxhash64,
)

from starmart.operators.joins import join_lookup
from starmart.operators.reshape import union_tables
from starmart.sources.scratch import materialize

# Number of edges a task buffers in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each node that `edges` (`source`, `target`) connects to another.

    The component id is an arbitrary node of the component. Each iteration partitions the edges
    across the cluster and computes local components within each chunk. A node assigned different
    roots by different chunks connects those roots in the next, much smaller graph. The result is
    correct for any partitioning, so the edges of a high-degree node may span many tasks.
    """
    dtype = dict(edges.dtypes)["source"]
    levels: list[DataFrame] = []
    edges = edges.filter(col("source") != col("target"))
    while not levels or not edges.isEmpty():
        ordered = edges.selectExpr(
            "least(source, target) AS a", "greatest(source, target) AS b"
        )
        symmetric = ordered.distinct().selectExpr(
            "stack(2, a, b, b, a) AS (source, target)"
        )
        # Reseed the hash priorities each iteration, so that even a path of consecutive ids shrinks
        # by a constant factor.
        priorities = {
            f"{c}_lot": xxhash64(lit(len(levels)), c) for c in symmetric.columns
        }
        local_roots = (
            symmetric.hint("rebalance", "source")
            .sortWithinPartitions("source", "target")
            .withColumns(priorities)
            .mapInArrow(
                _make_chunk_merger(LINKS_PER_CHUNK),
                f"node {dtype}, root {dtype}, is_source boolean",
            )
        )
        # Prefer the root from a chunk where the node is a source, since it has seen the node's
        # neighbours. A node has at most one root per chunk.
        labels = materialize(
            local_roots.groupBy("node").agg(
                F.max(struct("is_source", "root"))["root"].alias("component"),
                collect_set("root").alias("roots"),
            )
        )
        levels.append(labels.select("node", "component"))
        edges = labels.select(
            col("component").alias("source"), explode("roots").alias("target")
        ).filter(col("source") != col("target"))

    components = levels.pop()
    for level in reversed(levels):
        relabelled = join_lookup(
            level, components.toDF("component", "_final"), ["component"]
        )
        components = materialize(
            relabelled.select(
                "node", coalesce("_final", "component").alias("component")
            )
        )
    return components


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each `source` to its terminal node, given one `target` per `source`.

    Returns `source, target, hops`; the last two are null for paths that enter a cycle. Pointer
    jumping doubles the distance covered in each iteration. Terminating paths exist at every length
    up to the longest, so once an iteration resolves none, all remaining paths lead into cycles.
    """
    pending = successors.selectExpr("source", "target", "1L AS hops", "false AS ended")
    resolved: list[DataFrame] = []
    while not resolved or not resolved[-1].isEmpty():
        next_hops = union_tables([pending, *resolved]).toDF(
            "target", "_target", "_hops", "_ended"
        )
        advanced = materialize(
            join_lookup(pending, next_hops, ["target"]).selectExpr(
                "source",
                "coalesce(_target, target) AS target",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(_ended, true) AS ended",
            )
        )
        resolved.append(advanced.filter("ended"))
        pending = advanced.filter("NOT ended")
    return union_tables([*resolved, pending]).selectExpr(
        "source", "IF(ended, target, NULL) AS target", "IF(ended, hops, NULL) AS hops"
    )


def _make_chunk_merger(chunk_size: int) -> Callable:
    """Build a `mapInArrow` function that maps each node to its component's root within a chunk.

    The root is the node with the smallest hash priority (`source_lot` or `target_lot`).
    """

    def merge_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [chunk["source"], chunk["target"]]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        num_nodes = len(endpoints.dictionary)
        priorities = np.empty(num_nodes, dtype=np.int64)
        priorities[codes] = np.concatenate([chunk["source_lot"], chunk["target_lot"]])
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        source, target = np.split(np.argsort(priority_order)[codes], 2)

        root = np.arange(num_nodes)
        while ((left := root[source]) != (right := root[target])).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        is_source = np.bincount(source, minlength=num_nodes) > 0
        return pa.record_batch(
            {"node": nodes, "root": nodes.take(root), "is_source": is_source}
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield merge_chunk(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield merge_chunk(pa.concat_batches(buffer))

    return merge_chunks
