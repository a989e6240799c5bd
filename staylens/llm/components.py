"""Connected components, computed by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import rebatch
from staylens.llm.frames import salted_left_join
from staylens.sources.workspace import materialize

# Each edge points from a node to a node with a smaller id.
EDGE_SCHEMA = "node bigint, root bigint"
_EDGES_PER_BATCH = 1 << 19


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star: one edge from each non-root node to the minimum id, sorted by node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def connected_components(
    edges: DataFrame, links_at_once: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its component. Roots have no row of their own.

    Edges are partitioned by their larger endpoint, so the root of a huge component does not skew one task.
    The number of iterations is polylogarithmic in the component size, and each one is checkpointed.
    """
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            partitioned_edges.mapInArrow(
                lambda batches: _contract_partition(batches, links_at_once), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        edges = salted_left_join(edges, parents, "root", F.col("node"))
        edges = edges.select("node", F.coalesce("parent", "root").alias("root"))


def _contract_partition(
    batches: Iterable[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in rebatch(batches, links_at_once):
        edges = pa.concat_batches([*carryover, batch])
        edges = contract_to_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
        # Carry over the last edge, since its node may have more edges in the next batch.
        carryover = [edges[-1:].cast(batch.schema)]
        yield edges[:-1]
    yield from carryover


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(((F.max("is_leaf") == 1) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
