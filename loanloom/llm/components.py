"""Connected components of a graph with 64-bit node IDs, computed by iterative contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import Batches
from loanloom.operators.joins import lookup_join
from loanloom.workspace import materialize

# 8 MB of edges. Distributed contraction continues until at most this many edges remain.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, remainder_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node in ``edges`` (``node``, ``other``).

    A component's ID is one of its node IDs. Each round merges every node into the node with the lowest random rank
    among itself and its neighbours, which removes a constant fraction of the nodes even in a long chain. Partial
    aggregation and salted joins handle skew from high-degree nodes. Every step is materialized, so losing an executor
    only requires recomputing one step.
    """
    edges = _materialize_edges(edges)
    contractions = []
    while edges.count() > remainder_links:
        rank_expr = f"xxhash64(neighbour, {len(contractions)})"
        leaders = materialize(
            edges.selectExpr(
                "explode(array(node, other)) as member", "array(node, other) as ends"
            )
            .selectExpr("member as node", "explode(ends) as neighbour")
            .groupBy("node")
            .agg(F.expr(f"min_by(neighbour, {rank_expr}) as leader"))
        )
        for _ in ("one end", "the other end"):
            edges = lookup_join(edges, leaders, ["node"]).selectExpr(
                "other as node", "leader as other"
            )
        edges = _materialize_edges(edges)
        contractions.append(leaders)

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node bigint, component bigint"
        )
    )
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, leader) as component")
        )
    return components


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. On input and output, ``labels[i]`` is the smallest index in the set of ``i``."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    )
    return materialize(canonical_edges.filter("node != other").distinct())


def _label_components_locally(batches: Batches) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *indices.reshape(2, -1))
        yield pa.record_batch([nodes, nodes[labels]], ["node", "component"])
