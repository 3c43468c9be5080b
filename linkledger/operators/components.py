"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbour with the smallest hash, until no edges remain. This shrinks
the graph by a constant factor regardless of topology, so even a long chain needs only O(log n) iterations, and a
high-degree node costs no more than a partial aggregate. Before each iteration, every task rewrites its partition's
edges as star graphs, like a map-side combiner, so that locally connected nodes contract in a single step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import skew_join
from linkledger.operators.scratch import materialize

# Number of Arrow batches a task processes at a time: half a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the id of one of its member nodes.

    Args:
        edges: two columns of 64-bit node ids.
    """
    contractions: list[DataFrame] = []
    remaining = _normalize_edges(edges.toDF("a", "b"))
    while not contractions or not remaining.isEmpty():
        remaining = materialize(
            _build_local_star_edges(remaining, seed=len(contractions))
        )
        leaders = materialize(
            remaining.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(neighbour, xxhash64({len(contractions)}, neighbour)) AS leader"
                )
            )
        )
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = skew_join(
                remaining, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            remaining = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        remaining = _normalize_edges(remaining)
    components = contractions.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(contractions):
        merged = skew_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return materialize(components) if contractions else components


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, given the edges ``a[i], b[i]``."""
    root = np.arange(n_nodes)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _build_local_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite each local component as a star centred on its smallest-hash node, preserving connectivity."""

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints]
            centres = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"a": nodes[nodes != centres], "b": centres[nodes != centres]}
            )

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    return hashed.mapInArrow(build_stars, "a BIGINT, b BIGINT")
