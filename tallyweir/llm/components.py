"""Distributed connected components by iterative graph contraction.

In each iteration, tasks compute the components of their local edges, every node merges into the
root with the lowest random priority that any task assigned it, and the edges are relabelled. An
iteration removes a constant fraction of the nodes in expectation (Lacki et al., 2018), and
usually nearly all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import coalesce_batches, mix64
from tallyweir.workspace import materialize

EDGE_BYTES = 16


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to ``root``, its component's representative.

    No step collects all edges of a node: minima are aggregated map-side, and the joins have one
    row per key on the lookup side, so AQE can split partitions skewed by high-degree nodes.
    """
    root_mappings = []
    edges = materialize(edges.select("a", "b").distinct())
    while edge_count := edges.count():
        contract = partial(
            _contract_to_stars,
            salt=len(root_mappings),
            max_bytes=2 * EDGE_BYTES * edges_per_task,
        )
        coalesced_edges = edges.coalesce(math.ceil(edge_count / edges_per_task))
        stars = materialize(
            coalesced_edges.mapInArrow(contract, "a LONG, b LONG, priority LONG")
        )
        mapping = materialize(
            stars.groupBy(F.col("a").alias("node")).agg(
                F.min_by("b", "priority").alias("root")
            )
        )
        root_mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(stars.filter("a <> b"), "a", mapping), "b", mapping
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize(relabelled.filter("a <> b").select(*endpoints).distinct())
    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    while root_mappings:
        roots = materialize(_relabel_nodes(root_mappings.pop(), "root", roots))
    return roots


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the lowest node in its component."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], salt: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from every node to its local component root."""
    for edges in coalesce_batches(batches, max_bytes):
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        priority = mix64(mix64(nodes) + np.uint64(salt)).view(np.int64)
        order = np.argsort(priority)
        a, b = np.argsort(order)[endpoints.reshape(2, -1)]
        roots = order[min_component_labels(a, b, len(nodes))]
        yield pa.record_batch(
            {"a": nodes[order], "b": nodes[roots], "priority": priority[roots]}
        )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
