"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from facetframe.llm.arrays import gathered
from facetframe.operators.joins import LookupTable
from facetframe.scratch import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"
_EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (two bigint columns) to its ``root``, the smallest node in its component.

    In each iteration, every task reduces its local edges to star graphs, and pointer jumping then redirects every edge
    to the smallest root of its root. The number of iterations is logarithmic in the longest path. Edges are partitioned
    by leaf rather than by root, so even a very large component is spread over all tasks.
    """
    edges = edges.toDF("node", "root")
    while True:
        stars = checkpoint(
            edges.repartition("node").mapInArrow(_compute_local_components, EDGE_SCHEMA)
        )
        leaves = stars.where(col("node") != col("root"))
        parents = LookupTable(
            leaves.groupBy("node")
            .agg(F.min("root"), F.max("root"))
            .toDF("via", "next", "last"),
            ["via"],
        )
        with_grandparents = parents.join(leaves.withColumn("via", col("root")), "left")
        intermediate_nodes = with_grandparents.where(col("next").isNotNull()).select(
            "via"
        )
        multi_root_nodes = parents.table.where(col("next") != col("last")).select("via")
        if intermediate_nodes.union(multi_root_nodes).count() == 0:
            return stars.distinct()
        edges = with_grandparents.select("node", coalesce("next", "root").alias("root"))


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges from ``left`` to ``right``, and the smallest node connected to each."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices[: len(left)], node_indices[len(left) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return nodes, nodes[parent]


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in gathered(batches, _EDGES_PER_BATCH):
        yield pa.record_batch(
            list(
                find_component_roots(edges["node"].to_numpy(), edges["root"].to_numpy())
            ),
            ["node", "root"],
        )
