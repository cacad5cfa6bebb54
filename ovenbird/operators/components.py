"""Connected components of an undirected graph.

The large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
converge in a logarithmic number of iterations, even on long chains. Each is an aggregation and a join, so the
neighbours of a high-degree node are never collected. Between iterations, each partition contracts its edges locally.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ovenbird.operators.joins import skew_safe_join
from ovenbird.operators.walks import map_batches
from ovenbird.sources.scratch import materialize

# Number of Arrow batches to contract at a time (about two million edges).
_BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    node_type = edges.dtypes[0][1]
    current_edges = edges.toDF("node", "root")
    while True:
        distinct_edges = current_edges.filter("node <> root").distinct()
        current_edges = materialize(
            map_batches(
                distinct_edges, _contract_edges, f"node {node_type}, root {node_type}"
            )
        )
        if _is_forest_of_stars(current_edges):
            return current_edges
        current_edges = _small_star(materialize(_large_star(current_edges)))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, as_leaf)")
    degrees = endpoints.groupBy("member").agg(
        F.max("as_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    return (
        skew_safe_join(edges, min_neighbours, "node")
        .select("root", "lowest")
        .union(min_neighbours)
        .toDF("node", "root")
    )


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find on the edges ``left``-``right`` and return each index's smallest connected index.

    ``labels`` is that mapping before these edges are added, initially ``arange``. It may be mutated, so do not reuse it.
    """
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for edges in map(pa.concat_batches, batched(batches, _BATCHES_PER_CONTRACTION)):
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = union_components(np.arange(len(nodes)), left, right)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes.take(leaves), nodes.take(roots[leaves])
