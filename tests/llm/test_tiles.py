"""Test that tiling skewed buckets preserves connectivity and avoids quadratic cost for large components."""

from itertools import pairwise

import numpy as np

from ovenbird.llm.tiles import connect_in_buckets
from tests.llm.support import make_df, collect_rows


def test_connects_large_component_without_all_pairs_comparison(spark):
    dense_cluster = [0] * 2000
    chain = [1, 2, 3]
    isolated = [10, 20]
    positions = dense_cluster + chain + isolated
    nodes_df = make_df(
        spark,
        [(7, node, position) for node, position in enumerate(positions)],
        "bucket long, node long, place long",
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def find_edges(batch):
        nodes, node_positions = (
            batch.rows[name].to_numpy() for name in ("node", "place")
        )
        for start, stop in pairwise(batch.bounds):
            for row_index in range(start, stop):
                candidates = np.arange(batch.first_partner[row_index], stop)
                comparison_count.add(len(candidates))
                neighbours = nodes[
                    candidates[
                        abs(node_positions[candidates] - node_positions[row_index]) <= 1
                    ]
                ]
                yield neighbours, np.full(len(neighbours), nodes[row_index])

    roots = collect_rows(connect_in_buckets(nodes_df, 20, find_edges))
    assert roots == [(node, 0) for node in range(1, len(dense_cluster + chain))]
    # Per-row comparisons: half a tile in each of two passes, plus the five nodes outside the cluster (all-pairs: 1,000).
    assert 0 < comparison_count.value < 1.1 * (2 * 10 + 5) * len(positions)
