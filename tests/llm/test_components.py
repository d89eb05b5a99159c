"""Test connected components against a set-union reference implementation."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm.components import label_components_by_min_id, spanning_links
from spokehouse.scratch import ScratchDirectory
from tests.compare import collect_sorted_rows
from tests.llm.corpus import find_connected_components


def test_labels_path_star_and_random_graphs_with_min_id(spark, rng):
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(path_nodes),
        *((399, leaf) for leaf in range(200, 399)),
    ]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(120)] * 2
    nodes_df = spark.range(700).selectExpr("id AS node", "1000 - id AS id")

    edges_df = spark.createDataFrame(edges, "node long, other long")
    result_df = label_components_by_min_id(nodes_df, edges_df, ScratchDirectory(spark))

    components = enumerate(find_connected_components(700, edges))
    assert collect_sorted_rows(result_df) == [
        (node, 1000 - max(members)) for node, members in components if len(members) > 1
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_spanning_links_preserve_connected_components(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    spanning_edges = list(zip(*spanning_links(src, dst, 20)))
    assert len(spanning_edges) < 20 and find_connected_components(
        20, spanning_edges
    ) == find_connected_components(20, edges)
