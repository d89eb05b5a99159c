"""Shortest paths in a weighted directed graph, using Bellman-Ford relaxation."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokehouse.scratch import ScratchDirectory

_ITERATIONS_PER_JOB = 4


def find_shortest_paths(
    edges: DataFrame, sources: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` and the fewest ``hops`` at that cost.

    ``edges`` has ``src``, ``dst`` and a non-negative integer ``weight``; ``sources`` has ``node``.
    There is no limit on path length.
    """
    # Zero-weight self-loops carry known distances forward, so each iteration reads them only once.
    nodes = edges.selectExpr("dst AS node").unionByName(sources).distinct()
    self_loops = nodes.selectExpr("node", "node AS dst", "0L AS weight", "0 AS hop")
    out_edges = edges.selectExpr("src AS node", "dst", "weight", "1 AS hop")
    all_edges = scratch.materialize(out_edges.unionByName(self_loops))

    distances = sources.selectExpr("node", "0L AS cost", "0 AS hops")
    for iteration in itertools.count(1):
        distances = (
            distances.join(all_edges, "node")
            .groupBy("dst")
            .agg(expr("min(struct(cost + weight AS cost, hops + hop AS hops)) AS best"))
            .selectExpr("dst AS node", "best.*")
        )
        if iteration % _ITERATIONS_PER_JOB == 0:
            distances, metrics = scratch.measure(distances, hops=F.max("hops"))
            # A path improved in iteration n has n hops, so a lower maximum means convergence.
            if (metrics.hops or 0) < iteration:
                return distances
