"""Community detection on an undirected, weighted graph by modularity optimization."""

from __future__ import annotations

import itertools
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from spokehouse.operators.components import connected_components
from spokehouse.operators.dedup import first_per_key
from spokehouse.scratch import ScratchDirectory


class _AssignmentEvaluation(NamedTuple):
    """A community assignment with its modularity score and the best move for each node.

    ``nodes`` holds each ``node``, its ``community``, its best ``target`` community and the ``gain``
    from moving there. ``score`` is the modularity times the squared graph volume, which is an
    integer. ``restless`` counts the nodes whose target differs from their current community.
    """

    nodes: DataFrame
    score: Decimal
    restless: int

    @property
    def assignment(self) -> DataFrame:
        return self.nodes.select("node", "community")


def find_communities(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Assign a ``community`` label to each ``node`` using the Louvain method.

    Edges have distinct endpoints ``src`` and ``dst`` and an integer ``weight``; direction is
    ignored. Moves of single nodes alternate with merges of whole communities until neither improves
    modularity. The result is never worse than the baseline of grouping each node with its
    highest-weight neighbour. All sums are over integers, so partitioning does not affect the result.
    """
    # Zero-weight self-loops ensure that a node's current community is always a candidate.
    symmetric_edges = edges.selectExpr(
        "stack(4, src, dst, weight, dst, src, weight, src, src, 0L, dst, dst, 0L)"
        " AS (node, other, weight)"
    )
    adjacency, metrics = scratch.measure(
        symmetric_edges.groupBy("node", "other").agg(F.sum("weight").alias("weight")),
        volume=F.sum("weight"),
    )
    if not metrics.volume:
        return _init_singleton_communities(adjacency)
    best = _optimize_modularity(
        adjacency, _init_singleton_communities(adjacency), metrics.volume, scratch
    )

    top_neighbours = scratch.materialize(
        first_per_key(adjacency, ["node"], [-col("weight"), "other"])
    )
    baseline_edges = top_neighbours.selectExpr("node AS src", "other AS dst")
    baseline_components = connected_components(
        top_neighbours, baseline_edges, scratch
    ).select("node", "component")
    baseline = _evaluate_assignment(
        adjacency,
        baseline_components.toDF("node", "community"),
        metrics.volume,
        scratch,
    )
    if baseline.score > best.score:
        best = _optimize_modularity(
            adjacency, baseline.assignment, metrics.volume, scratch
        )
    return best.assignment


def _init_singleton_communities(adjacency: DataFrame) -> DataFrame:
    return adjacency.filter("node = other").selectExpr("node", "node AS community")


def _with_communities(adjacency: DataFrame, assignment: DataFrame) -> DataFrame:
    return adjacency.join(assignment, "node").join(
        assignment.toDF("other", "target"), "other"
    )


def _optimize_modularity(
    adjacency: DataFrame, assignment: DataFrame, volume: int, scratch: ScratchDirectory
) -> _AssignmentEvaluation:
    """Alternate local moves on the node graph and the community graph until convergence."""
    while True:
        node_result = _run_local_moves(adjacency, assignment, volume, scratch)
        community_graph = _with_communities(adjacency, node_result.assignment).groupBy(
            "community", "target"
        )
        community_graph = scratch.materialize(
            community_graph.agg(F.sum("weight")).toDF(*adjacency.columns)
        )
        community_result = _run_local_moves(
            community_graph,
            _init_singleton_communities(community_graph),
            volume,
            scratch,
        )
        if community_result.score == node_result.score:
            return node_result
        merge_mapping = community_result.assignment.toDF("community", "merged")
        assignment = node_result.assignment.join(merge_mapping, "community").select(
            "node", "merged"
        )
        assignment = assignment.toDF("node", "community")


def _run_local_moves(
    adjacency: DataFrame, assignment: DataFrame, volume: int, scratch: ScratchDirectory
) -> _AssignmentEvaluation:
    """Move nodes between communities until no single move improves modularity.

    Simultaneous moves can conflict. To keep two singletons from swapping communities, a singleton
    ``waits`` if its target has a lower total degree. A hash-based sample of the other nodes moves,
    and an iteration is accepted only if the overall score improves; the sample fraction grows or
    shrinks accordingly. The node with the highest gain always moves, which guarantees progress
    because that move alone always improves the score.
    """
    best = _evaluate_assignment(adjacency, assignment, volume, scratch)
    sample_fraction = 0.5
    for seed in itertools.count():
        if not best.restless:
            return best
        max_gain_node = best.nodes.selectExpr("max_by(node, (gain, node))").scalar()
        is_sampled = (
            pmod(xxhash64(lit(seed), "node"), lit(2**30)) + 1 <= sample_fraction * 2**30
        )
        target = when(
            is_sampled & ~col("waits") | (col("node") == max_gain_node), col("target")
        )
        candidate_assignment = best.nodes.select(
            "node", coalesce(target, "community").alias("community")
        )
        candidate = _evaluate_assignment(
            adjacency, candidate_assignment, volume, scratch
        )
        if candidate.score > best.score:
            best = candidate
            sample_fraction = min(2 * sample_fraction, 1.0)
        else:
            sample_fraction /= 3


def _evaluate_assignment(
    adjacency: DataFrame, assignment: DataFrame, volume: int, scratch: ScratchDirectory
) -> _AssignmentEvaluation:
    def sum_weight_by(column: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(column)).cast("decimal(18)")

    other_members_degree = "(target_degree - if(community = target, degree, 0))"
    target_order = "(fit, community = target, target)"
    is_singleton = "bool_or(community = target AND degree = target_degree)"
    target_has_lower_degree = (
        "if(target_degree = degree, target < community, target_degree < degree)"
    )
    nodes = (
        _with_communities(adjacency, assignment)
        .groupBy("node", "community", "target")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(if(node = other, 0, weight)) AS bond"),
        )
        .withColumn("target_degree", sum_weight_by("target"))
        .withColumn("degree", sum_weight_by("node"))
        .withColumn(
            "fit",
            expr(
                f"CAST(bond AS DECIMAL(18)) * {volume} - degree * {other_members_degree}"
            ),
        )
        .groupBy("node", "community")
        .agg(
            expr(f"max_by(target, {target_order}) AS target"),
            expr(
                f"{is_singleton} AND max_by({target_has_lower_degree}, {target_order}) AS waits"
            ),
            expr("max(fit) - max(if(community = target, fit, NULL)) AS gain"),
            expr(
                f"max(CAST(weight AS DECIMAL(18)) * {volume} - degree * target_degree)"
                " FILTER (WHERE community = target) AS part"
            ),
        )
    )
    improvable_count = count_if(col("gain") > 0)
    materialized, metrics = scratch.measure(
        nodes, score=F.sum("part"), restless=improvable_count
    )
    return _AssignmentEvaluation(materialized, metrics.score, metrics.restless)
