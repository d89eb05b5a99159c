"""Weighted PageRank: the stationary distribution of a random walk over weighted edges.

Because teleportation is uniform, the scores are proportional to the solution of
``visits = 1 + M visits``, where ``M`` is the damped transition matrix. Propagating an estimate's
residual along the edges only shrinks it by the damping factor per iteration. After several
iterations, the estimate is therefore updated with the linear combination of propagated vectors
that minimizes the residual (restarted GMRES), which needs about a third as many iterations.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, struct

from spokehouse.operators.joins import stack_columns
from spokehouse.scratch import ScratchDirectory

_ITERATIONS_PER_JOB = 12

# The state stores the residual as ``push0`` and its value after k propagations as ``push<k>``.
# Adding ``push<k>`` to the estimate reduces the residual by the kth expression below.
_RESIDUAL_DELTA_EXPRS = [f"(push{k} - push{k + 1})" for k in range(_ITERATIONS_PER_JOB)]


def compute_pagerank(
    edges: DataFrame,
    scratch: ScratchDirectory,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return each ``node``'s PageRank as ``share``, within about ``tolerance`` relative error.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``, one row per pair. The walk follows an
    edge with probability ``damping``; otherwise, or at a dangling node, it teleports to any node.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges, graph_stats = scratch.measure(edges, edges=count("*"))
    if not graph_stats.edges:
        return edges.selectExpr("src AS node", "0D AS share")

    probability = (
        col("weight") * damping / F.sum("weight").over(Window.partitionBy("src"))
    )
    transitions = edges.select(
        col("src").alias("node"), "dst", probability.alias("chance")
    )
    # Self-loops with a null ``chance`` carry the state forward, so each iteration reads it once.
    nodes = stack_columns(edges, ["src", "dst"], "node").distinct()
    self_loops = nodes.withColumn("dst", col("node"))
    links = scratch.materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True)
    )

    state = links.filter("chance IS NULL").selectExpr(
        "node", "0D AS visits", "1D AS push0"
    )
    while True:
        for _ in range(_ITERATIONS_PER_JOB):
            state = _propagate_residual(state, links)
        state, metrics = _update_estimate(scratch.materialize(state))
        # The largest residual is an upper bound on every node's relative error.
        if metrics.largest_residual <= tolerance:
            return state.select("node", (col("visits") / metrics.visits).alias("share"))


def _propagate_residual(state: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate the state's last column along the edges and append the result as a new column."""
    _, *value_cols = state.columns
    passthrough = (
        expr(f"sum(if(chance IS NULL, {name}, 0)) AS {name}") for name in value_cols
    )
    propagated = expr(
        f"sum(coalesce(chance, 0) * {value_cols[-1]}) AS push{len(value_cols) - 1}"
    )
    return (
        state.join(links, "node")
        .groupBy(col("dst").alias("node"))
        .agg(*passthrough, propagated)
    )


def _update_estimate(state: DataFrame) -> tuple[DataFrame, Row]:
    """Add the propagated residuals to the estimate; return the new state and convergence metrics.

    Unit weights always reduce the residual, so they are the fallback if the fitted weights do worse.
    """
    candidates = []
    for weights in (
        _fit_least_squares_weights(state),
        np.ones(len(_RESIDUAL_DELTA_EXPRS)),
    ):
        visits_delta = " + ".join(
            f"{weight:.17e}D * push{k}" for k, weight in enumerate(weights)
        )
        residual_delta = " + ".join(
            f"{weight:.17e}D * {delta}"
            for weight, delta in zip(weights, _RESIDUAL_DELTA_EXPRS)
        )
        candidates.append(
            (expr(f"visits + {visits_delta}"), expr(f"push0 - ({residual_delta})"))
        )

    metric_exprs = (
        struct(
            F.sum(F.abs(residual)).alias("total_residual"),
            F.max(F.abs(residual)).alias("largest_residual"),
            F.sum(visits).alias("visits"),
        )
        for visits, residual in candidates
    )
    candidate_metrics = (
        state.agg(array(*metric_exprs).alias("outcomes")).first().outcomes
    )
    best_metrics = min(candidate_metrics)
    visits, residual = candidates[candidate_metrics.index(best_metrics)]
    return (
        state.select("node", visits.alias("visits"), residual.alias("push0")),
        best_metrics,
    )


def _fit_least_squares_weights(state: DataFrame) -> np.ndarray:
    """Solve the normal equations for the weighted sum of deltas that best fits the residual."""
    vectors = [*_RESIDUAL_DELTA_EXPRS, "push0"]
    pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    dot_products = ", ".join(f"sum({vectors[i]} * {vectors[j]})" for i, j in pairs)
    gram = np.zeros((len(vectors), len(vectors)))
    for (i, j), product in zip(
        pairs, state.selectExpr(f"array({dot_products}) AS sums").first().sums
    ):
        gram[i, j] = gram[j, i] = product

    # The deltas' norms differ by orders of magnitude, so normalize them to unit length first.
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    return np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-13)[0] / norms
