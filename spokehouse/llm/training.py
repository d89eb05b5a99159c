"""Fit linear models on a bounded sample by training per shard and averaging the parameters.

For regularized log-linear models, parameter averaging is about as accurate as a single fit on all
shards (Mann et al., 2009), and it takes one Spark job instead of one per iteration.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.llm.words import release_memory

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 6


def average_over_shards(
    sample: DataFrame, fit: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Run ``fit`` on each ``shard`` and return the mean of the fitted parameters.

    Each shard is sorted by all columns first, so the result does not depend on partitioning.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        params = fit(
            shard.sort_by([(name, "ascending") for name in shard.column_names])
        )
        serialized_params = params.astype("<f4").tobytes()
        release_memory()
        return pa.table({"shard": shard["shard"][:1], "fitted": [serialized_params]})

    shards = sample.withColumn("shard", col("shard").cast("long")).groupBy("shard")
    shard_results = sorted(
        shards.applyInArrow(fit_shard, "shard long, fitted binary").collect()
    )
    return np.mean([np.frombuffer(row.fitted, "<f4") for row in shard_results], axis=0)


def minimize(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS until the relative loss decrease is within ``tolerance``.

    ``objective`` must return a positive loss and its gradient.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any():
        step = -_apply_inverse_hessian(history, gradient)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 4
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= tolerance * loss:
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
