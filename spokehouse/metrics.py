"""Collect aggregate metrics during a write, without an extra pass over the data."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row


class WriteMetrics:
    """Observes metrics on a DataFrame. Write the ``rows`` attribute, then call ``result``."""

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        self._metrics = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._metrics)

    def result(
        self, read_output: Callable[[], DataFrame], patience_seconds: float = 5
    ) -> Row:
        """Return the metrics as a Row with one field per metric.

        Observed metrics arrive through Spark's listener queue, which can drop events under load on
        a large cluster. To avoid blocking forever, the wait times out after ``patience_seconds``
        and the metrics are recomputed from ``read_output()``.
        """
        deadline = time.monotonic() + patience_seconds
        future = self._observation._jo.future()
        while not future.isCompleted():
            if time.monotonic() > deadline:
                return read_output().agg(*self._metrics).first()
            time.sleep(0.002)
        return Row(**self._observation.get)
