"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import queries as models
from spokehouse.network import queries as network
from spokehouse.plans import queries as plans
from spokehouse.quality import queries as quality
from spokehouse.reports import queries as reports
from spokehouse.steps import queries as steps
from spokehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, steps, quality, reports, network, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
