"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a DataFrame to Parquet and reading it back truncates its lineage, protects it against
executor loss, and gives the planner accurate size statistics. The planner then broadcasts it
exactly when it is small, so the jobs need almost no broadcast hints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession

from spokehouse import filesystem
from spokehouse.metrics import WriteMetrics
from spokehouse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes keys and timestamps. The planner underestimates the size of such
# files, so avoid these options for large lookup tables.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


class ScratchDirectory:
    """A temporary directory under the scratch root, deleted when the application exits.

    As a context manager, it is deleted at the end of the ``with`` block instead. Set ``dense`` to
    write more compact files for results with as many rows as the job's input.
    """

    def __init__(self, spark: SparkSession, *, dense: bool = False) -> None:
        self.spark = spark
        self._options = COMPACT_PARQUET_OPTIONS if dense else {}
        self.folder = f"{get_scratch_root(spark)}/spokehouse-{uuid.uuid4().hex}"
        self._own_folder = filesystem.OwnedDirectory(spark, self.folder)
        self._own_folder.remove_at_exit()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._own_folder.remove()

    def materialize(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.options(**self._options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def measure(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
        """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
        write_metrics = WriteMetrics(rows, **metrics)
        materialized_df = self.materialize(write_metrics.rows)
        return materialized_df, write_metrics.result(lambda: materialized_df)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch directory that lasts until the application exits."""
    return ScratchDirectory(rows.sparkSession).materialize(rows)
