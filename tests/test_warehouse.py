"""Tests for warehouse loads, updates, drops, reopening, keyed tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse import Warehouse, filesystem
from spokehouse.schema import TableSpec
from spokehouse.scratch import ScratchDirectory, get_scratch_root
from spokehouse.sources.keyed import KeyedTable
from tests.builders import make_df, reopen_warehouse, settings, stopping_at
from tests.compare import collect_sorted_rows

COUNTS = TableSpec("counts", {"name": "string", "n": "bigint"}, defaults={"n": "-1"})


def counts(warehouse, **values):
    return make_df(warehouse.spark, "name string, n int", values.items())


def read_via_catalog(warehouse):
    return collect_sorted_rows(warehouse.spark.table(f"{warehouse.database}.counts"))


def doubled(rows):
    return rows.withColumn("n", col("n") * 2)


def test_missing_table_reads_as_empty_and_can_be_dropped(warehouse):
    warehouse.drop(COUNTS)
    assert warehouse.read(COUNTS).dtypes == list(COUNTS.columns.items())
    assert collect_sorted_rows(warehouse.read(COUNTS)) == [] and not warehouse.exists(
        COUNTS
    )


def test_reading_corrupt_table_raises(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append(COUNTS, counts(warehouse, a=1))
    for file in tmp_path.rglob("*.parquet"):
        # Simulate file corruption.
        file.write_bytes(b"?" * file.stat().st_size)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read(COUNTS).collect()


def test_append_resolves_columns_by_name_and_fills_defaults(spark, warehouse):
    warehouse.append(
        COUNTS, make_df(spark, "extra int, n int, name string", [(0, 1, "a")])
    )
    warehouse.append(COUNTS, make_df(spark, "name string", [("b",)]))
    assert warehouse.append(COUNTS, counts(warehouse)) == 0
    assert warehouse.loads(COUNTS) == [1, 2]
    assert read_via_catalog(warehouse) == [("a", 1), ("b", -1)]


def test_rewriting_load_overwrites_only_its_partition(warehouse):
    for load_no, values in [
        (1, {"a": 1}),
        (2, {"b": 2}),
        (3, {"c": 3}),
        (2, {"d": 4}),
        (3, {}),
    ]:
        warehouse.write(COUNTS, counts(warehouse, **values), load_no)
    assert collect_sorted_rows(warehouse.read(COUNTS)) == [("a", 1), ("d", 4)]
    assert collect_sorted_rows(warehouse.read(COUNTS, before=2)) == [("a", 1)]


def test_named_update_is_idempotent_across_failures_and_restarts(warehouse):
    warehouse.append(COUNTS, counts(warehouse, a=1))
    warehouse.append(COUNTS, counts(warehouse, b=2))
    snapshot_df = warehouse.read(COUNTS)

    with stopping_at("table_revisions"):
        warehouse.update(COUNTS, doubled, once="double")
    assert read_via_catalog(warehouse) == [("a", 1), ("b", 2)]

    for _ in range(2):
        warehouse = reopen_warehouse(warehouse)
        warehouse.update(COUNTS, doubled, once="double")
        assert read_via_catalog(warehouse) == [("a", 2), ("b", 4)]
    assert warehouse.loads(COUNTS) == [1, 2]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]


def test_only_current_and_previous_revisions_are_retained(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for n in range(3):
        warehouse.replace(COUNTS, counts(warehouse, a=n))
    assert sorted(folder.name for folder in tmp_path.glob("counts_*")) == [
        "counts_r2",
        "counts_r3",
    ]
    assert warehouse.leftovers() == [f"{warehouse.location}/counts_r2"]
    assert read_via_catalog(warehouse) == [("a", 2)]


def test_drop_deletes_data_and_clears_update_history(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        warehouse.append(COUNTS, counts(warehouse, a=1))
        warehouse.update(COUNTS, doubled, once="double")
        assert read_via_catalog(warehouse) == [("a", 2)]
        warehouse.drop(COUNTS)
        assert not list(tmp_path.glob("counts_*")) and unrelated_file.exists()


def test_drop_retains_files_from_earlier_application_but_excludes_them_from_reads(
    spark, tmp_path
):
    original = Warehouse(spark, tmp_path / "it's a folder")
    original.append(COUNTS, counts(original, a=1))
    reopened = reopen_warehouse(original)
    assert collect_sorted_rows(reopened.read(COUNTS)) == [("a", 1)]

    reopened.drop(COUNTS)
    assert list(tmp_path.rglob("counts_r0/**/*.parquet"))
    assert collect_sorted_rows(reopen_warehouse(reopened).read(COUNTS)) == []


@pytest.mark.parametrize("values", [{}, {"b": 2}])
def test_load_overwrite_after_restart_persists_without_deleting_files(
    spark, tmp_path, values
):
    original = Warehouse(spark, tmp_path)
    original.write(COUNTS, counts(original, a=1), 1)
    original_files = set(tmp_path.rglob("*.parquet"))
    reopened = reopen_warehouse(original)
    reopened.write(COUNTS, counts(reopened, **values), 1)
    assert (
        read_via_catalog(reopened)
        == collect_sorted_rows(reopen_warehouse(reopened).read(COUNTS))
        == list(values.items())
    )
    assert original_files <= set(tmp_path.rglob("*.parquet"))


def test_bucket_count_is_fixed_at_warehouse_creation(spark, tmp_path):
    with settings(spark, {"spark.spokehouse.buckets": "3"}):
        original = Warehouse(spark, tmp_path)
    assert reopen_warehouse(original).buckets == 3


def test_rejects_conflicting_or_invalid_database_name(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, tmp_path, warehouse.database)
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse(spark, tmp_path, "no; good")


@pytest.mark.parametrize("compact_after", [2, 100])
def test_keyed_table_merge_applies_upserts_and_deletes(warehouse, compact_after):
    table, expected = KeyedTable(warehouse, COUNTS, ["name"], compact_after), {}
    changes = [{"a": 1, "b": 1}, {"a": 2, "c": 2}, {"b": 0}, {"c": 0, "d": 4}, {"b": 5}]
    for load_no, change in enumerate(changes, 1):
        previous_rows = sorted(expected.items())
        expected = {name: n for name, n in {**expected, **change}.items() if n}
        for _ in range(2):
            table.merge(counts(warehouse, **change), load_no, remove_if=col("n") == 0)
        assert (
            collect_sorted_rows(table.read())
            == read_via_catalog(warehouse)
            == sorted(expected.items())
        )
        assert collect_sorted_rows(table.read(before=load_no)) == previous_rows
    assert collect_sorted_rows(
        table.read(matching=counts(warehouse, a=0, c=0).drop("n"))
    ) == [("a", 2)]


def test_scratch_directory_uses_shared_root_and_deletes_only_itself(spark):
    other_scratch = ScratchDirectory(spark)
    with ScratchDirectory(spark) as scratch:
        materialized_df, metrics = scratch.measure(spark.range(5), total=F.sum("id"))
        assert (materialized_df.count(), metrics.total) == (5, 10)
        assert Path(scratch.folder).parent == Path(get_scratch_root(spark))
    assert not filesystem.exists(spark, scratch.folder)
    assert filesystem.exists(spark, other_scratch.folder)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
