"""Test the balance and stability of the slot lookup table, and its use in shard assignment."""

from __future__ import annotations

from collections import Counter

import pytest

from spokehouse.llm.sharding import (
    assign_shards,
    build_slot_table,
    make_shard_names,
    write_shards,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm import corpus


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(make_shard_names(37))
    slot_counts = Counter(slot_table).values()
    assert len(slot_counts) == 37 and max(slot_counts) - min(slot_counts) <= 1
    assert build_slot_table(reversed(make_shard_names(37))) == slot_table


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_slot_table({"big": 3, "small": 1}, 1009)) == {
        "big": 757,
        "small": 252,
    }


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_slot_table(make_shard_names(50))
    after = build_slot_table(make_shard_names(51))
    num_reassigned = sum(old != new != "shard-00050" for old, new in zip(before, after))
    assert num_reassigned < 0.02 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (["a"], 9), ("abc", 2), ({"a": 0}, 7)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_distributes_rows_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(40_000), make_shard_names(8), key_column="id", slots=1009
    )
    slot_table = build_slot_table(make_shard_names(8), 1009)
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
    assert collect_sorted_rows(sharded_df.select("slot", "shard").distinct()) == list(
        enumerate(slot_table)
    )
    assert all(
        4_700 < row_count < 5_300
        for _, row_count in sharded_df.groupBy("shard").count().collect()
    )


def test_write_preserves_edge_case_rows_and_colocates_equal_keys(spark, rng, tmp_path):
    docs_df = corpus.documents(spark, corpus.generate_edge_case_rows(rng))
    path = str(tmp_path / "shards")

    write_shards(
        corpus.add_conflicting_columns(docs_df, "shard"),
        path,
        make_shard_names(4),
        slots=101,
    )

    written_df = spark.read.parquet(path)
    corpus.assert_conflicting_columns_preserved(written_df, "slot")
    assert collect_sorted_rows(
        written_df.select(docs_df.columns)
    ) == collect_sorted_rows(docs_df)
    assert len({(row.doc_id, row.shard) for row in written_df.collect()}) == 9
    assert assign_shards(corpus.documents(spark, []), ["only"], slots=2).count() == 0
