"""Test the sampling exponent search and per-source token budgets used in data mixing."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from spokehouse.llm.mixing import MixConstraints, find_exponent, mix_sources
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

SOURCE_SIZES = [100_000, 5_000, 5_000, 1_000]


def compute_sampling_weights(sizes, exponent):
    return [
        size**exponent / sum(source_size**exponent for source_size in sizes)
        for size in sizes
    ]


def test_exponent_meets_target_entropy_exactly():
    weights = compute_sampling_weights(
        SOURCE_SIZES,
        find_exponent(Counter(SOURCE_SIZES), MixConstraints(0.7, max_epochs=100)),
    )
    assert -sum(weight * math.log(weight, 4) for weight in weights) == pytest.approx(
        0.7
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_sampling_weights(
        SOURCE_SIZES,
        find_exponent(Counter(SOURCE_SIZES), MixConstraints(1.0, max_epochs=3)),
    )
    assert weights[-1] * sum(SOURCE_SIZES) / SOURCE_SIZES[-1] == pytest.approx(3)


def test_balanced_corpus_is_not_reweighted_and_infeasible_budget_raises():
    assert (
        find_exponent({100: 2, 101: 3}, MixConstraints())
        == find_exponent({7: 1}, MixConstraints())
        == 1
    )
    with pytest.raises(ValueError):
        find_exponent(Counter(SOURCE_SIZES), MixConstraints(max_epochs=2, budget=3))


def test_samples_each_source_epoch_by_epoch_up_to_token_budget(spark, rng):
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 60
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    token_counts = Counter(source for _, text, _, source in rows for _ in text.split())
    constraints = MixConstraints(entropy=0.9, max_epochs=5, budget=1.2)
    weights = compute_sampling_weights(
        token_counts.values(),
        find_exponent(Counter(token_counts.values()), constraints),
    )

    mixed_df = mix_sources(documents(spark, rows), constraints, block_documents=16)

    assert "Python" not in get_physical_plan(mixed_df)
    sampled_rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    for source, weight in zip(token_counts, weights):
        source_rows = [row for row in sampled_rows if row.source == source]
        end_offsets = list(
            itertools.accumulate(len(row.text.split()) for row in source_rows)
        )
        assert [row.position for row in source_rows] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == pytest.approx(
            weight * 1.2 * token_counts.total(), abs=21
        )
        assert (
            source_rows[0].weight == pytest.approx(weight)
            and 0.9 < source_rows[-1].progress < 1
        )
        epochs = itertools.groupby(source_rows, key=lambda row: row.epoch)
        *full_epochs, last_epoch = [
            tuple(row.doc_id for row in epoch_rows) for _, epoch_rows in epochs
        ]
        assert all(
            len(set(ids)) == len(ids) == sources.count(source) for ids in full_epochs
        )
        assert len(set(last_epoch)) == len(last_epoch) and len(set(full_epochs)) == len(
            full_epochs
        )

    rerun_df = mix_sources(
        documents(spark, rows[::-1]).repartition(5), constraints, block_documents=16
    )
    assert sorted(rerun_df.collect(), key=repr) == sorted(sampled_rows, key=repr)


def test_edge_case_rows_are_sampled_once_without_reweighting(spark, rng):
    docs_df = documents(spark, corpus.generate_edge_case_rows(rng))
    with_empty_source_df = docs_df.union(documents(spark, [(1, "", None, "silent")]))

    mixed_df = mix_sources(
        corpus.add_conflicting_columns(with_empty_source_df, "epoch"),
        MixConstraints(entropy=0),
    )

    corpus.assert_conflicting_columns_preserved(mixed_df, "weight")
    assert collect_sorted_rows(mixed_df.select(docs_df.columns)) == collect_sorted_rows(
        docs_df
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), tokens=col("n_chars")).count() == 0
