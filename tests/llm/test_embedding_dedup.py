"""Test LSH embedding deduplication against brute-force all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spokehouse.llm import embedding_dedup
from spokehouse.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def planted():
    """Random vectors, pairs near the similarity threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((500, 24))
    near_duplicates = base_vectors[:150] + rng.standard_normal((150, 24)) * rng.uniform(
        0.1, 0.3, (150, 1)
    )
    cluster = base_vectors[-1] + rng.standard_normal((300, 24)) * 0.12
    vectors = np.vstack(
        [base_vectors, near_duplicates, cluster, cluster[:1].repeat(50, axis=0)]
    ).astype(np.float32)
    labels = [index % 2 for index in range(650)] + [0] * 350
    return rng.permutation(len(vectors)).tolist(), vectors, labels


def brute_force_dedup(ids, vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    for row, members in enumerate(
        corpus.find_connected_components(len(ids), zip(*np.nonzero(adjacency)))
    ):
        min_id = min(ids[member] for member in members)
        yield ids[row], adjacency[row].sum() - 1, min_id, min_id == ids[row]


def make_vector_df(spark, ids, vectors, labels):
    return spark.createDataFrame(
        list(zip(ids, vectors.tolist(), labels)), VECTOR_SCHEMA
    )


def test_neighbor_counts_and_components_match_brute_force(spark, planted, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 128)
    result_df = find_near_duplicate_vectors(
        make_vector_df(spark, *planted), window=8, recall=1 - 1e-7
    )
    assert collect_sorted_rows(result_df) == sorted(brute_force_dedup(*planted))


def test_window_only_search_finds_components_without_false_positives(spark, planted):
    actual_rows = collect_sorted_rows(
        find_near_duplicate_vectors(make_vector_df(spark, *planted), whole_runs=False)
    )
    pairs = list(zip(actual_rows, sorted(brute_force_dedup(*planted)), strict=True))
    assert all(actual[1] <= expected[1] for actual, expected in pairs)
    assert sum(actual[2] == expected[2] for actual, expected in pairs) >= 0.99 * len(
        pairs
    )


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    rows += [(15, [1.0, 2.0], 2), (None, [1.0, 2.0], 1)]
    rows += [(20, [1e38, 2e38], 1), (21, [1.0, 2.0], 1), (21, [1.0, 2.0], 1)]
    vectors_df = corpus.add_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "vector", "kept"
    )

    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(16), None]]
    expected_duplicates = [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicate_vectors(vectors_df)),
        expected_singletons + expected_duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).count()
        == 0
    )


@pytest.mark.parametrize("vectors", [10, 10**5, 10**10])
def test_lsh_config_meets_target_recall_at_every_size(vectors):
    config = LshConfig.needed(vectors, 0.98, 32, 0.99)
    collision_probability = (1 - math.acos(0.98) / math.pi) ** config.run_bits
    assert (
        1 - (1 - collision_probability) ** config.count >= 0.99
        and vectors / 2**config.run_bits <= 32
    )
