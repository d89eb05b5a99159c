"""Test SimHash against a reference implementation, and Hamming search against brute force."""

from __future__ import annotations

import itertools

import pytest
import xxhash

from spokehouse.llm import simhash
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    terms = set((text or "").lower().encode().split())
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term, 42), len(term.decode())) for term in terms
    ]
    bit_sums = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_implementation(spark, rng):
    rows = [
        *((doc_id, generate_text(rng, doc_id)) for doc_id in range(40)),
        (40, "ka KU"),
        *corpus.generate_edge_case_rows(rng),
    ]
    docs_df = corpus.add_conflicting_columns(
        documents(spark, rows), "fingerprint", "terms"
    )

    fingerprints_df = simhash.fingerprint(docs_df)

    assert "Python" not in get_physical_plan(fingerprints_df)
    assert_same_rows(
        collect_sorted_rows(fingerprints_df),
        [(row[0], reference_simhash(row[1])) for row in rows],
    )


def test_hamming_distance_is_small_for_near_duplicates_and_large_for_unrelated_texts(
    spark, rng
):
    text = generate_text(rng, 500)
    docs_df = documents(
        spark,
        enumerate([text, replace_random_words(rng, text, 2), generate_text(rng, 500)]),
    )
    original, near_duplicate, unrelated = (
        fingerprint
        for _, fingerprint in collect_sorted_rows(simhash.fingerprint(docs_df))
    )
    assert (
        hamming_distance(original, near_duplicate) <= 6
        and hamming_distance(original, unrelated) >= 16
    )


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7)])
def test_finds_all_pairs_within_hamming_radius(spark, rng, monkeypatch, radius, blocks):
    monkeypatch.setattr(simhash, "CHUNK_FINGERPRINTS", 8)
    cluster_centers = [rng.getrandbits(64) for _ in range(30)] + [2**63] * 50
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    )
    fingerprints = [
        to_signed_int64(rng.choice(cluster_centers) ^ mask) for mask in flip_masks
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    fingerprints_df = corpus.add_conflicting_columns(
        fingerprints_df, "n_near", "copies"
    )

    pairs_df = simhash.find_near_pairs(fingerprints_df, radius=radius, blocks=blocks)
    counts_df = simhash.count_neighbours(fingerprints_df, radius=radius, blocks=blocks)

    pair_distances = [
        (*pair, hamming_distance(*pair))
        for pair in itertools.combinations(sorted(set(fingerprints)), 2)
    ]
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in pair_distances if pair[2] <= radius
    ]
    expected_counts = [
        (
            left,
            sum(hamming_distance(left, right) <= radius for right in fingerprints) - 1,
        )
        for left in fingerprints
    ]
    assert_same_rows(
        collect_sorted_rows(counts_df.select("fingerprint", "n_near")),
        [*expected_counts, (None, 0)],
    )
    corpus.assert_conflicting_columns_preserved(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.count_neighbours(simhash.fingerprint(documents(spark, []))).count() == 0
    )
