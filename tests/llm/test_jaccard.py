"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import re

import pytest

from spokehouse.llm import jaccard
from spokehouse.llm.shingles import SimilarityConfig, prefilter_candidates
from spokehouse.scratch import ScratchDirectory
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def get_shingles(text, n=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return {tuple(words[start : start + n]) for start in starts}


def brute_force_similar_pairs(shingle_sets, percent=80):
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield i, j


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    shingle_sets = [get_shingles(row[1], similarity.n) for row in rows]
    components = corpus.find_connected_components(
        len(rows), brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    member_ids = (
        {rows[member][0] for member in members} - {None} for members in components
    )
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def generate_near_duplicates(rng):
    """Generate copies above and below the threshold, a transitive chain, and texts sharing a passage."""
    passage = generate_text(rng, 60)
    texts = [f"{generate_text(rng, rng.randint(0, 30))} {passage}" for _ in range(40)]
    for length in (6, 12, 50, 66, 100, 260, 700):
        text = generate_text(rng, length)
        texts += [
            replace_random_words(rng, text, rng.randint(0, length // 35 + 1))
            for _ in range(14)
        ]
        texts += [
            " ".join(text.split()[: length * tenths // 10]).upper()
            for tenths in (7, 8, 9)
        ]
    words = generate_text(rng, 400).split()
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 11)]
    return list(zip(rng.sample(range(5_000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, block_rows", [(SimilarityConfig(), 512), (SimilarityConfig(2, 60), 3)]
)
def test_clusters_match_brute_force(spark, rng, monkeypatch, similarity, block_rows):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    rows = generate_near_duplicates(rng) + corpus.generate_edge_case_rows(rng)
    docs_df = corpus.add_conflicting_columns(
        documents(spark, rows), "component_id", "grams"
    )

    clusters_df = jaccard.cluster_by_jaccard(docs_df, similarity)

    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert_same_rows(
        collect_sorted_rows(clusters_df), brute_force_clusters(rows, similarity)
    )


def test_finds_all_pairs_across_blocks_and_at_threshold(spark, rng, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    words = generate_text(rng, 14).split()
    rows = sorted(
        generate_near_duplicates(rng)
        + [(-size, " ".join(words[:size])) for size in (14, 12, 11)]
    )
    min_id_by_shingles = {
        frozenset(get_shingles(text)): doc_id for doc_id, text in reversed(rows)
    }
    ids, shingle_sets = zip(
        *sorted((doc_id, shingles) for shingles, doc_id in min_id_by_shingles.items())
    )

    pairs_df, members_df = jaccard.find_jaccard_pairs(documents(spark, rows))

    expected = [
        (
            ids[i],
            ids[j],
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in brute_force_similar_pairs(shingle_sets)
    ]
    assert (-14, -12, 8, 0.8) in expected
    assert_same_rows(collect_sorted_rows(pairs_df), expected)
    assert collect_sorted_rows(members_df) == [
        (doc_id, min_id_by_shingles[frozenset(get_shingles(text))])
        for doc_id, text in rows
    ]


def test_deduplication_keeps_one_row_per_cluster(spark, rng):
    text = generate_text(rng, 200)
    null_id_text = generate_text(rng, 200)
    duplicates = [
        (4, text),
        (3, replace_random_words(rng, text, 1)),
        (3, replace_random_words(rng, text, 1)),
        (None, text),
    ]
    rows = [
        *duplicates,
        (None, null_id_text),
        (None, replace_random_words(rng, null_id_text, 1)),
        *corpus.generate_edge_case_rows(rng, 10),
    ]

    deduplicated_df = jaccard.drop_near_duplicates(
        corpus.add_conflicting_columns(documents(spark, rows))
    )

    corpus.assert_conflicting_columns_preserved(deduplicated_df)
    ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ]
    assert ids == [None, None, None, 3, *range(10, 17), 20, 20]


def test_prefilter_excludes_texts_that_share_only_a_passage(spark, rng):
    passage = generate_text(rng, 30)
    text = generate_text(rng, 400)
    texts = [
        text,
        replace_random_words(rng, text, 3),
        *(f"{generate_text(rng, 400)} {passage}" for _ in range(50)),
    ]
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text")

    digests_df, candidates_df = prefilter_candidates(
        docs_df, SimilarityConfig(), ScratchDirectory(spark)
    )

    assert collect_sorted_rows(
        digests_df.join(candidates_df, "digest").select("doc_id")
    ) == [(0,), (1,)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0
