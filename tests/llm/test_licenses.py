"""Test the license scan on injected notices and against brute-force template matching."""

from __future__ import annotations

import re

import pytest

from spokehouse.llm.license_templates import TEMPLATES
from spokehouse.llm.licenses import (
    min_bands_for_recall,
    min_jaccard_similarity,
    scan_licenses,
)
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def get_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_matches_agree_with_exact_containment(spark, rng):
    notices = [
        replace_random_words(rng, text, num_edits)
        for _, text in TEMPLATES
        for num_edits in (0, 1, 2)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 70))}\n{notice} {generate_text(rng, 9)}"
        for notice in notices
    ]

    results = scan_licenses(documents(spark, enumerate(texts))).collect()

    assert len(results) == len(texts)
    for row in results:
        doc_shingles = get_shingles(texts[row.doc_id])
        containments = [
            (
                len(doc_shingles & get_shingles(text)) / len(get_shingles(text)),
                license_id,
            )
            for license_id, text in TEMPLATES
        ]
        expected = {
            license_id: containment
            for containment, license_id in sorted(containments)
            if containment >= 0.8
        }
        assert {match.license: match.containment for match in row.matches} == expected
        if row.doc_id % 3 == 0:
            assert row.licenses == [TEMPLATES[row.doc_id // 3][0]]


def test_detects_notices_at_any_offset_and_ignores_scattered_fragments(spark, rng):
    rows = [
        (
            1,
            f"ALL RIGHTS\nRESERVED {generate_text(rng, 50_000)} # released under the *MIT* license",
        ),
        (2, f"Released under the MIT {generate_text(rng, 40)} the MIT License"),
        *corpus.generate_edge_case_rows(rng),
    ]
    docs_df = corpus.add_conflicting_columns(
        documents(spark, [*rows, rows[0]]), "licenses", "words"
    )

    results = scan_licenses(docs_df).collect()

    assert len(results) == len(rows) + 1
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = (
        1,
        [all_rights_reserved, "MIT"],
        [(all_rights_reserved, 1.0, 0, 2), ("MIT", 1.0, 50_003, 50_007)],
    )
    assert [row for row in results if row.matches != [] or row.licenses != []] == [
        expected
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size, span", [(1, 2), (4, 8), (27, 64)])
def test_band_count_meets_target_recall_for_worst_case_window(size, span):
    similarity = min_jaccard_similarity(size, span, 0.8)
    assert (
        1 - (1 - similarity**2) ** min_bands_for_recall(similarity, 2, 0.999) >= 0.999
    )
