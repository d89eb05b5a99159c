"""Test the conditional random field against brute force, and on held-out and code-switched text."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from spokehouse.llm import chains
from spokehouse.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    return rows + corpus.generate_edge_case_rows(rng)


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        corpus.add_conflicting_columns(documents(spark, training_rows))
    )


@pytest.mark.parametrize("lane_words", [2, 128])
def test_forward_backward_matches_brute_force(monkeypatch, lane_words):
    monkeypatch.setattr(chains, "_LANE_WORDS", lane_words)
    np_rng = np.random.default_rng(0)
    scores = np_rng.normal(size=(3, 12))
    transitions = 2 * np_rng.normal(size=(3, 3))
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for positions in np.split(np.arange(12), [7, 8]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        potentials = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        np.add.at(marginals, (paths, positions), potentials[:, None] / potentials.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            potentials[:, None] / potentials.sum(),
        )
        log_partition += np.log(potentials.sum())

    crf = chains.LinearChainCRF(scores, transitions, np.isin(np.arange(12), [0, 7, 8]))

    assert crf.marginals() == pytest.approx(marginals, abs=1e-5)
    assert crf.expected_transitions() == pytest.approx(transition_counts, abs=1e-4)
    assert crf.log_partition() == pytest.approx(log_partition, abs=1e-4)


def test_identifies_language_of_short_held_out_texts(spark, rng, model):
    rows = [
        (doc_id, generate_text(rng, 6, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 50)
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert predictions_df.filter(
        "lang_pred = lang AND score BETWEEN 0.5 AND 1"
    ).count() == len(rows)


def test_detects_code_switching_and_resolves_ambiguous_words_from_context(
    spark, rng, model
):
    north_text = f"{generate_text(rng, 13)} kaku na en {generate_text(rng, 13)} rota"
    south_text = f"lalo {generate_text(rng, 3, 'south')} bevé na en qula lili"

    prediction = identify_languages(
        documents(spark, [(1, f"{north_text} - {south_text}")]), model
    ).first()

    assert (prediction.lang_pred, prediction.spans) == (
        "north",
        [("north", 0, 30), ("south", 30, 9)],
    )
    assert prediction.score == pytest.approx(30 / 39, abs=0.02)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows(spark, rng, model):
    rows = corpus.generate_edge_case_rows(rng, 0)
    docs_df = corpus.add_conflicting_columns(
        documents(spark, rows), "score", "lang_pred"
    )

    predictions_df = identify_languages(docs_df, model)

    corpus.assert_conflicting_columns_preserved(predictions_df)
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    undetermined_df = predictions_df.filter(
        "lang_pred = 'und' AND score = 0 AND size(spans) = 0"
    )
    assert collect_sorted_rows(undetermined_df.select("doc_id")) == [
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert predictions_df.filter("doc_id = 6").first().spans == [("north", 0, 60_000)]


def test_filters_out_texts_without_dominant_language(spark, rng, model):
    multilingual_text = " ".join(generate_text(rng, 20, lang) for lang in SYLLABLES)
    docs_df = documents(
        spark,
        [(1, generate_text(rng, 20)), (2, multilingual_text), (3, "42"), (4, None)],
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 1"))


def test_training_is_invariant_to_ids_duplicates_and_row_order(
    spark, training_rows, model
):
    rows = [(0, *row[1:]) for row in reversed(training_rows * 2)]
    assert train_language_model(documents(spark, rows)).weights == pytest.approx(
        model.weights
    )


@pytest.mark.parametrize(
    "rows, language", [([], "und"), ([(1, "ka", "north")], "north")]
)
def test_trains_on_empty_or_single_language_input(spark, rows, language):
    trained_model = train_language_model(documents(spark, rows))
    predictions_df = identify_languages(documents(spark, [(1, "lalo")]), trained_model)
    assert predictions_df.first().lang_pred == language
    assert identify_languages(documents(spark, []), trained_model).count() == 0
