"""Test the ordinal regression quality model on held-out texts with known grades."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spokehouse.llm.quality import score_quality, train_quality_model
from spokehouse.llm.training import minimize
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

RATING_SCHEMA = "doc_id long, grade int"

# Synthetic test data: lower-grade texts contain more spam words.
SPAM_WORDS = "BUY!! NOW!! $$$ CLICK!! FREE!! ###".split()
SPAM_WORD_COUNT_BY_GRADE = {1: 60, 2: 15, 3: 3, 5: 0}


def generate_graded_texts(rng, count):
    for doc_id in range(count):
        grade = rng.choice(list(SPAM_WORD_COUNT_BY_GRADE))
        spam_words = rng.choices(SPAM_WORDS, k=SPAM_WORD_COUNT_BY_GRADE[grade])
        yield doc_id, " ".join(
            [generate_text(rng, 80 - len(spam_words)), *spam_words]
        ), str(grade)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = list(generate_graded_texts(rng, 400))
    edge_case_ratings = [
        (None, 1),
        (0, None),
        (9_000, 1),
        (9_001, 1),
        (9_010, 5),
        (9_010, 5),
        (77_777, 4),
    ]
    ratings_df = spark.createDataFrame(
        [(doc_id, int(grade)) for doc_id, _, grade in rows] + edge_case_ratings,
        RATING_SCHEMA,
    )
    docs_df = corpus.add_conflicting_columns(
        documents(spark, rows + corpus.generate_edge_case_rows(rng)), "grade"
    )
    return train_quality_model(
        docs_df, corpus.add_conflicting_columns(ratings_df, "text")
    )


def test_predicts_held_out_grades_and_selects_by_min_grade(spark, rng, model):
    scored_rows = score_quality(
        documents(spark, generate_graded_texts(rng, 300)), model, min_grade=3
    ).collect()

    assert model.grades == [1, 2, 3, 5] and model.thresholds == sorted(
        set(model.thresholds)
    )
    assert (
        np.mean([abs(row.expected_grade - int(row.lang)) for row in scored_rows]) < 0.35
    )
    assert all(row.selected == (int(row.lang) >= 3) for row in scored_rows)


def test_generalizes_to_unseen_word_forms_and_repetitions(spark, rng):
    def generate_rows(count):
        for doc_id in range(count):
            # A synthetic toxic word with a random suffix on each occurrence.
            toxic_words = [
                "zorblat" + "".join(rng.choices("aeiklmnou", k=8)) for _ in range(3)
            ]
            words = generate_text(rng, 60).split()
            yield doc_id, " ".join(
                [words + toxic_words, words[:3] * 20, words][doc_id % 3]
            ), str(doc_id % 3)

    ratings_df = spark.createDataFrame(
        [(doc_id, doc_id % 3) for doc_id in range(300)], RATING_SCHEMA
    )
    trained_model = train_quality_model(
        documents(spark, generate_rows(300)), ratings_df
    )
    scored_rows = score_quality(
        documents(spark, generate_rows(90)), trained_model, min_grade=2
    ).collect()
    assert all(row.selected == (row.lang == "2") for row in scored_rows)


def test_expected_grade_equals_sum_of_tail_probabilities(spark, rng, model):
    docs_df = documents(spark, [(1, f"{generate_text(rng, 70)} BUY!! $$$")])
    scored_rows = [
        score_quality(docs_df, model, min_grade=grade).first() for grade in range(1, 7)
    ]
    tail_probs = [row.tail_probability for row in scored_rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert scored_rows[0].expected_grade == pytest.approx(sum(tail_probs))


def test_handles_edge_case_rows(spark, rng, model):
    rows = corpus.generate_edge_case_rows(rng, 0)
    docs_df = corpus.add_conflicting_columns(documents(spark, rows), "selected")

    scored_df = score_quality(docs_df, model, min_grade=3)

    corpus.assert_conflicting_columns_preserved(scored_df)
    unscored_df = scored_df.filter(
        "expected_grade IS NULL AND tail_probability IS NULL AND NOT selected"
    )
    assert collect_sorted_rows(unscored_df.select("doc_id")) == [
        (None,),
        (0,),
        (1,),
        (2,),
    ]
    assert scored_df.filter("expected_grade BETWEEN 1 AND 5").count() == len(rows) - 4
    assert score_quality(documents(spark, []), model, min_grade=3).count() == 0


@pytest.mark.parametrize(
    "rated, result", [([], (None, None, False)), ([(1, 4)], (4, 1, True))]
)
def test_trains_on_empty_or_single_grade_ratings(spark, rated, result):
    docs_df = documents(spark, [(1, "kaku")])
    trained_model = train_quality_model(
        docs_df, spark.createDataFrame(rated, RATING_SCHEMA)
    )
    assert score_quality(docs_df, trained_model, min_grade=3).first()[-3:] == result


def test_optimizer_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 1.0])

    def compute_loss_and_gradient(point):
        return 1 + curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    assert minimize(
        compute_loss_and_gradient, np.zeros(3), tolerance=1e-12
    ) == pytest.approx(optimum, abs=1e-4)
