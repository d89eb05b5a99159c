"""Score document quality with ordinal regression on hashed word features.

A single weight vector gives each text a latent score, and ordered thresholds split the scale into
grades: P(grade > k) = sigmoid(score - threshold k), the proportional-odds model of McCullagh
(1980). The model therefore respects grade order, and rare grades benefit from adjacent grades' data.

The features are lowercased words, their stems and word shapes (such as ``Aa,`` or ``A!``), all with
sublinear term frequency, plus lexical diversity. Shape features are L2-normalized per text. Word
and stem features are not, so that a few informative ones are not diluted in a long text. Stems share
weights across the inflections of a word, and lexical diversity detects repetitive text.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    tanh,
    xxhash64,
)

from spokehouse.llm.frames import nest_columns, unnest_columns
from spokehouse.llm.training import average_over_shards, minimize
from spokehouse.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    combine_hashes,
    hash_strings,
    run_start_mask,
)
from spokehouse.scratch import ScratchDirectory

MAX_GRADES = 100

_NUM_WORD_FEATURES = 2**18
_NUM_SHAPE_FEATURES = 2**12
_DIVERSITY_BINS = 20
_NUM_FEATURES = _NUM_WORD_FEATURES + _NUM_SHAPE_FEATURES + _DIVERSITY_BINS + 1
_STEM_LENGTHS = (4, 6)
_WORD_FEATURE_VALUE = 0.07
_DIVERSITY_FEATURE_VALUE = 0.5
_RATINGS_PER_SHARD = 4_000

# A word with this G statistic against the grades gets the unscaled L2 penalty (prior scale 1).
_INFORMATIVE_THRESHOLD = 20

_PUNCTUATION = ".,;:!?\"'()[]"


class QualityModel(NamedTuple):
    """A fitted model: grades in ascending order, the thresholds between them, and feature weights."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_ratings: int = 16_000,
    penalty: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> QualityModel:
    """Train on at most ``max_ratings`` distinct ratings, sampled by a hash of the document ID.

    Grades are numeric, and higher is better. A document may have several grades. Ratings with a
    null ID or grade, or with no matching non-null text, are ignored. If several texts share an ID,
    the first in code point order is used. With no usable ratings, the model has no grades.
    """
    ratings_df = ratings.select(id_column, col(grade_column).cast("double")).toDF(
        "id", "grade"
    )
    sampled_df = (
        ratings_df.dropna()
        .distinct()
        .orderBy(xxhash64("id"), "id", "grade")
        .limit(max_ratings)
    )
    texts_df = docs.select(id_column, text_column).toDF("id", "text").dropna()
    grouped_texts = texts_df.join(broadcast(sampled_df), "id").groupBy("id", "grade")
    with ScratchDirectory(docs.sparkSession) as scratch:
        train_df = scratch.materialize(grouped_texts.agg(F.min("text").alias("text")))
        grade_counts = dict(train_df.groupBy("grade").count().collect())
        grades = sorted(grade_counts)
        if len(grades) > MAX_GRADES:
            raise ValueError(
                f"{len(grades)} different ratings are more than {MAX_GRADES} grades"
            )
        if len(grades) < 2:
            return QualityModel(grades, [], np.zeros(_NUM_FEATURES, np.float32))
        num_shards = math.ceil(sum(grade_counts.values()) / _RATINGS_PER_SHARD)
        sharded_df = train_df.withColumn("shard", pmod(F.hash("id"), lit(num_shards)))
        fitted_params = average_over_shards(
            sharded_df, lambda shard: _fit_shard(shard, grades, penalty)
        )
    return QualityModel(
        grades, fitted_params[_NUM_FEATURES:].tolist(), fitted_params[:_NUM_FEATURES]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Score each row's full text, adding ``expected_grade``, ``tail_probability`` and ``selected``.

    ``tail_probability`` is P(grade >= ``min_grade``), and a row is selected if it is at least
    ``min_probability``. If the text is null or has no words, or the model has no grades, both
    scores are null and the row is not selected. Identical texts get identical scores, duplicate
    rows are preserved, and empty input gives empty output.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def latent_score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[chunk], weights.value)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    cutpoints = [-math.inf, *model.thresholds, math.inf]
    tail_probs = [
        (1 + tanh((col("latent") - cutpoint) / 2)) / 2 for cutpoint in cutpoints
    ]
    grade_deltas = np.diff(model.grades, prepend=0.0).tolist()
    expected_grade = sum(
        (delta * prob for delta, prob in zip(grade_deltas, tail_probs)), tail_probs[-1]
    )
    tail_prob = tail_probs[sum(grade < min_grade for grade in model.grades)]
    score = latent_score(col(text_column)) if model.grades else lit(None).cast("double")
    return unnest_columns(
        nest_columns(docs, latent=score),
        expected_grade=expected_grade,
        tail_probability=tail_prob,
        selected=coalesce(tail_prob >= min_probability, lit(False)),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix of ``texts`` in COO format: rows, columns and values."""
    words = TokenizedTexts.of(texts)
    normalized_vocab = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    row_offsets = words.text_numbers() * np.int64(_NUM_FEATURES)

    def compute_log_tf(
        vocab_feature_ids: np.ndarray, weight: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        feature_ids = vocab_feature_ids.view(np.int64)[words.codes]
        flat_indices = np.sort((row_offsets + feature_ids)[feature_ids >= 0])
        starts = np.flatnonzero(run_start_mask(flat_indices))
        values = weight * (1 + np.log(np.diff(starts, append=len(flat_indices))))
        return *np.divmod(flat_indices[starts], _NUM_FEATURES), values

    word_features = compute_log_tf(
        hash_strings(normalized_vocab) % np.uint64(_NUM_WORD_FEATURES),
        _WORD_FEATURE_VALUE,
    )
    stem_features = [
        compute_log_tf(_hash_stems(normalized_vocab, length), _WORD_FEATURE_VALUE)
        for length in _STEM_LENGTHS
    ]

    shape_ids = (
        _hash_word_shapes(words.vocabulary) % np.uint64(_NUM_SHAPE_FEATURES)
        + _NUM_WORD_FEATURES
    )
    rows, cols, values = compute_log_tf(shape_ids, 1.0)
    shape_features = rows, cols, values * np.bincount(rows, values**2)[rows] ** -0.5

    rows, distinct_counts = np.unique(word_features[0], return_counts=True)
    diversity = np.log1p(distinct_counts) / np.log1p(np.diff(words.bounds)[rows])
    cols = (
        _NUM_WORD_FEATURES + _NUM_SHAPE_FEATURES + np.floor(diversity * _DIVERSITY_BINS)
    )
    diversity_features = rows, cols, np.full(len(rows), _DIVERSITY_FEATURE_VALUE)

    parts = zip(
        zip(word_features, *stem_features, shape_features, diversity_features),
        (np.int32, np.int32, np.float32),
    )
    return tuple(
        np.concatenate(part, dtype=dtype, casting="unsafe") for part, dtype in parts
    )


def _hash_stems(vocabulary: pa.Array, length: int) -> np.ndarray:
    """Hash each word's first ``length`` characters to a feature ID, or -1 if it is no longer."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
    feature_ids = combine_hashes(hash_strings(stems.dictionary), length) % np.uint64(
        _NUM_WORD_FEATURES
    )
    is_longer = pc.utf8_length(vocabulary).to_numpy() > length
    return np.where(is_longer, feature_ids.view(np.int64)[stems.indices.to_numpy()], -1)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash word shapes, collapsing lowercase, uppercase and digit runs to ``a``, ``A`` and ``9``."""
    partial_shapes = pc.replace_substring_regex(
        vocabulary, r"[\p{Ll}\p{Lo}]+", "a"
    ).dictionary_encode()
    shapes = pc.replace_substring_regex(partial_shapes.dictionary, r"\p{Lu}+", "A")
    return hash_strings(pc.replace_substring_regex(shapes, r"\pN+", "9"))[
        partial_shapes.indices.to_numpy()
    ]


def _score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    rows, cols, values = _extract_features(texts)
    scores = np.bincount(rows, values * weights[cols], len(texts))
    return pa.array(
        scores, pa.float64(), mask=np.bincount(rows, minlength=len(texts)) == 0
    )


def _fit_shard(shard: pa.Table, grades: list[float], penalty: float) -> np.ndarray:
    """Maximize the penalized likelihood on one shard and return the weights, then the thresholds.

    Thresholds are parameterized as the first threshold and the log of each gap, so they stay
    ordered. One featureless pseudo-observation per grade keeps them finite if a shard lacks a grade.
    """
    texts = shard["text"].combine_chunks()
    parts = [
        (chunk.start, *_extract_features(texts[chunk]))
        for chunk in iter_chunk_slices(texts)
    ]
    rows = np.concatenate([chunk_rows + offset for offset, chunk_rows, _, _ in parts])
    cols, values = (np.concatenate([part[index] for part in parts]) for index in (2, 3))
    labels = np.searchsorted(grades, [*shard["grade"].to_pylist(), *grades])
    prior_scales = _compute_prior_scales(cols, labels[rows])
    values *= prior_scales[cols]

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[_NUM_FEATURES], *np.exp(params[_NUM_FEATURES + 1 :])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:_NUM_FEATURES]
        cutpoints = np.r_[-np.inf, decode_thresholds(params), np.inf]
        latent = np.bincount(rows, values * weights[cols], len(labels))
        cdf_lower, cdf_upper = (
            (1 + np.tanh((cutpoints[labels + side] - latent) / 2)) / 2
            for side in (0, 1)
        )
        likelihood = np.maximum(cdf_upper - cdf_lower, 1e-12)
        grad_lower = cdf_lower * (1 - cdf_lower) / likelihood
        grad_upper = -cdf_upper * (1 - cdf_upper) / likelihood
        grad_weights = np.bincount(
            cols, values * -(grad_lower + grad_upper)[rows], _NUM_FEATURES
        )
        grad_cutpoints = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_gaps = (
            np.cumsum(grad_cutpoints[::-1])[::-1] * np.r_[1, np.diff(cutpoints[1:-1])]
        )
        loss = -np.log(likelihood).sum() + penalty / 2 * weights @ weights
        return loss, np.r_[grad_weights + penalty * weights, grad_gaps]

    fitted_params = minimize(objective, np.zeros(_NUM_FEATURES + len(grades) - 1))
    return np.r_[
        fitted_params[:_NUM_FEATURES] * prior_scales, decode_thresholds(fitted_params)
    ]


def _compute_prior_scales(cols: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the scale of each feature's prior from the labels of the texts that contain it.

    Thousands of rare words could overfit any ratings and mask the few informative ones. So the more
    strongly a word is associated with the grade (by a G-test), the less its weight is regularized.
    """
    total_counts = np.bincount(cols, minlength=_NUM_FEATURES)
    g_statistic = np.zeros(_NUM_FEATURES)
    for label in np.flatnonzero(np.bincount(labels)):
        observed = np.bincount(cols[labels == label], minlength=_NUM_FEATURES)
        is_present = observed > 0
        expected = total_counts[is_present] * observed.sum() / len(cols)
        g_statistic[is_present] += (
            2 * observed[is_present] * np.log(observed[is_present] / expected)
        )
    word_scales = np.minimum(
        g_statistic[:_NUM_WORD_FEATURES] / _INFORMATIVE_THRESHOLD, 2
    )
    return np.r_[word_scales, np.ones(_NUM_FEATURES - _NUM_WORD_FEATURES)].astype(
        np.float32
    )
