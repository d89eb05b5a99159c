"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its affixes, character n-grams and lexicon membership. Learned transition
scores use neighbouring words to resolve ambiguous ones, and the forward-backward algorithm gives
per-word language probabilities, so code-switched text is segmented at the language boundaries.

Text is split on whitespace and lowercased, and non-letter characters are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    xxhash64,
)

from spokehouse.llm.chains import LinearChainCRF
from spokehouse.llm.frames import nest_columns, unnest_columns
from spokehouse.llm.training import average_over_shards, minimize
from spokehouse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_chunk_slices,
    combine_hashes,
    sizes_to_segment_ids,
    run_start_mask,
)
from spokehouse.scratch import ScratchDirectory

UNDETERMINED = "und"

# The model has one weight per language and hashed feature, so this caps its broadcast at 64 MB.
MAX_LANGUAGES = 256
_NUM_FEATURES = 2**16

_NGRAM_LENGTH = 3
_AFFIX_LENGTH = 4
_NGRAM, _PREFIX, _SUFFIX, _LEXICONS = (
    feature_type << 32 for feature_type in range(1, 5)
)

# Each shard trains on synthetic sequences built by concatenating sampled runs of consecutive words.
_RUNS_PER_SHARD = 2_000
_MEAN_RUN_WORDS = 20
_RUNS_PER_SEQUENCE = 4
_TEXTS_PER_SHARD = 128

_RESULT_FIELDS = ["lang_pred", "score", "spans"]
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<lang: string, first_word: int, n_words: int>>>"
)


class LanguageModel(NamedTuple):
    """Per-language lexicons of the most frequent words, feature weights and transition scores."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 512,
    lexicon_words: int = 1_000,
    penalty: float = 1.0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on up to ``texts_per_language`` distinct texts per language, sampled by hash.

    Only document-level labels are needed: code-switched examples are synthesized by concatenating
    runs of words from the documents. Rows with a null label or no letters are ignored, and
    duplicates count once. If no usable rows remain, the model has no languages.
    """
    labelled_df = docs.select(col(label_column).cast("string"), text_column).toDF(
        "lang", "text"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample_df = scratch.materialize(
            _sample_per_language(labelled_df, texts_per_language, scratch)
        )
        text_counts = dict(sample_df.groupBy("lang").count().collect())
        languages = sorted(text_counts)
        if not languages:
            return LanguageModel([], [], np.zeros((0, _NUM_FEATURES)), np.zeros((0, 0)))
        lexicon_by_language = dict(_build_lexicons(sample_df, lexicon_words).collect())
        lexicons = [lexicon_by_language[language] for language in languages]

        # Replicate the texts of low-resource languages so that every shard sees every language.
        num_shards = math.ceil(max(text_counts.values()) / _TEXTS_PER_SHARD)
        sharded_df = sample_df.withColumn(
            "shard", explode(lit(list(range(num_shards))))
        )
        sharded_df = sharded_df.filter(
            f"(rank - shard) % least(texts, {num_shards}) = 0"
        )
        parameters = average_over_shards(
            sharded_df, lambda shard: _fit_shard(shard, languages, lexicons, penalty)
        )
    weights, transitions = np.hsplit(
        parameters.reshape(len(languages), -1), [_NUM_FEATURES]
    )
    return LanguageModel(languages, lexicons, weights, transitions)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from each row's full text only.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name,
    and ``score`` is its expected fraction of the words. ``spans`` lists the runs of consecutive
    words that share the same most likely language. If the text is null or has no letters, or the
    model has no languages, the result is ``und``, a score of 0 and no spans. Duplicate rows are
    preserved, and empty input gives an empty result.
    """
    predictions_df = nest_columns(
        docs, found=_predict_language(docs, model, text_column)
    )
    result_columns = {name: col("found")[name] for name in _RESULT_FIELDS}
    return unnest_columns(predictions_df, **result_columns)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows where one language covers at least ``min_score`` of the words."""
    predictions_df = nest_columns(
        docs, found=_predict_language(docs, model, text_column)
    )
    return unnest_columns(
        predictions_df.filter(
            (col("found.score") > 0) & (col("found.score") >= min_score)
        )
    )


def _sample_per_language(
    labelled_df: DataFrame, texts_per_language: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the lowest-hash texts of each language, with their rank. Only hashes are shuffled.

    Hashes are uniformly distributed, so a language's text count gives a hash threshold that keeps
    about twice the sample size. Only those rows are ranked, however large the language is.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    hashes_df = scratch.materialize(valid_df.select("lang", "lot").distinct())
    counts_df, metrics = scratch.measure(
        hashes_df.groupBy("lang").count(), languages=count("*")
    )
    if metrics.languages > MAX_LANGUAGES:
        raise ValueError(
            f"{metrics.languages} labels are more than {MAX_LANGUAGES} languages"
        )

    language_window = Window.partitionBy("lang")
    sampled_hashes_df = (
        hashes_df.join(broadcast(counts_df), "lang")
        .filter(col("lot") / 2.0**63 * col("count") <= 2 * texts_per_language + 32)
        .select(
            "lang",
            "lot",
            row_number().over(language_window.orderBy("lot")).alias("rank"),
        )
        .filter(col("rank") <= texts_per_language)
        .withColumn("texts", count("*").over(language_window))
    )
    return valid_df.join(broadcast(sampled_hashes_df), ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )


def _build_lexicons(sample_df: DataFrame, lexicon_size: int) -> DataFrame:
    normalized_text = regexp_replace(lower("text"), r"[^\p{L}\s]+", "")
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        sample_df.select("lang", explode(split(normalized_text, r"\s+")).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= lexicon_size)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")))
    )


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    tokenized = TokenizedTexts.of(texts)
    normalized_vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(tokenized.vocabulary), r"\PL+", ""
    )
    encoded = normalized_vocabulary.dictionary_encode()
    codes = encoded.indices.to_numpy()[tokenized.codes]
    return TokenizedTexts(encoded.dictionary, codes, tokenized.bounds).without_empty()


def _extract_features(
    vocabulary: pa.Array, lexicons: list[list[str]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of vocabulary indices and hashed feature ids for each feature type."""
    utf32_bytes = "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = sizes_to_offsets(lengths)
    char_word_ids = sizes_to_segment_ids(lengths)

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(_NUM_FEATURES - 1)).view(np.int64)

    ngram_hashes = np.full(len(code_points), _NGRAM, np.uint64)
    for shift in range(_NGRAM_LENGTH):
        ngram_hashes = combine_hashes(
            ngram_hashes[: len(code_points[shift:])], code_points[shift:]
        )
        within_word = char_word_ids[shift:] == char_word_ids[: len(ngram_hashes)]
        yield char_word_ids[shift:][within_word], to_feature_ids(
            ngram_hashes[within_word]
        )

    for feature_type, starts, step in (
        (_PREFIX, offsets[:-1], 1),
        (_SUFFIX, offsets[1:] - 1, -1),
    ):
        word_ids = np.arange(len(lengths))
        affix_hashes = np.full(len(lengths), feature_type, np.uint64)
        for char_index in range(_AFFIX_LENGTH):
            long_enough = lengths[word_ids] > char_index
            word_ids = word_ids[long_enough]
            affix_hashes = combine_hashes(
                affix_hashes[long_enough],
                code_points[starts[word_ids] + step * char_index],
            )
            yield word_ids, to_feature_ids(affix_hashes)

    membership_hashes = np.full(len(lengths), _LEXICONS, np.uint64)
    for lexicon in lexicons:
        in_lexicon = pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
        membership_hashes = combine_hashes(
            membership_hashes, in_lexicon.to_numpy(zero_copy_only=False)
        )
    yield np.arange(len(lengths)), to_feature_ids(membership_hashes)


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, columns: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the selected columns of each row by group, equivalent to a sparse matrix product."""
    return np.array(
        [np.bincount(group_ids, row[columns], num_groups) for row in matrix]
    )


def _fit_shard(
    shard: pa.Table, languages: list[str], lexicons: list[list[str]], penalty: float
) -> np.ndarray:
    """Maximize the L2-regularized conditional likelihood of the shard's synthetic sequences."""
    tokens, labels, is_sequence_start = _synthesize_code_switched(shard, languages)
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.arange(len(labels))
    word_ids, feature_ids = map(
        np.concatenate, zip(*_extract_features(encoded.dictionary, lexicons))
    )
    observed_transitions = np.zeros((len(languages),) * 2)
    np.add.at(observed_transitions, (labels[:-1], labels[1:]), ~is_sequence_start[1:])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.hsplit(
            parameters.reshape(len(languages), -1), [_NUM_FEATURES]
        )
        scores = _sum_by_group(
            word_ids, weights, feature_ids, len(encoded.dictionary)
        ).take(codes, axis=1)
        crf = LinearChainCRF(scores, transitions, is_sequence_start)
        gold_score = scores[labels, positions].sum() + np.sum(
            transitions * observed_transitions
        )
        residuals = crf.marginals()
        residuals[labels, positions] -= 1
        word_gradient = _sum_by_group(
            codes, residuals, positions, len(encoded.dictionary)
        )
        feature_gradient = _sum_by_group(
            feature_ids, word_gradient, word_ids, _NUM_FEATURES
        )
        gradient = np.hstack(
            [feature_gradient, crf.expected_transitions() - observed_transitions]
        )
        loss = crf.log_partition() - gold_score + penalty / 2 * parameters @ parameters
        return loss, gradient.ravel() + penalty * parameters

    initial_parameters = np.zeros(len(languages) * (_NUM_FEATURES + len(languages)))
    return (
        minimize(objective, initial_parameters, tolerance=1e-3)
        if len(languages) > 1
        else initial_parameters
    )


def _synthesize_code_switched(
    shard: pa.Table, languages: list[str]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tokens, labels and sequence-start mask of shuffled single-language word runs."""
    rng = np.random.default_rng(shard["shard"][0].as_py())
    runs = []
    for label, language in enumerate(languages):
        texts = shard["text"].filter(pc.equal(shard["lang"], language)).combine_chunks()
        tokenized = _tokenize_letters(texts)
        non_empty_text_ids = np.flatnonzero(np.diff(tokenized.bounds))
        for text_id in rng.choice(
            non_empty_text_ids, max(_RUNS_PER_SHARD // len(languages), 250)
        ):
            start = rng.integers(
                tokenized.bounds[text_id], tokenized.bounds[text_id + 1]
            )
            end = min(
                start + rng.geometric(1 / _MEAN_RUN_WORDS),
                tokenized.bounds[text_id + 1],
            )
            runs.append((label, tokenized.vocabulary.take(tokenized.codes[start:end])))
    labels, run_tokens = zip(*(runs[i] for i in rng.permutation(len(runs))))
    run_ids = sizes_to_segment_ids([len(tokens) for tokens in run_tokens])
    return (
        pa.concat_arrays(run_tokens),
        np.array(labels)[run_ids],
        run_start_mask(run_ids // _RUNS_PER_SEQUENCE),
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(_RESULT_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict_chunk(texts[chunk], local_model)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return predict(col(text_column))


def _predict_chunk(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    tokenized = _tokenize_letters(texts)
    word_ids, feature_ids = map(
        np.concatenate, zip(*_extract_features(tokenized.vocabulary, model.lexicons))
    )
    scores = _sum_by_group(
        word_ids, model.weights, feature_ids, len(tokenized.vocabulary)
    ).astype(np.float32)
    text_ids = tokenized.text_numbers()
    is_text_start = run_start_mask(text_ids)
    marginals = LinearChainCRF(
        scores.take(tokenized.codes, axis=1), model.transitions, is_text_start
    ).marginals()

    label_names = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.diff(tokenized.bounds)
    expected_counts = _sum_by_group(text_ids, marginals, slice(None), len(texts))
    text_labels = np.where(
        word_counts > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    text_scores = np.minimum(
        expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
    )

    word_labels = marginals.argmax(axis=0)
    span_starts = np.flatnonzero(is_text_start | run_start_mask(word_labels))
    first_words = (span_starts - tokenized.bounds[text_ids[span_starts]]).astype(
        np.int32
    )
    span_lengths = np.diff(span_starts, append=len(word_labels)).astype(np.int32)
    flat_spans = pa.StructArray.from_arrays(
        [label_names.take(word_labels[span_starts]), first_words, span_lengths],
        ["lang", "first_word", "n_words"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, tokenized.bounds), flat_spans
    )
    return pa.StructArray.from_arrays(
        [label_names.take(text_labels), text_scores, spans], _RESULT_FIELDS
    )
