"""Detect licence notices anywhere in a text, using MinHash LSH followed by a containment check.

Templates are bucketed by length, and each bucket's size is called its *span*. For each span, the
text is split into sliding windows of twice the span with 50% overlap, so any passage up to the span
in length fits entirely in one window. If a window contains a template, their sizes give a lower
bound on their Jaccard similarity. Each span uses enough LSH bands to reach the requested recall at
that similarity.

Shingles that appear in no template are dropped from the windows. This can only increase the
similarity, and it means plain prose costs one scan and no shuffle. No Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spokehouse.llm.license_templates import TEMPLATES
from spokehouse.operators.lookups import SkewAwareLookup
from spokehouse.scratch import ScratchDirectory, materialize

# The shortest notices have three words.
SHINGLE_WORDS = 3

# Limit the total template size, because template shingles and band keys are broadcast.
MAX_TEMPLATE_CHARACTERS = 2**24

# A notice is still detected if inserted words, such as names, lengthen it by up to this factor.
_WINDOW_SPAN_RATIO = 1.25


def min_jaccard_similarity(template_size: int, span: int, containment: float) -> float:
    """Return the minimum Jaccard similarity between a window and a template it contains."""
    return containment * template_size / (2 * span + (1 - containment) * template_size)


def min_bands_for_recall(similarity: float, rows_per_band: int, recall: float) -> int:
    """Return the fewest LSH bands that give a collision probability of ``recall`` at ``similarity``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows_per_band)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    containment: float = 0.8,
    rows_per_band: int = 2,
    recall: float = 0.999,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, sorted ``licenses`` and supporting ``matches``.

    A template matches when a single window contains at least ``containment`` of its distinct
    shingles. Words are lowercased runs of letters and digits. ``matches`` holds the best match for
    each licence, with ties going to the earliest, and its zero-based ``first_word`` and
    ``last_word``. A licence is excluded from ``licenses`` if another has an overlapping match with
    higher containment, for example when a version 3 notice also nearly matches version 2.

    Texts are scanned in full regardless of length; null and empty texts have no matches. Ids may be
    null or duplicated, and each row is matched on its own text. Empty input gives an empty result.
    """
    if not (0 < containment <= 1 and 0 < recall < 1):
        raise ValueError("containment and recall must lie between 0 and 1")
    texts_df = docs.select(
        struct(id_column, xxhash64(text_column).alias("_text")), text_column
    )
    texts_df = texts_df.toDF("doc", "text")
    with ScratchDirectory(docs.sparkSession) as scratch:
        templates_df = scratch.materialize(
            _shingle_templates(docs.sparkSession, templates)
        )
        min_size_by_span = dict(
            templates_df.groupBy("span").agg(F.min(F.size("shingles"))).collect()
        )
        min_overlap_by_span = {
            span: math.ceil(round(containment * size, 9))
            for span, size in min_size_by_span.items()
        }
        bands_by_span = {
            span: min_bands_for_recall(
                min_jaccard_similarity(size, span, containment), rows_per_band, recall
            )
            for span, size in min_size_by_span.items()
        }

        windows_df = _build_candidate_windows(
            texts_df, templates_df, sorted(min_size_by_span)
        )
        windows_df = windows_df.filter(
            F.size("shingles") >= _lookup_by_span(min_overlap_by_span)
        )
        windows_df = scratch.materialize(
            windows_df.withColumn("content", xxhash64("span", "shingles"))
        )
        # Deduplicate windows so a notice repeated across documents is hashed and verified once.
        distinct_windows_df = windows_df.groupBy("content", "span", "shingles").agg(
            count("*").alias("uses")
        )
        band_keys = _explode_band_keys(_lookup_by_span(bands_by_span), rows_per_band)
        verified_lookup = SkewAwareLookup(
            _verify_containment(
                distinct_windows_df, templates_df, band_keys, containment
            ),
            ["content"],
            scratch,
        )
        matches_df = texts_df.select("doc").join(
            _select_best_matches(verified_lookup.join(windows_df)), "doc", "left"
        )
        matches_df = matches_df.withColumn("matches", coalesce("matches", array()))
        has_better_overlap = """exists(matches, other -> other.containment > match.containment
            AND other.first_word <= match.last_word AND match.first_word <= other.last_word)"""
        licenses = expr(
            f"filter(matches, match -> NOT {has_better_overlap}).license AS licenses"
        )
        doc_id = col("doc")[id_column].alias(id_column)
        return materialize(matches_df.select(doc_id, licenses, "matches"))


def _explode_shingles(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its first word's index as ``place``."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    slice_exprs = (
        f"slice(words, {offset + 1}, size(words))" for offset in range(SHINGLE_WORDS)
    )
    passthrough_columns = texts_df.drop("text").columns
    return (
        texts_df.select(*passthrough_columns, words.alias("words"))
        .selectExpr(
            *passthrough_columns,
            f"posexplode(arrays_zip({', '.join(slice_exprs)})) AS (place, run)",
        )
        .filter(f"run.`{SHINGLE_WORDS - 1}` IS NOT NULL")
        .selectExpr(*passthrough_columns, "place", "xxhash64(run) AS shingle")
    )


def _shingle_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's distinct ``shingles`` and its ``span``, a power of two."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    texts_df = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "pair")
    )
    return (
        _explode_shingles(
            texts_df.selectExpr("template", "pair[0] AS license", "pair[1] AS text")
        )
        .groupBy("template", "license")
        .agg(
            expr("collect_set(shingle) AS shingles"),
            expr(f"1 << int(ceil(log2(count(*) * {_WINDOW_SPAN_RATIO}))) AS span"),
        )
    )


def _lookup_by_span(values: dict[int, int]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[col("span")]


def _build_candidate_windows(
    texts_df: DataFrame, templates_df: DataFrame, spans: list[int]
) -> DataFrame:
    """Return windows containing any template shingle, with those ``shingles`` and their ``hits``."""
    vocabulary_df = templates_df.select(explode("shingles").alias("shingle")).distinct()
    return (
        _explode_shingles(texts_df)
        .join(broadcast(vocabulary_df), "shingle", "left_semi")
        .withColumn("span", explode(lit(spans)))
        .selectExpr("*", "explode(array(place div span - 1, place div span)) AS window")
        .filter("window >= 0")
        .groupBy("doc", "span", "window")
        .agg(expr("collect_set((place, shingle)) AS hits"))
        .selectExpr(
            "doc",
            "span",
            "hits",
            "sort_array(array_distinct(hits.shingle)) AS shingles",
        )
    )


def _explode_band_keys(num_bands: Column, rows_per_band: int) -> Column:
    """Explode the MinHash signature of ``shingles`` into one hashed ``key`` per LSH band."""

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return array_min(
                transform("shingles", lambda s: xxhash64(s, band, lit(row)))
            )

        return xxhash64("span", band, *map(minhash, range(rows_per_band)))

    return explode(transform(sequence(lit(1), num_bands), hash_band)).alias("key")


def _verify_containment(
    distinct_windows_df: DataFrame,
    templates_df: DataFrame,
    band_keys: Column,
    containment: float,
) -> DataFrame:
    """Return each distinct window's LSH candidate templates that meet the containment threshold."""
    lsh_index_df = templates_df.select("template", band_keys)
    template_shingles_df = templates_df.selectExpr(
        "template", "license", "shingles AS wanted"
    )
    return (
        distinct_windows_df.select("*", band_keys)
        .join(broadcast(lsh_index_df), "key")
        .join(broadcast(template_shingles_df), "template")
        .withColumn("shared", array_intersect("shingles", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .filter(col("containment") >= containment)
        .groupBy("content", "uses")
        .agg(expr("collect_set((license, containment, shared)) AS contained"))
    )


def _select_best_matches(windows_df: DataFrame) -> DataFrame:
    positions_expr = (
        "filter(hits, hit -> array_contains(shared, hit.shingle)).place AS places"
    )
    return (
        windows_df.selectExpr("doc", "hits", "inline(contained)")
        .selectExpr("doc", "license", "containment", positions_expr)
        .withColumn("first_word", array_min("places"))
        .withColumn("last_word", array_max("places") + (SHINGLE_WORDS - 1))
        .groupBy("doc", "license")
        .agg(expr("""min_by((license, containment, first_word, last_word),
                    (-containment, first_word, -last_word)) AS best"""))
        .groupBy("doc")
        .agg(sort_array(collect_list("best")).alias("matches"))
    )
