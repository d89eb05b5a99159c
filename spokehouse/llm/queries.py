"""Run the training-data operators on the tables in a data directory, with production settings.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``embeddings`` has
``vec_id``, ``embedding`` and ``label``; ``labels`` has binary (0 or 1) ``quality`` and ``toxic``
labels for a subset of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from spokehouse.llm.embedding_dedup import find_near_duplicate_vectors
from spokehouse.llm.jaccard import cluster_by_jaccard
from spokehouse.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.mixing import mix_sources, word_count
from spokehouse.llm.packing import pack_pieces
from spokehouse.llm.pii import replace_entities
from spokehouse.llm.quality import score_quality, train_quality_model
from spokehouse.llm.sharding import assign_shards, make_shard_names
from spokehouse.llm.tokens import tokenize_into_pieces
from spokehouse.scratch import materialize

NUM_SHARDS = 256
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Toxic is the lowest grade, so that no amount of toxic content can push a text into another grade.
TOXIC, JUNK, CLEAN = range(3)

# Spark redacts config keys containing "secret" in its logs. The default key is public and insecure.
SURROGATE_KEY_SETTING = "spark.spokehouse.surrogates.secret"
DEMO_SURROGATE_KEY = "for trials only"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which no model is trained on."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language ID model on the labelled documents outside the holdout set."""
    return train_language_model(docs.filter(~is_held_out()))


def with_surrogates(docs: DataFrame) -> DataFrame:
    """Replace PII using the session's surrogate key, and update ``n_chars`` to match."""
    rewritten_df = replace_entities(
        docs, docs.sparkSession.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    )
    n_chars = when(col("n_entities") > 0, length("text")).otherwise(col("n_chars"))
    return rewritten_df.withColumn("n_chars", n_chars)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces_df = tokenize_into_pieces(
        docs, path, capacity=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors with the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with their locations."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its monolingual spans."""
    docs = read_corpus_table(spark, data_dir)
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_corpus_language_model(docs)
    )
    return predictions_df.select("doc_id", is_held_out(), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(
        read_corpus_table(spark, data_dir), make_shard_names(NUM_SHARDS)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 toxic, 1 junk, 2 clean) and P(clean)."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    quality_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, quality_grade)
    ratings_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_quality_model(docs, ratings_df.withColumn("grade", grade))
    scored_df = score_quality(docs, model, min_grade=CLEAN)
    return scored_df.select(
        "doc_id", is_held_out(), "expected_grade", "tail_probability", "selected"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents into a mix the size of the corpus in which no source dominates."""
    docs = read_corpus_table(spark, data_dir)
    token_counts_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("n_tokens"))
    )
    return mix_sources(token_counts_df, tokens=col("n_tokens"))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and credentials in each document with surrogates."""
    return with_surrogates(read_corpus_table(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    pieces_df = tokenize_documents(read_corpus_table(spark, data_dir))
    return pack_pieces(materialize(pieces_df.drop("ids")), SEQUENCE_TOKENS)
