"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage output is written as Parquet to the
shared checkpoint directory and read back, so executor loss never recomputes an earlier stage.
Every stage handles null and empty values, duplicate rows and empty tables. All but the last return
the five columns of ``documents``; any other input column is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import queries
from spokehouse.llm.jaccard import drop_near_duplicates
from spokehouse.llm.language import filter_by_language_score
from spokehouse.llm.mixing import mix_sources
from spokehouse.llm.packing import pack_pieces
from spokehouse.scratch import ScratchDirectory, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum fraction of a text's words in its top language; a common threshold for web corpora.
MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no dominant language.

    The language model is trained on the labelled documents in the data directory.
    """
    model = queries.fit_corpus_language_model(queries.read_corpus_table(spark, sf_dir))
    return filter_by_language_score(
        docs.select(*DOCUMENT_COLUMNS), model, min_score=MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values. No rows are dropped."""
    return queries.with_surrogates(docs.select(*DOCUMENT_COLUMNS)).select(
        *DOCUMENT_COLUMNS
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled documents are repeated rows."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return chunks of token ids, each with its sequence and offset."""
    return pack_pieces(
        materialize(queries.tokenize_documents(docs)), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("pii", replace_personal_data),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_corpus_table(spark, sf_dir)
    scratch = ScratchDirectory(spark)
    for _, stage in STAGES:
        # Exiting the block deletes the previous stage's scratch directory.
        with scratch:
            scratch = ScratchDirectory(spark)
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
