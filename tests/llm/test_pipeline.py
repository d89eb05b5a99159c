"""Test the five pipeline stages end to end. The email address in the corpus is synthetic."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from spokehouse.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, replace_random_words, generate_text

EMAIL_ADDRESS = "jo.doe@example.org"


def test_stages_produce_expected_rows_and_tokens_decode_to_cleaned_text(
    spark, rng, tmp_path
):
    languages = [*SYLLABLES] * 30
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang, "web")
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (100, replace_random_words(rng, rows[0][1], 1), "north", "web"),
        (101, rows[1][1], None, "web"),
    ]
    rows += [
        (102, f"{generate_text(rng, 80)} {EMAIL_ADDRESS}", "north", "mail"),
        *corpus.generate_edge_case_rows(rng, 200),
    ]
    pq.write_table(corpus.make_document_table(rows), tmp_path / "documents.parquet")

    docs_df = corpus.documents(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus.documents(spark, []).dtypes
        docs_df = materialize(
            stage(spark, corpus.add_conflicting_columns(docs_df), str(tmp_path))
        )
        stage_outputs.append(docs_df.collect())
    (
        input_counts,
        filtered_counts,
        deduplicated_counts,
        anonymized_counts,
        mixed_counts,
    ) = (
        Counter(row[0] for row in stage_rows)
        for stage_rows in (rows, *stage_outputs[:4])
    )

    assert input_counts - filtered_counts - Counter([204, 205]) == Counter(
        [200, 201, 202, 203, None]
    )
    assert (
        filtered_counts - deduplicated_counts == Counter([100, 101, 210])
        and anonymized_counts == deduplicated_counts
    )
    assert [row.doc_id for row in set(stage_outputs[2]) - set(stage_outputs[1])] == [
        102
    ]
    assert mixed_counts[102] > 1 and not any(
        EMAIL_ADDRESS in row.text for row in stage_outputs[3]
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert (
        Counter(piece.doc_id for piece in stage_outputs[4] if piece.piece == 0)
        == mixed_counts
    )
    token_buffers = {piece.ids for piece in stage_outputs[4] if piece.doc_id == 102}
    decoded_texts = {
        tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1]) for buffer in token_buffers
    }
    assert decoded_texts == {row.text for row in stage_outputs[3] if row.doc_id == 102}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(corpus.make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
