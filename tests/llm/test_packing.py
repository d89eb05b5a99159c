"""Test tokenization against the reference tokenizer, and sequence packing against brute force."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm.packing import (
    PackingStrategy,
    assemble_sequences,
    minimum_slack_patterns,
    pack_pieces,
)
from spokehouse.llm.tokens import CachingEncoder, tokenize_into_pieces
from spokehouse.scratch import materialize
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85\xa0 　ab1.é漢😀«",
    "'s",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, CachingEncoder(
        Tokenizer.from_file(get_tokenizer_path(request.param))
    )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_caching_encoder_matches_reference_tokenizer(tokenizers, texts):
    reference_tokenizer, encoder = tokenizers
    batches = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        ids.tolist()
        for batch_ids, counts in batches
        for ids in np.split(batch_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@given(st.lists(st.integers(1, 30), max_size=10), st.booleans())
def test_each_sequence_includes_longest_remaining_piece_and_minimizes_slack(
    lengths, reserve_short_pieces
):
    remaining = Counter(lengths)
    for pattern in minimum_slack_patterns(
        Counter(lengths), 30, PackingStrategy(reserve_short_pieces)
    ):
        for _ in range(pattern.sequences):
            longest, *rest = sorted(remaining.elements(), reverse=True)
            subset_sums = {
                longest + sum(subset)
                for subset in itertools.product(*((0, n) for n in rest))
            }
            assert longest in pattern.pieces and pattern.pieces <= remaining
            assert sum(pattern.pieces.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= pattern.pieces
    assert not remaining


def test_packing_is_lossless_and_near_optimal(spark, rng):
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 60))) for doc_id in range(500)
    ] + corpus.generate_edge_case_rows(rng)
    rows += [(-1, "a" + " a" * 62), (-2, "a" + " a" * 63), (-3, "a" + " a" * 126)]
    docs_df = corpus.add_conflicting_columns(documents(spark, rows), "piece", "ids")
    pieces_df = materialize(
        tokenize_into_pieces(docs_df, get_tokenizer_path(), capacity=64, end_id=2)
    )

    packed_df = materialize(
        pack_pieces(corpus.add_conflicting_columns(pieces_df, "offset"), 64)
    )

    reference_tokenizer, expected = Tokenizer.from_file(get_tokenizer_path()), []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        bounds = itertools.pairwise([0, *reversed(range(len(ids), 0, -64))])
        expected += [
            (doc_id, i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(bounds)
        ]
    assert_same_rows(collect_sorted_rows(packed_df.select(pieces_df.columns)), expected)
    corpus.assert_conflicting_columns_preserved(packed_df)

    sequences = dict(collect_sorted_rows(assemble_sequences(packed_df).drop("offsets")))
    total_tokens = sum(piece[3] for piece in expected)
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.005 * math.ceil(total_tokens / 64)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 64)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), get_tokenizer_path(), capacity=64, end_id=2
    )
    assert pack_pieces(pieces_df, 64).count() == 0
