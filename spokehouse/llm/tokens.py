"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from spokehouse.llm.words import (
    sizes_to_offsets,
    get_string_buffers,
    iter_chunk_slices,
    sizes_to_segment_ids,
    concat_ranges,
    release_memory,
)

# Larger chunks contain more repeated words, which makes deduplication more effective.
_CHUNK_BYTES = 2**25

# Tokenizer batching: words concatenated per input string, and bytes of text per call.
_WORDS_PER_STRING = 64
_BYTES_PER_CALL = 2**16

# In UTF-8, whitespace starts with an ASCII control or space, or with one of these four lead bytes.
_IS_NON_WHITESPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, the piece's
    tokens as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter
    than ``capacity``. A null or empty text yields one piece containing only ``end_id``. Special
    token strings in the input are encoded as ordinary text. Each row is encoded independently,
    even if its id is null or duplicated.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, which is read on the driver and broadcast.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Tokenizer.from_file(tokenizer_path).to_str())
    texts = docs.select(id_column, text_column).toDF("id", "text")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, and each tokenizer thread would allocate its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingEncoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in batches:
            row_offset = 0
            for ids, counts in encoder.encode(batch["text"]):
                terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
                yield _build_pieces_batch(
                    batch["id"].slice(row_offset, len(counts)),
                    terminated_ids,
                    counts + 1,
                    capacity,
                )
                row_offset += len(counts)

    piece_schema = "piece int, start long, length long, ids binary"
    pieces = texts.mapInArrow(
        encode_batches, f"{texts.select('id').schema.toDDL()}, {piece_schema}"
    )
    return pieces.withColumnRenamed("id", id_column)


class CachingEncoder:
    """Tokenizer wrapper that returns identical ids but encodes each distinct word once per chunk.

    Byte-level BPE always starts a new token at a space followed by a non-whitespace character, so
    texts can be split there and their words encoded independently. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._by_words = _splits_at_spaces(tokenizer)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens], np.int32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and the per-text token counts of each chunk of texts."""
        texts = texts.fill_null("")
        for chunk in iter_chunk_slices(
            texts, _CHUNK_BYTES if self._by_words else _BYTES_PER_CALL
        ):
            if self._by_words:
                yield from self._encode_by_words(texts[chunk])
            else:
                yield self._encode_whole(texts[chunk])

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), "<u4")
        return ids, np.fromiter(map(len, id_lists), np.int64)

    def _encode_by_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encoded_words, chunk_word_offsets = _dictionary_encode_words(texts)
        release_memory()
        ids, id_counts = self._encode_words(encoded_words.dictionary)
        id_offsets = sizes_to_offsets(id_counts)

        chunk_ends = np.cumsum(
            [word_offsets[-1] for word_offsets in chunk_word_offsets]
        )
        for codes, word_offsets in zip(
            np.split(encoded_words.indices.to_numpy(), chunk_ends), chunk_word_offsets
        ):
            counts = id_counts[codes]
            yield ids[concat_ranges(id_offsets[codes], counts)], np.diff(
                sizes_to_offsets(counts)[word_offsets]
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, then recover word boundaries from the token byte lengths."""
        encoded = [(np.empty(0, "<u4"), np.empty(0, np.int64))]
        for chunk in iter_chunk_slices(words, _BYTES_PER_CALL):
            data, offsets = get_string_buffers(words[chunk])
            is_string_start = ~_safe_split_mask(data)[offsets]
            is_string_start[:-1] |= np.diff(offsets) == 1
            is_string_start[::_WORDS_PER_STRING] = True
            ids, _ = self._encode_whole(
                _to_string_array(data, offsets[is_string_start])
            )
            id_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), offsets
            )
            encoded.append((ids, np.diff(id_offsets)))
        return tuple(map(np.concatenate, zip(*encoded)))


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, tuple[np.ndarray, ...]]:
    """Return all words dictionary-encoded, and each chunk's text offsets into its own words."""
    words, chunk_word_offsets = zip(
        *(_split_into_words(texts[chunk]) for chunk in iter_chunk_slices(texts))
    )
    return (
        pa.chunked_array(words).dictionary_encode().combine_chunks(),
        chunk_word_offsets,
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading spaces, and the index of each text's first word."""
    data, text_offsets = get_string_buffers(texts)
    is_split = _safe_split_mask(data)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return _to_string_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets where a space is followed by a non-whitespace lead byte.

    The mask has one extra entry for the end offset.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE_LEAD_BYTE[data[1:]]
    return is_split


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (token_counts + capacity - 1) // capacity
    doc_index = sizes_to_segment_ids(piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (token_counts - (piece_counts - 1) * capacity)[
        doc_index
    ] + piece_index * capacity
    length = np.minimum(end, capacity)
    offsets = (sizes_to_offsets(length) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_index), buffers)
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        packed_ids,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])
