"""Dictionary-encode the words in Arrow text batches so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, regardless of the session's batch size.
CHUNK_BYTES = 2**20

# The odd multiplier of Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. Null texts yield no words."""
        words = cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))
        return words.without_empty()

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode texts that are already split into words."""
        encoded = word_lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(word_lists).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    def without_empty(self) -> TokenizedTexts:
        """Drop words that are empty strings."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.codes]
        )
        bounds = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return TokenizedTexts(
            self.vocabulary, np.delete(self.codes, empty_indices), bounds
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_segment_ids(np.diff(self.bounds))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of whole texts, each at most ``chunk_bytes`` excluding its last text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def release_memory() -> None:
    """Release unused memory to the OS; a Python worker would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Mix one more element into each sequence hash."""
    mixed = (hashes + np.asarray(next_values, np.uint64)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
