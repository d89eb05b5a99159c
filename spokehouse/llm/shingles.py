"""Word n-gram (shingle) sets, and a lossless prefix filter that prunes sets with no similar match."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from spokehouse.llm.frames import get_shuffle_partitions
from spokehouse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_chunk_slices,
    combine_hashes,
    hash_strings,
    sizes_to_segment_ids,
    concat_ranges,
    release_memory,
    run_start_mask,
)
from spokehouse.scratch import ScratchDirectory

# Approximate number of shingles compared in one UDF call.
_SHINGLES_PER_BUCKET = 2**18

_SET_SUMMARY_SCHEMA = "n_shingles long, digest binary"
_PACKED_PAIRS_SCHEMA = "bucket long, keys array<long>, values array<long>"


class SimilarityConfig(NamedTuple):
    """Texts are similar if the Jaccard similarity of their ``n``-word shingles reaches ``percent``."""

    n: int = 5
    percent: int = 80

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap between a set of ``size`` and any similar set."""
        return f"(({self.percent} * {size} + 99) div 100)"

    def least_overlap_with_larger(self, size: str) -> str:
        """Return SQL for the minimum overlap with a similar set that is at least as large."""
        return f"(({2 * self.percent} * {size} + {99 + self.percent}) div {100 + self.percent})"

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and ``overlap`` meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def compute_shingle_sets(texts_df: DataFrame, n: int) -> DataFrame:
    """Replace the ``text`` column with ``grams``, the 64-bit hashes of its distinct shingles."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_set_chunks(batches, n):
            grams = _to_list_array(
                np.concatenate(shingle_sets), [len(grams) for grams in shingle_sets]
            )
            yield batch.append_column("grams", grams)

    return texts_df.mapInArrow(
        shingle_batches, f"{texts_df.drop('text').schema.toDDL()}, grams array<long>"
    )


def prefilter_candidates(
    texts_df: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of each text's shingle set, and the ``digest`` of each candidate set.

    In the first DataFrame, ``text`` is replaced by ``n_shingles`` and ``digest``. Identical sets
    have the same digest, and empty sets have a null one.

    Candidates are found by prefix filtering. In hash order, the k-th shingle that two sets share is
    preceded by at most k - 1 shared shingles plus all unshared ones. So only a prefix of each set is
    shuffled: its maximum number of unshared shingles plus a tenth of its size. A set is pruned if too
    few of these occur in other sets. Most documents then need no further processing, and there are
    no false negatives.
    """
    schema = f"{texts_df.drop('text').schema.toDDL()}, {_SET_SUMMARY_SCHEMA}, met long, lowest array<long>"

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingle_set_chunks(batches, similarity.n):
            for name, column in _build_sketches(
                shingle_sets, similarity.percent
            ).items():
                batch = batch.append_column(name, column)
            yield batch

    with ScratchDirectory(texts_df.sparkSession) as sketch_scratch:
        sketches_df = texts_df.mapInArrow(sketch_batches, schema)
        sketches_df, metrics = sketch_scratch.measure(
            sketches_df, grams=F.sum(F.size("lowest"))
        )
        num_buckets = max(
            get_shuffle_partitions(texts_df.sparkSession),
            (metrics.grams or 0) // _SHINGLES_PER_BUCKET,
        )
        keyed_df = sketches_df.filter("n_shingles > 0").withColumn(
            "owner", xxhash64("digest")
        )
        shared_counts_df = _count_shared_hashes(
            keyed_df.select("owner", "lowest"), num_buckets
        )
        min_match_size = similarity.least_overlap("n_shingles")
        candidates_df = (
            keyed_df.groupBy("owner", "digest", "n_shingles")
            .agg(F.sum("met").alias("met"))
            .join(shared_counts_df, "owner", "left")
            .filter(f"met + coalesce(shared, 0) >= ({min_match_size} + 9) div 10")
        )
        summary_df = scratch.materialize(sketches_df.drop("met", "lowest"))
        return summary_df, scratch.materialize(candidates_df.select("digest"))


def _iter_shingle_set_chunks(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch[chunk].drop_columns("text"), _sorted_shingle_hashes(
                batch["text"][chunk], n
            )
        release_memory()


def _sorted_shingle_hashes(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Padding gives short texts one shingle."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    starts = sizes_to_offsets(word_counts + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(n):
        hashes = combine_hashes(hashes, padded[offset : offset + starts[-1]])

    shingle_sets = []
    for start, count in zip(starts.tolist(), word_counts.tolist()):
        grams = np.sort(
            hashes[start : start + max(count - n + 1, min(count, 1))].view(np.int64)
        )
        shingle_sets.append(grams[run_start_mask(grams)])
    return shingle_sets


def _build_sketches(
    shingle_sets: list[np.ndarray], percent: int
) -> dict[str, pa.Array]:
    """Compute each set's size, digest and prefix hashes, emitting each hash only once per chunk."""
    sizes = np.array([len(grams) for grams in shingle_sets])
    digests = [
        xxhash.xxh3_128_digest(grams) if len(grams) else None for grams in shingle_sets
    ]
    distinct_rows = list({digest: row for row, digest in enumerate(digests)}.values())
    prefix_lengths = np.zeros_like(sizes)
    prefix_lengths[distinct_rows] = (
        sizes - (percent * sizes + 99) // 100 + (sizes + 9) // 10
    )[distinct_rows]
    prefix_lengths = np.minimum(prefix_lengths, sizes)

    prefix_hashes = np.concatenate(
        [grams[:count] for grams, count in zip(shingle_sets, prefix_lengths.tolist())]
    )
    rows = sizes_to_segment_ids(prefix_lengths)
    _, first_indices, inverse, counts = np.unique_all(prefix_hashes)
    emitted_indices = np.sort(first_indices)
    return {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(digests, pa.binary()),
        "met": pa.array(
            np.bincount(rows[counts[inverse] > 1], minlength=len(shingle_sets))
        ),
        "lowest": _to_list_array(
            prefix_hashes[emitted_indices],
            np.bincount(rows[emitted_indices], minlength=len(shingle_sets)),
        ),
    }


def _count_shared_hashes(sketches_df: DataFrame, num_buckets: int) -> DataFrame:
    """Count, as ``shared``, each ``owner``'s ``lowest`` hashes that another owner also has.

    Hashes are shuffled into buckets by value, then the partial counts are bucketed by owner.
    """

    def bucket_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.repeat(
                batch["owner"].to_numpy(), pc.list_value_length(batch["lowest"])
            )
            yield from _pack_pairs(
                batch["lowest"].flatten().to_numpy(), owners, num_buckets
            ).to_batches()
        release_memory()

    def count_shared(bucket: pa.Table) -> pa.Table:
        grams, owners = _unpack_pairs(bucket)
        is_new_gram = run_start_mask(grams)
        gram_ids = np.cumsum(is_new_gram)
        is_shared = np.zeros(len(grams) + 1, bool)
        is_shared[gram_ids[run_start_mask(owners) & ~is_new_gram]] = True
        return _pack_pairs(
            *np.unique_counts(owners[is_shared[gram_ids]]), num_buckets // 2 + 1
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        owners, counts = _unpack_pairs(bucket)
        starts = np.flatnonzero(run_start_mask(owners))
        return pa.table(
            {"owner": owners[starts], "shared": np.add.reduceat(counts, starts)}
        )

    counts_df = (
        sketches_df.mapInArrow(bucket_hashes, _PACKED_PAIRS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_shared, _PACKED_PAIRS_SCHEMA)
    )
    return counts_df.groupBy("bucket").applyInArrow(
        sum_counts, "owner long, shared long"
    )


def _pack_pairs(keys: np.ndarray, values: np.ndarray, num_buckets: int) -> pa.Table:
    """Pack pairs into two arrays per key bucket, using under half the bytes of one row per pair."""
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    sizes = np.diff(starts, append=len(order))
    list_arrays = (
        _to_list_array(keys[order], sizes),
        _to_list_array(values[order], sizes),
    )
    return pa.table(
        [bucket_ids[order[starts]].astype(np.int64), *list_arrays],
        ["bucket", "keys", "values"],
    )


def _unpack_pairs(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's keys and values, sorted by key."""
    keys, values = (
        pc.list_flatten(packed[name]).to_numpy() for name in ("keys", "values")
    )
    order = np.argsort(keys)
    return keys[order], values[order]


def _to_list_array(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
