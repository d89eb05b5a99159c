"""Assign rows to shards with Maglev consistent hashing.

Each shard's name determines a permutation of the slots in a prime-sized lookup table. Shards claim
the first free slot in their permutation in round-robin order, so their slot counts differ by at most
one, and adding or removing a shard reassigns few of the others' slots (Eisenbud et al., "Maglev",
2016). Each row's key is hashed to a slot, and a broadcast join finds its shard without a shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from spokehouse.llm.frames import nest_columns, unnest_columns

DEFAULT_SLOTS = 65_537

# Caps the size of the broadcast table. 100 slots per shard keep the imbalance within 1%.
MAX_SLOTS = 2**21

Shards = Iterable[str] | Mapping[str, float]


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. A larger count only appends names, keeping assignments stable."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_slot_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table. Weighted shards get slots in proportion to their weight.

    The result does not depend on the order of ``shards``: ties are broken by name.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )
    if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )

    table: list[str | None] = [None] * slots
    permutations = {name: _slot_permutation(name, slots) for name in weights}
    heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
    for _ in range(slots):
        _, name, turn = heap[0]
        table[next(slot for slot in permutations[name] if table[slot] is None)] = name
        heapq.heapreplace(heap, ((turn + 1) / weights[name], name, turn + 1))
    return table


def assign_shards(
    df: DataFrame,
    shards: Shards,
    *,
    key_column: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, which depend only on the row's key.

    Rows with equal keys, including null keys, go to the same shard, and no row is dropped or merged.
    No other column is inspected, so texts may be null, empty or of any length. Empty input gives
    empty output.
    """
    slot_table = pa.table(
        {"slot": range(slots), "shard": build_slot_table(shards, slots)}
    )
    slotted_df = nest_columns(
        df, slot=pmod(xxhash64(col(key_column).cast("string")), lit(slots))
    )
    sharded_df = slotted_df.join(
        broadcast(df.sparkSession.createDataFrame(slot_table)), "slot"
    )
    return unnest_columns(sharded_df, slot=col("slot"), shard=col("shard"))


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    *,
    key_column: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across tasks."""
    sharded_df = assign_shards(df, shards, key_column=key_column, slots=slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(name: str, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``slots`` is prime, so any step visits each slot once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + rank * step) % slots for rank in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
