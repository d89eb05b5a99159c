"""Pack document pieces into as few training sequences as possible, using minimum bin slack.

Pieces of equal length are interchangeable, so the packing plan is computed from the length
histogram, which has at most ``capacity`` rows regardless of corpus size. This packs the corpus
globally and avoids the wasted space of packing each partition separately. Spark then ranks the
pieces within each length, and a piece's rank determines its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokehouse.llm.frames import get_shuffle_partitions, nest_columns, unnest_columns
from spokehouse.operators.totals import row_count, with_preceding_aggregates

_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, base long"


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences using this pattern."""

    pieces: Counter[int]
    sequences: int


class PackingStrategy(NamedTuple):
    """Tie-breaking rule for equally full combinations: longest pieces, or fewest short pieces.

    A combination with at most ``tolerated_slack`` unused capacity counts as full.
    """

    spare_short: bool = False
    tolerated_slack: int = 0


# No strategy is best for every corpus, and planning takes under a second, so all of these are tried.
PACKING_STRATEGIES = (
    PackingStrategy(),
    PackingStrategy(spare_short=True),
    PackingStrategy(tolerated_slack=2),
    PackingStrategy(tolerated_slack=8),
)


def find_best_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Try all ``PACKING_STRATEGIES`` and return the first plan with the fewest sequences."""
    plans = (
        list(minimum_slack_patterns(histogram, capacity, strategy))
        for strategy in PACKING_STRATEGIES
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def minimum_slack_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    strategy: PackingStrategy = PackingStrategy(),
) -> Iterator[PackingPattern]:
    """Yield patterns that greedily fill each sequence as fully as the remaining pieces allow.

    Each sequence starts with the longest remaining piece, which is the hardest to place (Fleszar
    and Hindi, 2002), and adds the combination that leaves the least slack. A pattern stays optimal
    while its pieces are available, so it is applied as many times as possible in a single step.
    """
    available = +Counter(histogram)
    while available:
        max_length = max(available)
        candidates = {**available, max_length: available[max_length] - 1}
        piece_counts = Counter([max_length]) + _solve_subset_sum(
            candidates, capacity - max_length, strategy
        )
        num_sequences = min(
            available[length] // count for length, count in piece_counts.items()
        )
        available -= Counter(
            {length: count * num_sequences for length, count in piece_counts.items()}
        )
        yield PackingPattern(piece_counts, num_sequences)


def _solve_subset_sum(
    available: Mapping[int, int], capacity: int, strategy: PackingStrategy
) -> Counter[int]:
    """Return a multiset of the available lengths with the largest sum not exceeding ``capacity``.

    Uses bitset dynamic programming: bit s of ``reachable`` is set if the sum s is reachable. Copies
    of each length are added in batches of 1, 2, 4 and so on (binary splitting), which can form any
    count. The subset is then recovered by backtracking.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (x for x in available if x <= capacity), reverse=strategy.spare_short
    ):
        remaining = min(available[length], capacity // length)
        batch_size = 1
        steps.append((length, remaining, reachable))
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= (reachable << length * batch_size) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size

    min_sum = max(
        min(reachable.bit_length() - 1, capacity - strategy.tolerated_slack), 0
    )
    selected, target_sums = Counter(), reachable >> min_sum << min_sum
    for length, max_count, prev_reachable in reversed(steps):
        counts = (
            range(max_count + 1) if strategy.spare_short else range(max_count, -1, -1)
        )
        selected[length] = next(
            count
            for count in counts
            if prev_reachable & (target_sums >> count * length)
        )
        target_sums >>= selected[length] * length
    return selected


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned to slots in
    order of a hash of ``key_columns``. Keys may be null, and rows with duplicate keys each get
    their own slot. Empty input gives an empty result. ``pieces_df`` is read three times, so
    materialize it first.
    """
    length = col("length").cast("long")
    nested_df = nest_columns(pieces_df, length=length, lot=xxhash64(*key_columns))
    histogram = dict(
        nested_df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Rank each length in about one block per shuffle partition, so common lengths don't cause skew.
    block_bits = 64 - get_shuffle_partitions(pieces_df.sparkSession).bit_length()
    ranked_df = with_preceding_aggregates(
        nested_df,
        {"rank": row_count()},
        position="lot",
        by=["length"],
        block_bits=[block_bits],
    ).fillna({"rank": 0})
    placements_df = pieces_df.sparkSession.createDataFrame(
        list(_iter_placements(histogram, capacity)), _PLACEMENTS_SCHEMA
    )
    return unnest_columns(
        ranked_df.join(broadcast(placements_df), "length").filter(
            "first_rank <= rank AND rank < end_rank"
        ),
        sequence_id=expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=expr("base + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ``offsets``."""
    return (
        packed_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "ids"))).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each pattern.

    Each pattern leaves fewer pieces of some length than it uses, so a capacity c gives O(c log c)
    patterns, each with fewer than sqrt(2c) distinct lengths. This bounds the broadcast size.
    """
    next_rank, first_sequence = Counter(), 0
    for pattern in find_best_patterns(histogram, capacity):
        base_offset = 0
        for length, count in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += count * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], count, first_sequence, base_offset
            base_offset += count * length
        first_sequence += pattern.sequences
