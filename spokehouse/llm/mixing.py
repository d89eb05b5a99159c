"""Mix sources by temperature sampling, filling each source's token budget with shuffled blocks.

A source holding a fraction p of all tokens is weighted in proportion to ``p ** exponent``. An
exponent of 1 keeps the original distribution, and 0 weights all sources equally. A lower exponent
raises the entropy of the mix but repeats small sources more often, so it is chosen by bisection.

Each source's documents are hash-bucketed into blocks. Every epoch reads the blocks in a new seeded
order, and the source's stream stops when its budget is exhausted. No Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from spokehouse.llm.frames import get_shuffle_partitions, nest_columns, unnest_columns
from spokehouse.operators.lookups import build_aggregate_lookup
from spokehouse.operators.totals import sum_of, with_preceding_aggregates
from spokehouse.scratch import ScratchDirectory


class MixConstraints(NamedTuple):
    """Constraints that a source mix must satisfy.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform
    weights. ``max_epochs`` caps how many times any source is read, and takes precedence if the two
    conflict. ``budget`` is the size of the mix as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a token count that needs no tokenizer."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def find_exponent(size_counts: Mapping[int, int], constraints: MixConstraints) -> float:
    """Return the exponent closest to 1 that meets the constraints, given a source size histogram."""
    if (
        not 0 < constraints.budget <= constraints.max_epochs
        or not 0 <= constraints.entropy <= 1
    ):
        raise ValueError(
            f"{constraints} needs an entropy of 0 to 1 and a budget within max_epochs"
        )
    total_tokens = sum(size * count for size, count in size_counts.items())

    def compute_weights(exponent: float) -> dict[int, float]:
        normalizer = _normalizer(size_counts, exponent)
        return {size: size**exponent / normalizer for size in size_counts}

    def meets_min_entropy(exponent: float) -> bool:
        entropy = -sum(
            size_counts[size] * w * math.log(w)
            for size, w in compute_weights(exponent).items()
        )
        return entropy >= constraints.entropy * math.log(sum(size_counts.values()))

    def within_max_epochs(exponent: float) -> bool:
        epochs = (
            w * constraints.budget * total_tokens / size
            for size, w in compute_weights(exponent).items()
        )
        return max(epochs) <= constraints.max_epochs

    if len(size_counts) < 2:
        return 1.0
    return _bisect(
        within_max_epochs,
        safe=1.0,
        wanted=_bisect(meets_min_entropy, safe=0.0, wanted=1.0),
    )


def mix_sources(
    docs: DataFrame,
    constraints: MixConstraints = MixConstraints(),
    *,
    tokens: Column | None = None,
    block_documents: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with all its original columns.

    Adds the source's ``weight``, the zero-based ``epoch``, the token ``position`` in the source's
    stream, and ``progress``, the fraction of the source's budget consumed before the document.
    Sorting by ``progress`` interleaves the sources according to their weights. Documents are never
    truncated: one is included if at least half of it fits, so each source is within half a document
    of its budget.

    ``tokens`` defaults to the word count of ``text``. A document with a zero or null token count
    uses no budget and is included whenever the stream reaches it; a source with only such documents
    has no weight and is dropped. Null is treated as a regular source value. Ids only determine the
    sampling order, so they may be null, and duplicate rows are counted separately. Empty input
    gives an empty result.
    """
    token_count = greatest(
        (word_count("text") if tokens is None else tokens).cast("long"), lit(0)
    )
    source_key = struct(col(source_column).alias("name"))
    nested_df = nest_columns(
        docs, source=source_key, size=token_count, id=col(id_column)
    )
    scratch = ScratchDirectory(docs.sparkSession)
    doc_sizes_df = scratch.materialize(nested_df.drop("row"))

    source_lookup = build_aggregate_lookup(
        doc_sizes_df, ["source"], scratch, source_size=F.sum("size")
    )
    # Safe to collect: T tokens allow fewer than sqrt(2T) distinct sizes, for any number of sources.
    size_counts = dict(
        source_lookup.table.filter("source_size > 0")
        .groupBy("source_size")
        .count()
        .collect()
    )
    exponent = find_exponent(size_counts, constraints)
    weight = F.pow("source_size", lit(exponent)) / (
        _normalizer(size_counts, exponent) or 1
    )
    budget = weight * (
        constraints.budget * sum(size * count for size, count in size_counts.items())
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        hashed_df = source_lookup.join(df).withColumn(
            "lot", xxhash64(lit(seed), "id", "size")
        )
        return hashed_df.withColumn(
            "block", pmod("lot", ceil(col("uses") / block_documents))
        )

    blocks_df = (
        assign_blocks(doc_sizes_df)
        .filter("source_size > 0")
        .groupBy("source", "block", "source_size")
    )
    blocks_df = blocks_df.agg(F.sum("size").alias("block_size"))
    blocks_df = blocks_df.withColumns({"weight": weight, "budget": F.round(budget)})
    schedule_df = _schedule_blocks(blocks_df, seed, scratch)

    cumulative_window = Window.partitionBy("source", "block").orderBy("lot")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mixed_df = (
        assign_blocks(nested_df)
        .withColumn("in_block", F.sum("size").over(cumulative_window) - col("size"))
        .join(schedule_df, ["source", "block"])
        .withColumn("position", expr("epoch * source_size + block_start + in_block"))
        .filter("position + size / 2 <= budget")
    )
    mix_columns = {name: col(name) for name in ("weight", "epoch", "position")}
    return unnest_columns(
        mixed_df, **mix_columns, progress=col("position") / col("budget")
    )


def _schedule_blocks(
    blocks_df: DataFrame, seed: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return one row per block and epoch within budget, with the block's token offset in the epoch."""
    epochs = expr("sequence(0, int(ceil(budget / source_size)) - 1)")
    block_epochs_df = blocks_df.filter("budget > 0").withColumn(
        "epoch", explode(epochs)
    )
    block_epochs_df = block_epochs_df.withColumn(
        "turn", xxhash64(lit(seed), "source", "epoch", "block")
    )
    offsets_df = with_preceding_aggregates(
        scratch.materialize(block_epochs_df),
        {"block_start": sum_of("block_size")},
        position="turn",
        by=["source", "epoch"],
        ties=["block"],
        block_bits=[64 - get_shuffle_partitions(blocks_df.sparkSession).bit_length()],
    ).fillna({"block_start": 0})
    within_budget_df = offsets_df.filter("epoch * source_size + block_start <= budget")
    return scratch.materialize(
        within_budget_df.select(
            "source", "block", "epoch", "block_start", "weight", "budget"
        )
    )


def _normalizer(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _bisect(predicate: Callable[[float], bool], *, safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` satisfying ``predicate``, which must hold at ``safe``."""
    if predicate(wanted):
        return wanted
    while abs(wanted - safe) > 1e-12:
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe
