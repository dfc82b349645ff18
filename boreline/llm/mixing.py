"""Temperature sampling to rebalance the sources of a corpus within a token budget.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional).
Each source is then treated as a repeating stream. Its documents are hashed into blocks, every epoch
visits the blocks in a new seeded order, and the stream is truncated when the source's token allocation
is exhausted. The cutoff is stored as one row per source, so the documents themselves are never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from boreline.llm.columns import sanitize_text, split_words
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import Snapshot, write_snapshot

_BISECTION_STEPS = 50
_BITS_PER_STEP = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    ``target_entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps how often any source is repeated and takes precedence over the entropy target.
    ``budget`` is the size of the mixture as a multiple of the corpus token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 0.9
    block_tokens: int = 65536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "target_entropy must lie in [0, 1], and budget in (0, max_epochs]"
            )


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Resample the corpus by source, returning one row per occurrence of a document in the mixture.

    The output has ``document`` (a struct of the input columns), ``n_tokens``, the source's ``weight``,
    ``epoch`` (zero-based), ``block`` and ``position``. Sorting by ``position``, which ranges from 0 to 1,
    interleaves the blocks so that any contiguous range approximates the target weights.

    ``tokens`` is a document's token count and defaults to its word count. A source never exceeds its
    allocation and falls short by less than one document. A null ``source`` is treated as a separate source.
    Documents without tokens are dropped. Rows with the same ``doc_id`` and ``text`` are kept or dropped together.
    """
    hashed_df = documents.select(
        struct("*").alias("document"),
        struct("source").alias("source"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
        (size(split_words(sanitize_text())) if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens"),
    )
    token_counts = write_snapshot(hashed_df.drop("document")).frame.where(
        "n_tokens > 0"
    )
    plan = _find_partial_epoch_cutoffs(
        token_counts, _allocate_token_budget(token_counts, config)
    )

    joined_df = lookup_join(hashed_df, plan, ["source"]).withColumn(
        "block", pmod("draw", "blocks")
    )
    partial_epoch_key = array(_block_rank(col("whole_epochs")), "draw")
    num_copies = col("whole_epochs") + (partial_epoch_key < F.slice("cut", -2, 2)).cast(
        "int"
    )
    exploded_df = joined_df.withColumn(
        "epoch",
        explode(
            when(
                (num_copies > 0) & (col("n_tokens") > 0),
                sequence(lit(0), num_copies - 1),
            )
        ),
    )
    total_epochs = col("whole_epochs") + _epoch_fraction(element_at("cut", -2))
    position = try_divide(
        col("epoch") + _epoch_fraction(_block_rank(col("epoch"))), total_epochs
    )
    return exploded_df.select(
        "document", "n_tokens", "weight", "epoch", "block", position.alias("position")
    )


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, config: MixtureConfig
) -> float:
    """Return the largest exponent that meets the target entropy, increased if needed to satisfy ``max_epochs``.

    ``counts[i]`` sources have ``sizes[i]`` tokens each. Entropy and repetition both fall as the exponent rises.
    """
    shares = sizes / (sizes @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy < config.target_entropy * math.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            config.budget * (compute_weights(exponent) / shares).max()
            <= config.max_epochs
        )

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _allocate_token_budget(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``weight``, ``blocks``, ``whole_epochs`` and the tokens ``left`` for a partial epoch."""
    totals = write_snapshot(
        token_counts.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    ).frame
    # Group sources by size so the driver collects fewer than sqrt(2 * tokens) rows, regardless of source count.
    histogram = totals.groupBy("total").count().toArrow()
    source_sizes = histogram["total"].to_numpy()
    counts = histogram["count"].to_numpy()
    exponent = choose_exponent(source_sizes, counts, config) if len(counts) else 1.0

    weight = F.pow("total", exponent) / float(source_sizes**exponent @ counts)
    allocated_tokens = F.round(
        weight * config.budget * float(source_sizes @ counts)
    ).cast("long")
    return totals.withColumns(
        {"weight": weight, "allotted": allocated_tokens}
    ).selectExpr(
        "source",
        "weight",
        f"ceil(total / {config.block_tokens}) AS blocks",
        "allotted div total AS whole_epochs",
        "allotted % total AS left",
        "CAST(array() AS array<bigint>) AS cut",
    )


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, allocations: DataFrame
) -> Snapshot:
    """Extend each source's ``cut`` until it ends with the block rank and ``draw`` of the first document over budget.

    The search narrows the rank prefix a few bits at a time, so a cumulative sum never spans more than a few
    hundred groups of blocks or the documents of one block, regardless of source size.
    """
    plan = write_snapshot(allocations, most_blocks=F.max("blocks"))
    rank = _block_rank(col("whole_epochs"))
    prefix_widths = range(
        _BITS_PER_STEP, (plan.measures["most_blocks"] or 0).bit_length(), _BITS_PER_STEP
    )
    search_path = array(
        *[shiftright(rank, 64 - width) for width in prefix_widths], rank, "draw"
    )
    for depth in range(len(prefix_widths) + 2):
        joined_df = lookup_join(token_counts, plan, ["source"]).withColumn(
            "block", pmod("draw", "blocks")
        )
        candidates = joined_df.where(F.slice(search_path, 1, depth) == col("cut"))
        groups = candidates.groupBy(
            *allocations.columns, search_path[depth].alias("step")
        ).agg(F.sum("n_tokens").alias("size"))
        cumulative_df = groups.withColumn(
            "through", F.sum("size").over(Window.partitionBy("source").orderBy("step"))
        )
        boundary_df = cumulative_df.where("through > left AND through - size <= left")
        refined_df = boundary_df.withColumns(
            {
                "left": expr("left - (through - size)"),
                "cut": array_append("cut", col("step")),
            }
        )
        plan = write_snapshot(refined_df.select(*allocations.columns))
    return plan


def _block_rank(epoch: Column) -> Column:
    """Return the sort key that orders a source's blocks within an epoch."""
    return xxhash64("source", epoch.cast("long"), "block")


def _epoch_fraction(rank: Column) -> Column:
    """Map a signed 64-bit rank to its relative position in the epoch, from 0 to 1."""
    return rank / 2.0**64 + 0.5
