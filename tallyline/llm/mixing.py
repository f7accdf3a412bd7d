"""Temperature-based source mixing: upsample small sources and downsample large ones to meet a token budget.

A source with a share p of all tokens gets a weight proportional to p ** exponent. An exponent of 1
keeps the natural distribution, and 0 gives uniform weights. The exponent is found by bisection.

Each source's documents are hash-partitioned into blocks. Every epoch reads the blocks in a different
seeded permutation until the source's budget is exhausted. A source of n documents has about sqrt(n)
blocks of sqrt(n) documents. Only the block sizes and the documents of one block are sorted, so no
task has to process an entire source. Everything runs as DataFrame expressions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import text_or_empty, split_words
from tallyline.operators.joins import KeySummary, join_summary, null_safe_join
from tallyline.sources.scratch import materialize

_BISECTIONS_PER_PASS = 7
_SEARCH_PASSES = 3
_ROUNDING_TOLERANCE = 1e-12
_BLOCK_KEYS = ["source", "block"]


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the source mix. Weights are made as close to uniform as both limits allow.

    ``entropy`` caps the entropy of the weights, as a fraction of the maximum. ``max_epochs`` caps the number
    of passes over any source. ``budget`` is in tokens and defaults to the input's total token count.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError(
                f"the entropy must lie between 0 and 1, not {self.entropy}"
            )
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and the budget must not be negative"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    n_tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the target mix, returning one row per sample with a 0-based ``epoch`` and ``position``.

    Sorting by ``position``, which ranges from 0 to about 1, interleaves the shuffled blocks of all sources
    according to their weights. No source exceeds its budget or falls short by a whole document.

    ``n_tokens`` is each document's token count and defaults to its word count plus one end token. Null or
    values below 1 count as 1. A null ``source`` is treated as a separate source. Duplicate rows are each
    counted and sampled equally often. The result is deterministic for a given seed, regardless of row
    order or partitioning.
    """
    token_count = (
        F.size(split_words(text_or_empty())) + 1 if n_tokens is None else n_tokens
    )
    rows = docs.select(
        "source",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.greatest(token_count, F.lit(1)).cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    sizes = materialize(rows.drop("row"))
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("n_tokens"), F.count("*").alias("n_rows")
    )
    sources = KeySummary(
        compute_source_weights(materialize(totals), target), ["source"]
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return (
            sources.attach_to(df)
            .withColumn("block", F.pmod("draw", F.ceil(F.sqrt("n_rows"))))
            .drop("n_rows")
        )

    joined = join_summary(
        assign_blocks(rows),
        _compute_partial_epoch_cutoffs(assign_blocks(sizes), seed),
        _BLOCK_KEYS,
    )
    n_samples = _full_epoch_count() + F.coalesce(
        (F.col("draw") <= F.col("last_draw")).cast("int"), F.lit(0)
    )
    epoch = F.col("epoch")
    position = (
        (epoch + _position_in_epoch(epoch, seed)) * F.col("n_tokens") / F.col("budget")
    )
    return (
        joined.select(
            "*",
            F.posexplode(F.array_repeat(F.lit(True), n_samples)).alias(
                "epoch", "is_used"
            ),
        )
        .select(
            F.col("row")
            .withField("epoch", epoch)
            .withField("position", position)
            .alias("row")
        )
        .select("row.*")
    )


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` columns. Every source must have a positive ``n_tokens``."""
    n_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("n_tokens"), F.min("n_tokens")
    ).first()
    budget = (total_tokens or 0) if target.budget is None else target.budget
    if n_sources and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill a budget of {budget} in {target.max_epochs} epochs"
        )
    share = F.col("n_tokens") / F.lit(total_tokens or 1)

    def is_feasible(exponent: float, normalizer: float, weighted_log: float) -> bool:
        entropy = (
            math.log(normalizer) - exponent * weighted_log / normalizer
        ) / math.log(n_sources)
        epochs = (
            budget * (min_tokens / total_tokens) ** exponent / normalizer / min_tokens
        )
        return (
            entropy <= target.entropy + _ROUNDING_TOLERANCE
            and epochs <= target.max_epochs
        )

    # Entropy and epoch count both decrease as the exponent increases. Each pass precomputes the sums
    # for every midpoint that the following bisection steps can reach.
    low, exponent, normalizer = 0.0, 1.0, 1.0
    for _ in range(_SEARCH_PASSES if n_sources > 1 else 0):
        sums = _compute_power_sums(sources, share, low, exponent)
        if is_feasible(low, *sums[low]):
            exponent, normalizer = low, sums[low][0]
            break
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + exponent) / 2
            if is_feasible(mid, *sums[mid]):
                exponent, normalizer = mid, sums[mid][0]
            else:
                low = mid
    weight = F.pow(share, exponent) / normalizer
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _compute_power_sums(
    sources: DataFrame, share: Column, low: float, high: float
) -> dict[float, tuple[float, float]]:
    """Compute the sums of p ** e and p ** e * log(p) over source shares p, for evenly spaced exponents e."""
    n_steps = 2**_BISECTIONS_PER_PASS
    steps = sources.select(
        share.alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(n_steps))).alias("step"),
    )
    power = F.pow("share", "exponent")
    sums = (
        steps.withColumn("exponent", low + F.col("step") * ((high - low) / n_steps))
        .groupBy("exponent")
        .agg(F.sum(power), F.sum(power * F.log("share")))
    )
    return {
        exponent: (normalizer, weighted_log)
        for exponent, normalizer, weighted_log in sums.collect()
    }


def _full_epoch_count() -> Column:
    return F.expr("budget div n_tokens").cast("int")


def _position_in_epoch(epoch: Column, seed: int) -> Column:
    """Return a pseudorandom sort key in [0, 1) that orders a source's blocks within an epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "source", epoch, "block"), 11
    ) / float(2**53)


def _compute_partial_epoch_cutoffs(sizes: DataFrame, seed: int) -> DataFrame:
    """Return each block's highest ``draw`` included in the source's final partial epoch, or null if there is none."""
    blocks = sizes.groupBy(*_BLOCK_KEYS, "budget", "n_tokens").agg(
        F.sum("size").alias("block_size"),
        F.count("*").alias("n_rows"),
        F.max("draw").alias("highest"),
    )
    window = Window.partitionBy("source").orderBy(
        _position_in_epoch(_full_epoch_count(), seed), "block"
    )
    remaining_budget = F.col("budget") % F.col("n_tokens") - (
        F.sum("block_size").over(window) - F.col("block_size")
    )
    blocks = KeySummary(
        blocks.select(
            *_BLOCK_KEYS,
            "block_size",
            "n_rows",
            "highest",
            remaining_budget.alias("room"),
        ),
        _BLOCK_KEYS,
    )

    cutoffs = (
        blocks.attach_to(sizes.select(*_BLOCK_KEYS, "draw", "size"))
        .filter("room > 0 AND room < block_size")
        .groupBy(*_BLOCK_KEYS, "room", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "filled",
            F.sum("size").over(Window.partitionBy(*_BLOCK_KEYS).orderBy("draw")),
        )
        .filter("filled <= room")
        .groupBy(*_BLOCK_KEYS)
        .agg(F.max("draw").alias("cut"))
    )
    last_draw = F.when(
        F.col("room") >= F.col("block_size"), F.col("highest")
    ).otherwise(F.col("cut"))
    return null_safe_join(blocks.table, cutoffs, _BLOCK_KEYS).select(
        *_BLOCK_KEYS, "n_rows", last_draw.alias("last_draw")
    )
