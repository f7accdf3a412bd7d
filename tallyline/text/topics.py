"""Latent Dirichlet allocation (LDA) topic modelling on per-text word counts, fitted by variational EM.

The full vocabulary is used, weighted by inverse document frequency. The model is a DataFrame with one row
per word, so no single machine holds the vocabulary. Texts are partitioned into blocks once, and bundles of
blocks stay cached on the executors. In each iteration a bundle receives the model rows for its words, fits
its texts' topic mixtures block by block, and returns the weight of those words allocated to each topic.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.words import ascii_lower
from tallyline.operators.aggregates import top_per_group
from tallyline.operators.batches import find_run_boundaries
from tallyline.operators.joins import KeySummary
from tallyline.operators.words import count_words
from tallyline.sources.scratch import (
    IterationStore,
    cached,
    materialize,
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
    store,
)

BLOCK_ENTRIES = 2**18
# Maximum blocks per task. Blocks in the same task share a single copy of each word's model row.
BUNDLE_BLOCKS = 16

# EM tends to converge to a local optimum with two themes in one topic and another topic empty.
# Fitting extra topics and then merging the most similar ones avoids this.
_EXTRA_TOPICS_FACTOR = 2
_STEPS_PER_TEXT = 10
_EPSILON = 1e-12
_ALLOCATION_SCHEMA = "word_id long, text_id long, parts array<float>, likelihood double"


@dataclass(frozen=True)
class Topics:
    """``mixtures`` has ``text_id``, ``topic_id`` and ``topic_share``, which sums to 1 per text.

    ``leading_words`` has ``topic_id``, ``word_rank``, ``word`` and ``relevance``.
    """

    mixtures: DataFrame
    leading_words: DataFrame

    def summary(self) -> DataFrame:
        """Return the mixtures, labelling each row with its topic's space-separated ``leading_words``."""
        sorted_words = F.sort_array(F.collect_list(F.struct("word_rank", "word")))[
            "word"
        ]
        labels = self.leading_words.groupBy("topic_id").agg(
            F.concat_ws(" ", sorted_words).alias("leading_words")
        )
        # Safe to broadcast: there is only one label per topic.
        labelled = self.mixtures.join(F.broadcast(labels), "topic_id", "left")
        return labelled.select(*self.mixtures.columns, "leading_words").fillna(
            "", ["leading_words"]
        )


def learn_topics(
    lines: DataFrame,
    n_topics: int = 8,
    n_leading_words: int = 10,
    tolerance: float = 0.01,
    max_passes: int = 200,
    seed: int = 0,
) -> Topics:
    """Fit a topic model on all words, ignoring ASCII case. Only texts without words get a uniform mixture.

    The fit has converged when an iteration improves the mean per-word log-likelihood by less than ``tolerance``.
    Raises ``RuntimeError`` if it does not converge within ``max_passes`` iterations.
    """
    spark = lines.sparkSession
    mixtures_path = scratch_folder(spark, "mixtures")
    words_path = scratch_folder(spark, "leading-words")
    with scratch_scope():
        entries, words, n_bundles = _weighted_entries(lines)
        with cached(entries):
            bundle_words = (
                entries.select("bundle", "word_id").distinct().repartition("word_id")
            )
            routes = materialize(
                bundle_words.groupBy("word_id").agg(
                    F.collect_list("bundle").alias("bundles")
                )
            )
            fit = partial(
                _fit_until_converged,
                entries,
                routes,
                n_bundles,
                IterationStore(spark),
                tolerance,
                max_passes,
            )
            oversized_model = fit(
                _init_random_model(words, _EXTRA_TOPICS_FACTOR * n_topics, seed)
            )
            model = fit(_merge_similar_topics(oversized_model, n_topics))

        parts = F.col("parts")
        total_weight = _sum_topic_parts(range(n_topics))
        texts = (
            lines.select("text_id")
            .distinct()
            .join(model.totals("text_id"), "text_id", "left")
        )
        shares = F.array(
            *(
                F.coalesce(parts[topic] / total_weight, F.lit(1 / n_topics))
                for topic in range(n_topics)
            )
        )
        mixtures = texts.select(
            "text_id", F.posexplode(shares).alias("topic_id", "topic_share")
        )
        return Topics(
            store(mixtures, mixtures_path),
            store(_rank_topic_words(model, words, n_leading_words), words_path),
        )


@dataclass(frozen=True)
class _Model:
    """Topic weights (``parts``) per word and, after an iteration, per text. ``sizes`` holds each topic's total."""

    shared_out: DataFrame
    sizes: np.ndarray

    def totals(self, key: str) -> DataFrame:
        """Sum the topic weights by ``word_id`` or ``text_id``."""
        sums = F.array(
            *(F.sum(F.col("parts")[topic]) for topic in range(len(self.sizes)))
        )
        # Each key has at most one row per bundle, so map-side aggregation would only widen the floats to doubles.
        return (
            self.shared_out.filter(F.isnotnull(key))
            .repartition(key)
            .groupBy(key)
            .agg(sums.alias("parts"))
        )

    def word_parts(self) -> DataFrame:
        """Explode word totals by ``topic_id``, adding the topic's weight (``part``) and the word's total (``whole``)."""
        total_weight = _sum_topic_parts(range(len(self.sizes))).alias("whole")
        return self.totals("word_id").select(
            "*", total_weight, F.posexplode("parts").alias("topic_id", "part")
        )


def _sum_topic_parts(topics: Iterable[int]) -> Column:
    return sum(F.col("parts")[topic] for topic in topics)


def _weighted_entries(lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the TF-IDF ``weight`` per ``text_id`` and ``word_id``, the id-to-word lookup, and the bundle count.

    The weights are partitioned and sorted by the ``bundle`` of their ``block``, so iterations never shuffle them.
    A text that exceeds the target block size is split across several blocks, which fit their parts independently.
    """
    counts, metrics = materialize_with_metrics(
        count_words(lines.withColumn("line", ascii_lower("line")), by=["text_id"]),
        entries=F.count("*"),
    )
    texts = KeySummary(
        counts.groupBy("text_id").agg(F.count("*").alias("n_rows")), ["text_id"]
    )
    doc_freqs = counts.groupBy("word").agg(F.count("*").alias("n_rows"))
    words = KeySummary(doc_freqs.withColumn("word_id", F.xxhash64("word")), ["word"])

    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(metrics["entries"] / BLOCK_ENTRIES), n_cores)
    n_bundles = n_cores * math.ceil(n_blocks / BUNDLE_BLOCKS / n_cores)
    weight = F.col("word_count") * F.log((texts.table.count() + 1) / F.col("n_rows"))
    weighted = words.attach_to(counts).select(
        "text_id", "word_id", weight.alias("weight")
    )
    salt = F.pmod("word_id", F.ceil(F.col("n_rows") / BLOCK_ENTRIES))
    block = F.pmod(F.xxhash64("text_id", salt), F.lit(n_blocks)).cast("int")
    entries = texts.attach_to(weighted).select(block.alias("block"), *weighted.columns)
    bundles = entries.withColumn("bundle", F.col("block") % n_bundles).repartitionById(
        n_bundles, "bundle"
    )
    return (
        bundles.sortWithinPartitions("bundle"),
        words.table.select("word_id", "word"),
        n_bundles,
    )


def _init_random_model(words: DataFrame, n_topics: int, seed: int) -> _Model:
    """Initialize every topic-word weight from an exponential distribution."""
    draws = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(topic), "word"), F.lit(2**32)) + 0.5
        for topic in range(n_topics)
    )
    parts = F.array(*(-F.log(draw / 2**32) for draw in draws))
    return _Model(
        words.select("word_id", parts.alias("parts")), np.full(n_topics, words.count())
    )


def _fit_until_converged(
    entries: DataFrame,
    routes: DataFrame,
    n_bundles: int,
    passes: IterationStore,
    tolerance: float,
    max_passes: int,
    model: _Model,
) -> _Model:
    """Run EM iterations until the model converges. ``routes`` maps each word to the ``bundles`` that need it.

    A word assigned entirely to one topic could never leave it. The first iteration therefore allocates each
    word by its texts' mixtures alone, and its likelihood is excluded from the convergence check.
    """
    text_parts = F.when(F.isnotnull("text_id"), F.col("parts"))
    prev_likelihood = -math.inf
    metric_exprs = {
        "likelihood": F.coalesce(F.sum("likelihood"), F.lit(0.0)),
        "sizes": F.array(
            *(
                F.coalesce(F.sum(text_parts[topic]), F.lit(0.0))
                for topic in range(len(model.sizes))
            )
        ),
    }
    for iteration in range(max_passes):
        model_rows = routes.join(model.totals("word_id"), "word_id").withColumn(
            "bundle", F.explode("bundles")
        )
        routed_rows = model_rows.drop("bundles").repartitionById(n_bundles, "bundle")
        bundles = entries.groupBy("bundle").cogroup(routed_rows.groupBy("bundle"))
        allocations = bundles.applyInArrow(
            partial(_allocate_to_topics, model.sizes, iteration == 0),
            _ALLOCATION_SCHEMA,
        )
        allocations, metrics = passes.store_measured(allocations, **metric_exprs)
        model = _Model(allocations, np.array(metrics["sizes"]) + _EPSILON)
        if (metrics["likelihood"] - prev_likelihood) / model.sizes.sum() < tolerance:
            return model
        prev_likelihood = metrics["likelihood"] if iteration else -math.inf
    raise RuntimeError(f"the topics did not settle in {max_passes} passes")


def _allocate_to_topics(
    topic_sizes: np.ndarray, loosely: bool, entries: pa.Table, model: pa.Table
) -> pa.Table:
    """Run the E-step for one bundle: fit its texts' mixtures and return the topic weights per word and per text."""
    model = model.sort_by("word_id")
    block_ids = entries["block"].to_numpy()
    word_ids = model["word_id"].to_numpy()
    prev_word_parts = (
        model["parts"].combine_chunks().flatten().to_numpy().reshape(len(word_ids), -1)
    )
    word_probs = (_approx_exp_digamma(prev_word_parts) / (topic_sizes + 1)).T

    def to_list_array(by_topic: np.ndarray) -> pa.Array:
        rows = pa.FixedSizeListArray.from_arrays(
            by_topic.T.ravel().astype(np.float32), len(topic_sizes)
        )
        return rows.cast(pa.list_(pa.float32()))

    word_parts = np.zeros(word_probs.shape)
    per_text = []
    for block_id in np.unique(block_ids):
        block = entries.filter(block_ids == block_id).sort_by(
            [("text_id", "ascending"), ("word_id", "ascending")]
        )
        bounds = find_run_boundaries(block, ["text_id"])
        word_idx = word_ids.searchsorted(block["word_id"].to_numpy())
        parts, text_parts, likelihood = _fit_texts(
            word_probs[:, word_idx], block["weight"].to_numpy(), bounds, loosely
        )
        for total, entry_parts in zip(word_parts, parts, strict=True):
            total += np.bincount(word_idx, entry_parts, len(word_ids))
        text_ids = block["text_id"].take(bounds[:-1])
        per_text.append(
            pa.table(
                {
                    "text_id": text_ids,
                    "parts": to_list_array(text_parts),
                    "likelihood": likelihood,
                }
            )
        )
    per_word = pa.table({"word_id": word_ids, "parts": to_list_array(word_parts)})
    return pa.concat_tables([per_word, *per_text], promote_options="default")


def _fit_texts(
    word_probs: np.ndarray, weights: np.ndarray, bounds: np.ndarray, loosely: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's topic weights per entry and per text, and each text's log-likelihood."""
    lengths = np.diff(bounds)
    text_parts = np.ones((len(word_probs), len(lengths)))
    for _ in range(_STEPS_PER_TEXT):
        mixtures = _approx_exp_digamma(text_parts)
        parts = np.repeat(mixtures / mixtures.sum(axis=0), lengths, axis=1) * word_probs
        marginal_probs = parts.sum(axis=0)
        parts *= weights / marginal_probs
        text_parts = np.add.reduceat(parts, bounds[:-1], axis=1)
    if loosely:
        parts = np.repeat(mixtures / mixtures.sum(axis=0), lengths, axis=1) * weights
    return (
        parts,
        text_parts,
        np.add.reduceat(weights * np.log(marginal_probs), bounds[:-1]),
    )


def _approx_exp_digamma(counts: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(counts)), which discounts small counts in the variational update. Never returns zero."""
    return counts.astype(np.float64) ** 2 / (counts + 0.5) + _EPSILON


def _merge_similar_topics(model: _Model, n_topics: int) -> _Model:
    """Greedily merge the lowest-loss pair of topics until ``n_topics`` remain, then sort them by descending size.

    The loss is the decrease in Pearson's chi-square of the topic-word contingency table. It needs only the
    pairwise overlap of the topics' word weights, with each word normalized by its total weight.
    """
    topics = range(len(model.sizes))
    parts = F.col("parts")
    overlaps = np.zeros((len(topics), len(topics)))
    products = (
        F.sum(parts[other] * F.col("part") / F.col("whole")) for other in topics
    )
    for topic, *row in model.word_parts().groupBy("topic_id").agg(*products).collect():
        overlaps[topic] = row

    def chi_square_term(group: list[int]) -> float:
        return overlaps[np.ix_(group, group)].sum() / model.sizes[group].sum()

    def merge_loss(pair: tuple[list[int], list[int]]) -> float:
        return (
            chi_square_term(pair[0])
            + chi_square_term(pair[1])
            - chi_square_term(pair[0] + pair[1])
        )

    groups = [[topic] for topic in topics]
    while len(groups) > n_topics:
        pair = min(combinations(groups, 2), key=merge_loss)
        groups = [*(group for group in groups if group not in pair), pair[0] + pair[1]]
    groups.sort(key=lambda group: -model.sizes[group].sum())
    merged = model.shared_out.withColumn(
        "parts", F.array(*map(_sum_topic_parts, groups))
    )
    return _Model(merged, np.array([model.sizes[group].sum() for group in groups]))


def _rank_topic_words(model: _Model, words: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most relevant words per topic, ranked over the full vocabulary.

    Relevance is ``weight * log(weight / expected)``, where ``weight`` is the word's weight in the topic and
    ``expected`` is the word's total weight times the topic's share of all words.
    """
    expected = (
        F.col("whole")
        * F.lit((model.sizes / model.sizes.sum()).tolist())[F.col("topic_id")]
    )
    relevance = F.col("part") * F.log(F.try_divide("part", expected))
    scored = (
        model.word_parts()
        .select("word_id", "topic_id", relevance.alias("relevance"))
        .join(words, "word_id")
    )
    top = top_per_group(
        scored, ["topic_id"], [F.desc("relevance"), "word"], limit, "word_rank"
    )
    return top.select("topic_id", "word_rank", "word", "relevance")
