"""Language identification using prediction by partial matching (PPM).

Each language has a context tree that stores next-byte counts for each byte context. A byte is
encoded in the longest context found in the tree. If the byte was never seen in that context, the
model encodes an escape and backs off by dropping the oldest context byte. Escape probabilities use
method C, with exclusion of bytes already seen in a longer context. Counts are not updated during
encoding, and the language with the shortest code length is predicted.

A byte n-gram is packed into one integer: a sentinel 1 bit followed by the bytes, oldest first.
"""

import warnings
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import text_bytes, text_or_empty, with_struct_fields
from tallyline.llm.tasks import (
    byte_view,
    broadcast_with_worker_cache,
    make_text_udf,
    slice_text_batch,
)
from tallyline.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_ALPHABET = 256
_MAX_ORDER = 6
_ROOT = 1
_SLICE_BYTES = 4 * 2**20
_BINS_PER_DOUBLING = 8
_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-grams (context plus next byte) and their counts for each language."""

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_language_model(
    docs: DataFrame, order: int = 3, max_entries: int | None = None
) -> LanguageModel:
    """Fit a PPM model per ``lang`` by counting contexts of up to ``order`` bytes in the full ``text``.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. All entries are
    kept unless ``max_entries`` is set; each takes 16 bytes on the driver and more on every worker. With a
    limit, large languages share the capacity that small ones leave unused. Trees that still do not fit have
    their rarest contexts pruned and back off to shorter ones. A warning reports the number of pruned entries.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {_MAX_ORDER}, not {order}")
    labelled = docs.select(
        F.col("lang").cast("string"), _padded_text(order).alias("text")
    ).dropna()
    max_order_ngrams = labelled.mapInArrow(
        partial(_count_max_order_ngrams, order), "lang string, string long, n long"
    )
    suffixes = F.array(
        *(
            F.col("string") % _ALPHABET**size + _ALPHABET**size
            for size in range(1, order + 2)
        )
    )
    entries = (
        max_order_ngrams.select("lang", F.explode(suffixes).alias("string"), "n")
        .groupBy("lang", "string")
        .agg(F.sum("n").alias("n"))
    )
    with scratch_scope():
        selected_entries = (
            entries
            if max_entries is None
            else _select_top_contexts(entries, max_entries)
        )
        table = selected_entries.toArrow().sort_by("string")
    per_language = {
        lang: table.filter(pc.field("lang") == lang)
        for lang in sorted(table["lang"].unique().to_pylist())
    }
    return LanguageModel(
        order,
        {
            lang: (ngrams["string"].to_numpy(), ngrams["n"].to_numpy())
            for lang, ngrams in per_language.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``code_bits`` columns, computed from the full ``text`` only.

    ``code_bits`` is the shortest code length, and ``score`` is that language's posterior probability under a
    uniform prior. Ties are broken by language name. If the text is null or contains no letters, or the model
    is empty, the prediction is ``und`` with a score of 0 and null ``code_bits``.
    """
    languages, order = list(model.counts), model.order
    get_trees = broadcast_with_worker_cache(
        docs.sparkSession, _build_trees, list(model.counts.values()), order
    )

    def classify(texts: pa.Array) -> pa.Array:
        is_undetermined = (pc.binary_length(texts).to_numpy() == order) | (
            not languages
        )
        bits = (
            compute_code_lengths(get_trees(), texts, order)
            if languages
            else np.zeros((1, len(texts)))
        )
        min_bits = bits.min(axis=0)
        columns = [
            pa.array([*languages, UNDETERMINED]).take(
                np.where(is_undetermined, len(languages), bits.argmin(axis=0))
            ),
            pa.array(
                np.where(is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0))
            ),
            pa.array(min_bits, mask=is_undetermined),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "code_bits"])

    text = F.when(text_or_empty().rlike(r"\p{L}"), _padded_text(order)).otherwise(
        F.lit(b" " * order)
    )
    return with_struct_fields(
        docs, make_text_udf(classify, _PREDICTION_SCHEMA, _SLICE_BYTES)(text)
    )


class ContextTree:
    """PPM context tree for one language, stored as sorted arrays. A context's parent omits its oldest byte."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._strings = ngrams
        self._counts = counts
        self._order = order
        self._contexts, starts, self._n_followers = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(counts, starts)
        parent_counts = np.zeros(len(ngrams), np.int64)
        for size in range(1, order + 1):
            level_mask = (ngrams >> 8 * (size + 1)) == _ROOT
            parent_counts[level_mask] = counts[
                ngrams.searchsorted(_take_suffix(ngrams[level_mask], size))
            ]
        # Any byte seen in a context is also seen in its parent, so this is the full count excluded after an escape.
        self._excluded = np.add.reduceat(parent_counts, starts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram of ``order`` + 1 bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for size in range(self._order + 1, 0, -1):
            suffixes = _take_suffix(ngrams, size)
            context_idx, context_found = _search_sorted(self._contexts, suffixes >> 8)
            active_idx = np.flatnonzero(is_pending & context_found)
            context_idx = context_idx[active_idx]
            ngram_idx, ngram_found = _search_sorted(self._strings, suffixes[active_idx])
            escape_count = self._n_followers[context_idx]
            symbol_count = np.where(ngram_found, self._counts[ngram_idx], escape_count)
            bits[active_idx] += np.log2(
                (self._totals[context_idx] - excluded[active_idx] + escape_count)
                / symbol_count
            )
            excluded[active_idx], is_pending[active_idx] = (
                self._excluded[context_idx],
                ~ngram_found,
            )
        bits[is_pending] += np.log2(max(_ALPHABET - self._n_followers[0], 1))
        return bits


def compute_code_lengths(
    trees: list[ContextTree], padded_texts: pa.Array, order: int
) -> np.ndarray:
    """Return code lengths in bits, with shape (n_trees, n_texts). Each tree scores a distinct n-gram only once."""
    ngrams, lengths = _extract_byte_ngrams(padded_texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    totals = np.zeros((len(trees), len(lengths)))
    starts = (lengths.cumsum() - lengths)[lengths > 0]
    for tree_idx, tree in enumerate(trees if len(ngrams) else []):
        totals[tree_idx, lengths > 0] = np.add.reduceat(
            tree.bits(unique_ngrams).take(indices), starts
        )
    return totals


def _build_trees(
    counts: list[tuple[np.ndarray, np.ndarray]], order: int
) -> list[ContextTree]:
    return [ContextTree(*lang_counts, order) for lang_counts in counts]


def _padded_text(order: int) -> Column:
    """Left-pad the text with ``order`` spaces so every byte has a full context."""
    return F.concat(F.lit(b" " * order), text_bytes())


def _extract_byte_ngrams(
    padded_texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams of ``order`` + 1 bytes, and the unpadded byte length of each text."""
    data, offsets = byte_view(padded_texts)
    ngrams = np.zeros(len(data), np.int64)
    for lag in range(order, -1, -1):
        ngrams <<= 8
        ngrams[lag:] |= data[: len(data) - lag]
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(order)] = False
    return ngrams[is_text], np.diff(offsets) - order


def _take_suffix(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & (_ALPHABET**size - 1) | _ALPHABET**size


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_values.searchsorted(targets), len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets


def _count_max_order_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_text_batch(texts, _SLICE_BYTES):
                ngrams, counts = np.unique(
                    _extract_byte_ngrams(texts[row_slice], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "string": ngrams,
                        "n": counts,
                    }
                )


def _select_top_contexts(entries: DataFrame, max_entries: int) -> DataFrame:
    """Keep each language's most frequent contexts. They form a tree, as no context is more frequent than its parent."""
    context = F.shiftright("string", 8)
    total = F.sum("n").over(Window.partitionBy("lang", context))
    rarity = F.when(context == _ROOT, float("-inf")).otherwise(
        -F.floor(F.log2(total) * _BINS_PER_DOUBLING)
    )
    entries = materialize(entries.withColumn("rarity", rarity))
    cumulative_count = F.sum("count").over(Window.partitionBy("lang").orderBy("rarity"))
    bins = (
        entries.groupBy("lang", "rarity")
        .count()
        .withColumn("n_entries", cumulative_count)
        .collect()
    )
    n_languages = len({row.lang for row in bins})
    if n_languages * _ALPHABET > max_entries:
        raise ValueError(
            f"{n_languages} languages need at least {n_languages * _ALPHABET} entries"
        )

    # Greedily add the bin that yields the smallest tree. Once a bin is pruned, so are all rarer bins of that language.
    selected_bins = []
    pruned = Counter()
    remaining_capacity = max_entries
    for lang, rarity_bin, size, _ in sorted(
        bins, key=lambda row: (row.n_entries, row.lang)
    ):
        if lang in pruned or size > remaining_capacity:
            pruned[lang] += size
        else:
            selected_bins.append((lang, rarity_bin))
            remaining_capacity -= size
    if pruned:
        total_entries = max_entries - remaining_capacity + pruned.total()
        message = f"max_entries={max_entries} pruned {pruned.total()} of {total_entries} counts: {dict(pruned)}"
        warnings.warn(message, stacklevel=3)
    selected_bins_df = entries.sparkSession.createDataFrame(
        selected_bins, "lang string, rarity double"
    )
    return entries.join(
        F.broadcast(selected_bins_df), ["lang", "rarity"], "left_semi"
    ).select("lang", "string", "n")
