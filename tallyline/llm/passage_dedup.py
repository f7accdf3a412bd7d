"""Deduplicate exact and near-duplicate passages using compact MinHash windows.

A text is a sequence of word shingles, and a passage is a fixed number of consecutive shingles. Two
passages have the same MinHash with a probability equal to their Jaccard similarity.

1. For each hash function, a Cartesian tree groups the passages of a text that share a MinHash into
   a compact window: that signature and an interval of start positions. Exact duplicates within
   the same text are marked immediately and need no window.
2. Each window is first paired with the earliest window in the corpus that has its signature, so
   the number of pairs is linear rather than quadratic in the number of copies of a passage.
3. Where the intervals of enough hash functions overlap and point to the same source position, both
   passages are read and their Jaccard similarity is verified at each start position.
4. The earliest window of a signature may belong to an unrelated passage. Passages that share most
   of their signatures with others, but have no exact match yet, are therefore also grouped by a
   hash of all their shingles.
5. Passages not yet fully marked as duplicates are compared with all earlier windows of their signatures,
   except those of exact copies, until nothing is left to mark. A passage is pruned if it has too many
   new shingles to be similar to an earlier one, e.g. around a boilerplate line. For hot signatures,
   a passage is only compared with windows that contain one of its rarer shingles.

This finds every exact duplicate, and every near duplicate that shares enough MinHashes with a
non-overlapping source, regardless of which other texts share them. With the defaults, the false
negative rate is 2 in 1,000 for passages right at the threshold.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    flag_first_occurrences,
    flag_valid_window_starts,
    find_ranges_with_min_weight,
    flag_self_repeats,
    hash_shingle_sequences,
    find_true_runs,
    count_window_overlaps,
    rolling_sums,
    find_word_bounds,
)
from tallyline.llm.corpus import (
    deduplicate_by_doc_id,
    text_bytes,
    join_annotations,
    replace_text,
)
from tallyline.llm.hashing import hash_int64
from tallyline.llm.passage_matching import (
    ANY_SHINGLE,
    BITS_PER_PAGE,
    CellIndex,
    expand_runs_to_positions,
    prune_candidate_runs,
    with_probes,
    with_shingle_sets,
)
from tallyline.llm.tasks import (
    binary_array,
    byte_view,
    slice_by_size,
    make_text_udf,
    slice_text_batch,
    rebatch_by_key,
)
from tallyline.operators.batches import find_run_boundaries
from tallyline.operators.joins import KeySummary, join_summary, broadcast_if_small
from tallyline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

_SLICE_BYTES = 2 * 2**20
_HASH_BYTES = 4
# A signature is crowded (skewed), and gets salted, if it has more windows than this in one slice of texts.
_CROWD = 4
# Approximate number of windows per side of a grid cell when partitioning a hot signature.
_CELL_WINDOWS = 4096
_GRID = ["signature", "probe"]
_CELL = [*_GRID, "row", "column"]
_ORDINARY, _CROWDED, _OWN_REPEAT = range(3)
_WINDOWS = (
    "signature long, doc_id long, centre int, first int, last int, kind int, salt int"
)
_MEETING = ["signature", "salt"]
_MET = "signature long, doc_id long, centre int, first int, last int, kind int, earliest struct<doc_id:long,centre:int>"
_VERDICTS = "doc_id long, source_id long, is_exact boolean, first int, last int"
_EXCERPTS = (
    "doc_id long, first int, last int, signature long, shingles binary, marks binary"
)
_RUNS = "doc_id long, source_id long, first int, last int"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passages of ``min_words`` words are duplicates if their shingles' Jaccard similarity is at least ``threshold``.

    Two passages are compared if at least ``min_agreeing`` of their ``n_hashes`` MinHashes match.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words < self.min_words:
            raise ValueError(
                "a shingle must have at least one word, and fewer than a passage"
            )
        if not 0 < self.threshold <= 1 or not 1 <= self.min_agreeing <= self.n_hashes:
            raise ValueError(
                "the threshold must lie in (0, 1], and min_agreeing between 1 and n_hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def drop_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, list them in ``spans`` and count their words in ``n_words_removed``.

    Each span from ``find_duplicate_spans`` is removed with its trailing whitespace; all other bytes are
    preserved. Texts that are null or shorter than a passage are unchanged. Rows that share an id are
    treated as one document (see ``deduplicate_by_doc_id``), and rows with a null id pass through unchanged.
    """
    docs = deduplicate_by_doc_id(docs)
    span = F.struct("first_word", "n_words", "source_id")
    annotations = (
        find_duplicate_spans(docs, rule)
        .groupBy("doc_id")
        .agg(
            F.sum("n_words").alias("n_words_removed"),
            F.sort_array(F.collect_list(span)).alias("spans"),
        )
    )
    has_spans = F.col("spans").isNotNull()
    cleaned_text = F.arrow_udf(_remove_spans_from_batch, "binary")(
        F.when(has_spans, text_bytes()), "spans"
    )
    return replace_text(
        join_annotations(docs, annotations),
        F.coalesce(cleaned_text.cast("string"), "text"),
    ).withColumns(
        {
            "n_words_removed": F.coalesce("n_words_removed", F.lit(0)),
            "spans": F.coalesce("spans", F.array()),
        }
    )


def find_duplicate_spans(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return spans that duplicate earlier text: ``doc_id``, ``first_word`` (0-based), ``n_words``, ``source_id``.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. A span merges
    overlapping or adjacent duplicate passages, starts and ends with a shingle shared with its source, and has
    at least ``min_words`` words. ``source_id`` is the smallest id among the matching sources. Ids in
    ``docs`` must be unique. Rows with a null id are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).dropna()

    def compute_spans() -> DataFrame:
        followers, self_repeats = _match_to_earliest_windows(
            texts.mapInArrow(partial(_emit_windows, rule), _WINDOWS)
        )
        matches = materialize_result(
            docs.sparkSession,
            partial(_verify_earliest_candidates, followers, texts, rule),
        )
        runs = (
            matches.filter(~F.col("is_exact"))
            .drop("is_exact")
            .unionByName(self_repeats)
        )
        spans = materialize(_merge_adjacent_spans(runs, rule))
        exact_starts = materialize(
            _merge_weighted_intervals(
                _with_weight(matches.filter("is_exact"), 1), [], 1
            )
        )
        spans = _merge_adjacent_spans(
            spans.unionByName(
                _find_missed_duplicates(followers, spans, exact_starts, texts, rule)
            ),
            rule,
        )
        n_words = F.col("last") - F.col("first") + rule.shingle_words
        return spans.filter(n_words >= rule.min_words).select(
            "doc_id",
            F.col("first").alias("first_word"),
            n_words.alias("n_words"),
            "source_id",
        )

    return materialize_result(docs.sparkSession, compute_spans)


def _verify_earliest_candidates(
    followers: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Run ``_verify_candidates`` against each signature's earliest window, then add all other exact duplicates."""
    candidates = materialize(
        _merge_weighted_intervals(followers, ["source_id", "shift"], rule.min_agreeing)
    )
    # A passage that is the earliest for ``min_agreeing`` hashes is the source of all its exact duplicates.
    exact_candidates = materialize(
        _merge_weighted_intervals(followers, [], rule.n_hashes - rule.min_agreeing + 1)
    )
    required_ids = candidates.select(F.explode(F.array("doc_id", "source_id"))).union(
        exact_candidates.select("doc_id")
    )
    shingles = materialize(
        _with_shingles(texts, required_ids.toDF("doc_id").distinct(), rule)
    )

    matches = materialize(_verify_candidates(candidates, shingles, rule))
    unmatched = _merge_weighted_intervals(
        _with_weight(exact_candidates, 1).union(
            _with_weight(matches.filter("is_exact"), -1)
        ),
        [],
        1,
    )
    duplicates = _find_exact_duplicates(unmatched, shingles, rule).withColumn(
        "is_exact", F.explode(F.lit([False, True]))
    )
    last = F.when(F.col("is_exact"), F.col("first")).otherwise(F.col("last"))
    return matches.unionByName(duplicates.withColumn("last", last))


def _emit_windows(
    rule: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_text_batch(batch["text"], _SLICE_BYTES):
            yield from _build_window_batches(batch[rows], rule)


def _build_window_batches(
    docs: pa.RecordBatch, rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the compact windows for a batch of texts, and the runs of shingles duplicated within each text."""
    shingles, offsets = hash_shingle_sequences(docs["text"], rule.shingle_words)

    def to_record_batch(
        signatures: np.ndarray,
        windows: CompactWindows,
        kind: np.ndarray,
        salt: np.ndarray,
    ) -> pa.RecordBatch:
        int_columns = {
            "centre": windows.centre,
            "first": windows.first,
            "last": windows.last,
            "kind": kind,
            "salt": salt,
        }
        keys = {
            "signature": signatures.view(np.int64),
            "doc_id": docs["doc_id"].take(windows.text),
        }
        return pa.record_batch(
            keys
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )

    is_repeat = flag_self_repeats(shingles, offsets, rule.width)
    first, last = find_true_runs(is_repeat)
    text_idx = offsets.searchsorted(first, "right") - 1
    runs = CompactWindows(
        text_idx,
        first - offsets[text_idx],
        first - offsets[text_idx],
        last + rule.width - 1 - offsets[text_idx],
    )
    yield to_record_batch(
        docs["doc_id"].to_numpy()[text_idx],
        runs,
        np.full_like(text_idx, _OWN_REPEAT),
        np.full_like(text_idx, -1),
    )

    starts = np.flatnonzero(flag_valid_window_starts(offsets, rule.width) & ~is_repeat)
    for seed in range(rule.n_hashes):
        hashes = hash_int64(shingles, seed)
        windows = build_compact_windows(hashes, offsets, rule.width, starts)
        signatures = hashes[offsets[windows.text] + windows.centre]
        _, first_indices, group_ids, counts = np.unique_all(signatures)
        # Leave one window per skewed signature unsalted, so it is grouped with unsalted windows from other slices.
        is_skewed, salt = (
            counts[group_ids] > _CROWD,
            np.arange(len(group_ids)) - first_indices[group_ids],
        )
        yield to_record_batch(
            signatures,
            windows,
            np.where(is_skewed, _CROWDED, _ORDINARY),
            salt * is_skewed,
        )


def _match_to_earliest_windows(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the followers (all but the earliest window per signature) and the within-document duplicates.

    Each follower has the earliest window's document as ``source_id`` and the offset to it as ``shift``.
    Windows are co-partitioned by signature. Skewed signatures are salted, so their earliest window
    is found with an aggregation instead.
    """
    # Spark sorts by one numeric key much faster than by two.
    shuffle_key = F.col("signature").bitwiseXOR(F.col("salt").cast("long"))
    kind = F.col("kind")
    annotated = materialize(
        windows.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(_annotate_with_earliest, _MET)
    )
    skewed_followers = _exclude_earliest_per_key(
        annotated.filter(kind == _CROWDED).drop("earliest"), "signature", "centre"
    )
    followers = (
        annotated.filter(kind == _ORDINARY)
        .unionByName(skewed_followers.drop("n_rows"))
        .select(
            "signature",
            "doc_id",
            "centre",
            F.col("earliest.doc_id").alias("source_id"),
            (F.col("earliest.centre") - F.col("centre")).alias("shift"),
            "first",
            "last",
            F.lit(1).alias("weight"),
        )
    )
    return followers, annotated.filter(kind == _OWN_REPEAT).selectExpr(
        "doc_id", "doc_id AS source_id", "first", "last"
    )


def _annotate_with_earliest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``earliest`` and the max ``kind`` per signature and salt; drop each ``_ORDINARY`` group's earliest window."""
    for table in rebatch_by_key(batches, _MEETING):
        bounds = find_run_boundaries(table, _MEETING)
        group_starts, sizes = bounds[:-1], np.diff(bounds)
        doc_id, centre, kind = (
            table[name].to_numpy() for name in ("doc_id", "centre", "kind")
        )
        kind = np.maximum.reduceat(kind, group_starts).repeat(sizes)
        min_id = np.minimum.reduceat(doc_id, group_starts).repeat(sizes)
        min_centre = np.minimum.reduceat(
            np.where(doc_id == min_id, centre, centre.max()), group_starts
        ).repeat(sizes)
        keep_mask = (kind != _ORDINARY) | (doc_id != min_id) | (centre != min_centre)
        earliest = pa.StructArray.from_arrays(
            [min_id[keep_mask], min_centre[keep_mask]], ["doc_id", "centre"]
        )
        filtered = (
            table.drop_columns(["kind", "salt"]).filter(keep_mask).combine_chunks()
        )
        yield from filtered.append_column(
            "kind", pa.array(kind[keep_mask])
        ).append_column("earliest", earliest).to_batches()


def _exclude_earliest_per_key(rows: DataFrame, key: str, place: str) -> DataFrame:
    """Drop each key's first row by ``doc_id`` and ``place``, adding those two values to the rest as ``earliest``."""
    sort_key = F.struct("doc_id", place)
    earliest = rows.groupBy(key).agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("n_rows")
    )
    return join_summary(rows, earliest.filter("n_rows > 1"), [key]).filter(
        F.col("earliest") != sort_key
    )


def _merge_weighted_intervals(
    intervals: DataFrame, keys: Sequence[str], min_weight: int
) -> DataFrame:
    """Return the ranges ``first`` to ``last`` with a total weight of at least ``min_weight``, per document and keys.

    Intervals are merged in a single sweep over their endpoints. A group never exceeds one document's windows.
    """
    keys = ["doc_id", *keys]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, keys):
            columns = (table[name].to_numpy() for name in ("first", "last", "weight"))
            row_idx, first, last = find_ranges_with_min_weight(
                *columns, find_run_boundaries(table, keys), min_weight
            )
            yield pa.record_batch(
                {key: table[key].to_numpy()[row_idx] for key in keys}
                | {"first": first, "last": last}
            )

    rows = intervals.select(
        *keys, F.col("first").cast("int"), F.col("last").cast("int"), "weight"
    )
    return (
        rows.repartition("doc_id")
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partition, rows.drop("weight").schema)
    )


def _with_weight(intervals: DataFrame, weight: int) -> DataFrame:
    return intervals.select("doc_id", "first", "last", F.lit(weight).alias("weight"))


def _with_shingles(
    texts: DataFrame, ids: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Add packed shingle hashes to the documents in ``ids``. 32-bit hashes are enough to compare two passages."""

    def pack_shingles(text_array: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingle_sequences(text_array, rule.shingle_words)
        return binary_array(hashes.astype(np.uint32), offsets)

    shingles = make_text_udf(pack_shingles, "binary", _SLICE_BYTES)(F.col("text"))
    return texts.join(broadcast_if_small(ids), "doc_id").select(
        *ids.columns, shingles.alias("shingles")
    )


def _slice_shingles(first: Column, last: Column, rule: PassageDedupConfig) -> Column:
    """Return the shingles of the passages with start positions ``first`` through ``last``."""
    return F.substr(
        F.col("shingles"),
        first * _HASH_BYTES + 1,
        (last - first + rule.width) * _HASH_BYTES,
    )


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return runs of start positions for exact matches (``is_exact``), and runs of shingles for similar passages."""
    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    last_source_start = (F.octet_length("shingles") / _HASH_BYTES).cast(
        "int"
    ) - rule.width
    pairs = (
        candidates.join(shingles.withColumnRenamed("doc_id", "source_id"), "source_id")
        .withColumns(
            {
                "first": F.greatest(first, -shift),
                "last": F.least(last, last_source_start - shift),
            }
        )
        .filter(first <= last)
        .select(
            "doc_id",
            "source_id",
            "first",
            "last",
            _slice_shingles(first + shift, last + shift, rule).alias("other"),
        )
        .join(shingles, "doc_id")
        .select(
            "doc_id",
            "source_id",
            "first",
            _slice_shingles(first, last, rule).alias("own"),
            "other",
        )
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_text_batch(batch["own"], _SLICE_BYTES):
                yield from _compare_excerpts(batch[rows], rule)

    return pairs.mapInArrow(verify_partition, _VERDICTS)


def _compare_excerpts(
    pairs: pa.RecordBatch, rule: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    (query, offsets), (source, _) = byte_view(pairs["own"]), byte_view(pairs["other"])
    offsets = offsets // _HASH_BYTES
    pair_idx = np.repeat(np.arange(pairs.num_rows), np.diff(offsets))
    # Salt the shingles by pair so that all pairs can be compared at once without cross-pair matches.
    query = hash_int64(query.view(np.uint32), pair_idx)
    source = hash_int64(source.view(np.uint32), pair_idx)
    is_valid_start = flag_valid_window_starts(offsets, rule.width)
    intersection_size, union_size = count_window_overlaps(query, source, rule.width)
    first_start, last_start = find_true_runs(
        is_valid_start & (intersection_size / union_size >= rule.threshold)
    )
    shared_idx = np.flatnonzero(
        pc.is_in(query, pa.array(source)).to_numpy(zero_copy_only=False)
    )
    similar_runs = (
        shared_idx[shared_idx.searchsorted(first_start)],
        shared_idx[shared_idx.searchsorted(last_start + rule.width) - 1],
    )
    exact_runs = find_true_runs(
        is_valid_start & (rolling_sums(query != source, rule.width) == 0)
    )

    for is_exact, (first, last) in ((False, similar_runs), (True, exact_runs)):
        matches = pairs.select(["doc_id", "source_id", "first"]).take(pair_idx[first])
        base = matches["first"].to_numpy() - offsets[pair_idx[first]]
        yield pa.record_batch(
            {
                "doc_id": matches["doc_id"],
                "source_id": matches["source_id"],
                "is_exact": np.full(len(first), is_exact),
            }
            | {
                "first": (base + first).astype(np.int32),
                "last": (base + last).astype(np.int32),
            }
        )


def _find_exact_duplicates(
    starts: DataFrame, shingles: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the shingle range of each passage in ``starts`` that is identical to an earlier passage in ``starts``."""
    first = F.col("first")
    last = F.col("last")
    step = F.col("step")
    passages = materialize(
        starts.join(shingles, "doc_id")
        .withColumn("shingles", _slice_shingles(first, last, rule))
        .withColumn("step", F.explode(F.sequence(F.lit(0), last - first)))
        .select(
            "doc_id",
            (first + step).alias("first"),
            F.unhex(F.md5(_slice_shingles(step, step, rule))).alias("digest"),
        )
    )
    return _exclude_earliest_per_key(passages, "digest", "first").select(
        "doc_id",
        F.col("earliest.doc_id").alias("source_id"),
        "first",
        (first + rule.width - 1).alias("last"),
    )


def _find_missed_duplicates(
    followers: DataFrame,
    marked: DataFrame,
    exact_starts: DataFrame,
    texts: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Find duplicate shingle runs missing from ``marked`` by checking all earlier windows with the same signature.

    ``exact_starts`` holds the start positions of exact duplicates, which are skipped as sources: the originals suffice.
    """
    first, last, run_first, run_last = map(
        F.col, ("first", "last", "run_first", "run_last")
    )
    candidate_starts, metrics = materialize_with_metrics(
        _find_candidate_starts(followers, marked, exact_starts, texts, rule),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return marked.limit(0)
    queries = _clip_windows_to_runs(followers, candidate_starts)
    marks = F.substr(F.col("marks"), first - run_first + 1, last - first + rule.width)
    queries = materialize(queries.withColumn("marks", marks))

    sources = followers.join(
        broadcast_if_small(queries.select("signature").distinct()), "signature"
    )
    is_exact_duplicate = (
        (F.col("doc_id") == F.col("copy_id"))
        & (run_first <= first)
        & (last <= run_last)
    )
    sources = sources.join(
        exact_starts.toDF("copy_id", "run_first", "run_last"),
        is_exact_duplicate,
        "left_anti",
    )
    earliest_windows = _expand_earliest_windows(queries, rule)
    sources = (
        sources.select(earliest_windows.columns)
        .union(earliest_windows)
        .withColumn("marks", F.lit(None).cast("binary"))
    )

    window = F.struct("signature", "first", "last", "marks")
    per_document = sources.union(queries.select(sources.columns)).groupBy("doc_id")
    shingles = _with_shingles(
        texts, per_document.agg(F.collect_list(window).alias("windows")), rule
    )
    windows = shingles.select("doc_id", "shingles", F.inline("windows"))
    cells = _assign_grid_cells(
        materialize(windows.withColumn("shingles", _slice_shingles(first, last, rule))),
        rule,
    )
    return cells.mapInArrow(partial(_match_cells, rule), _RUNS)


def _find_candidate_starts(
    followers: DataFrame,
    marked: DataFrame,
    exact_starts: DataFrame,
    texts: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return runs of start positions whose passages may still hold unmarked duplicates, with their ``marks`` so far."""
    first, last = F.col("first"), F.col("last")

    def find_agreeing_starts(windows: DataFrame, excluded: DataFrame) -> DataFrame:
        return _merge_weighted_intervals(
            _with_weight(windows, 1).union(_with_weight(excluded, -rule.n_hashes)),
            [],
            rule.min_agreeing,
        )

    def group_runs_by_doc(runs: DataFrame, name: str) -> DataFrame:
        return runs.groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "last")).alias(name)
        )

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                batch["n_pages"].to_numpy(),
                _SLICE_BYTES // _HASH_BYTES // BITS_PER_PAGE,
            ):
                yield prune_candidate_runs(batch[rows], rule.width, rule.threshold)

    fully_marked_starts = marked.withColumn("last", last - rule.width + 1).filter(
        first <= last
    )
    pending_starts = materialize(find_agreeing_starts(followers, fully_marked_starts))
    earliest_windows = _expand_earliest_windows(
        _clip_windows_to_runs(followers, pending_starts), rule
    )
    shingle_runs = find_agreeing_starts(
        followers.select(earliest_windows.columns).union(earliest_windows), exact_starts
    ).withColumn("last", last + rule.width - 1)
    return (
        group_runs_by_doc(pending_starts, "open")
        .join(group_runs_by_doc(marked, "marked"), "doc_id", "left")
        .join(
            _build_first_occurrence_bitmaps(
                group_runs_by_doc(shingle_runs, "runs"), texts, rule
            ),
            "doc_id",
            "left",
        )
        .withColumn(
            "n_pages",
            F.floor((F.array_max("open.last") + rule.width) / BITS_PER_PAGE) + 1,
        )
        .mapInArrow(prune_partition, "doc_id long, first int, last int, marks binary")
    )


def _clip_windows_to_runs(windows: DataFrame, runs: DataFrame) -> DataFrame:
    """Intersect windows with runs of start positions, keeping each run's bounds as ``run_first`` and ``run_last``."""
    joined = windows.join(
        runs.withColumnsRenamed({"first": "run_first", "last": "run_last"}), "doc_id"
    )
    clipped_bounds = {
        "first": F.greatest("first", "run_first"),
        "last": F.least("last", "run_last"),
    }
    return joined.withColumns(clipped_bounds).filter(F.col("first") <= F.col("last"))


def _expand_earliest_windows(
    followers: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the earliest windows that ``followers`` refer to, each expanded to all passages containing its centre."""
    centre = F.col("centre")
    earliest_windows = followers.selectExpr(
        "signature", "source_id AS doc_id", "centre + shift AS centre"
    ).distinct()
    first = F.greatest(centre - rule.width + 1, F.lit(0))
    return earliest_windows.select(
        "signature", "doc_id", first.alias("first"), centre.alias("last")
    )


def _build_first_occurrence_bitmaps(
    runs_by_doc: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Build a paged bitmap per document of the positions where a shingle first occurs across all ``runs``."""

    def emit_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_text_batch(batch["text"], _SLICE_BYTES):
                docs = batch[rows]
                shingles, offsets = hash_shingle_sequences(
                    docs["text"], rule.shingle_words
                )
                text_idx, positions = expand_runs_to_positions(docs["runs"], offsets)
                is_first = flag_first_occurrences(
                    shingles[offsets[text_idx] + positions], text_idx
                )
                text_idx = text_idx[is_first]
                positions = positions[is_first]
                position_columns = {
                    "doc_id": docs["doc_id"].take(text_idx),
                    "place": positions.astype(np.int32),
                }
                yield pa.record_batch(
                    {"shingle": shingles[offsets[text_idx] + positions].view(np.int64)}
                    | position_columns
                )

    occurrences = texts.join(broadcast_if_small(runs_by_doc), "doc_id").mapInArrow(
        emit_first_occurrences, "shingle long, doc_id long, place int"
    )
    first_occurrences = occurrences.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place")
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("place") % BITS_PER_PAGE
    )
    pages = first_occurrences.groupBy(
        "doc_id", F.floor(F.col("place") / BITS_PER_PAGE).alias("page")
    ).agg(F.bit_or(bit).alias("bits"))
    return pages.groupBy("doc_id").agg(
        F.collect_list(F.struct("page", "bits")).alias("new")
    )


def _assign_grid_cells(windows: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Partition a signature's windows into a grid so each query (a window with ``marks``) and source share one cell.

    A grid with several rows and columns grows quadratically with its windows, so these are first split by probe.
    """
    is_source = F.col("marks").isNull()
    n_queries = F.col("n_seekers")
    n_sources = F.col("n_rows") - n_queries
    is_hot = F.coalesce(F.least(n_queries, n_sources) > _CELL_WINDOWS, F.lit(False))
    # Within a document, a query sorts after the sources with a passage that ends before its last passage starts.
    sort_position = F.when(is_source, F.col("first")).otherwise(
        F.col("last") - rule.width
    )

    def summarize_large_grids(df: DataFrame) -> KeySummary:
        sizes = df.groupBy(*_GRID).agg(
            F.count("*").alias("n_rows"), F.count("marks").alias("n_seekers")
        )
        return KeySummary(sizes.filter(F.col("n_rows") > _CELL_WINDOWS), _GRID)

    def assign_buckets(n_windows: Column, is_partitioned: Column) -> Column:
        n_buckets = F.greatest(F.ceil(n_windows / _CELL_WINDOWS), F.lit(1))
        hash_bucket = F.array(F.pmod(F.xxhash64("doc_id", "first"), n_buckets))
        return F.explode(
            F.when(is_partitioned, hash_bucket).otherwise(
                F.sequence(F.lit(0), n_buckets - 1)
            )
        )

    unsplit = windows.withColumn("probe", F.lit(ANY_SHINGLE).cast("long"))
    large_grids = summarize_large_grids(unsplit)
    with_counts = large_grids.attach_to(unsplit)
    if not large_grids.table.filter(is_hot).isEmpty():
        split = materialize_result(
            windows.sparkSession,
            partial(_index_by_probe_shingle, with_counts.filter(is_hot), rule),
        )
        with_counts = with_counts.filter(~is_hot).unionByName(
            summarize_large_grids(split).attach_to(split)
        )
    return (
        with_counts.withColumn("row", assign_buckets(n_queries, ~is_source))
        .withColumn("column", assign_buckets(n_sources, is_source))
        .drop("n_rows", "n_seekers")
        .repartition(*_CELL)
        .sortWithinPartitions(*_CELL, "doc_id", sort_position, ~is_source)
    )


def _index_by_probe_shingle(windows: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Index queries and sources by probe: a few rare shingles per query, one of which any useful source contains."""
    key = ["doc_id", "first", "last", "signature"]
    is_source = F.col("marks").isNull()
    excerpt_columns = [*key, "shingles", "marks"]

    def map_and_materialize(
        rows: DataFrame,
        transform: Callable[[pa.RecordBatch], pa.RecordBatch],
        extra_schema: str,
    ) -> DataFrame:
        def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                transform(batch[row_slice])
                for batch in batches
                for row_slice in slice_text_batch(batch["shingles"], _SLICE_BYTES)
            )

        return materialize(rows.mapInArrow(map_slices, f"{_EXCERPTS}, {extra_schema}"))

    add_shingle_sets = partial(with_shingle_sets, width=rule.width)
    shingle_sets = map_and_materialize(
        windows.select(excerpt_columns),
        add_shingle_sets,
        "held array<long>, least_size int",
    )
    # Single-passage sources with the same shingle set produce the same marks, so keep only the earliest.
    dedup_keys = (
        "signature",
        "held",
        F.when(F.col("first") < F.col("last"), F.struct("doc_id", "first")),
    )
    earliest = F.min(F.struct(*excerpt_columns, "least_size")).alias("earliest")
    sources = materialize(
        shingle_sets.filter(is_source)
        .groupBy(*dedup_keys)
        .agg(earliest)
        .select("earliest.*", "held")
    )
    postings = sources.select(
        *key,
        "least_size",
        F.explode(F.array_append("held", ANY_SHINGLE)).alias("probe"),
    )
    min_aggs = map(
        F.expr,
        (
            "min(doc_id) AS least_id",
            "min(first) AS least_first",
            "min(least_size) AS least_size",
        ),
    )
    posting_stats = KeySummary(
        postings.groupBy(*_GRID).agg(F.count("*").alias("n_rows"), *min_aggs), _GRID
    )

    queries = shingle_sets.filter(~is_source)
    ends_before = (F.col("least_id") == F.col("doc_id")) & (
        F.col("least_first") + rule.width <= F.col("last")
    )
    earlier_source_stats = (
        posting_stats.attach_to(queries.select(*key, F.explode("held").alias("probe")))
        .filter((F.col("least_id") < F.col("doc_id")) | ends_before)
        .groupBy(*key)
        .agg(F.collect_list(F.struct("probe", "n_rows", "least_size")).alias("holders"))
    )
    add_probes = partial(with_probes, width=rule.width, threshold=rule.threshold)
    queries = map_and_materialize(
        queries.select(excerpt_columns).join(earlier_source_stats, key),
        add_probes,
        "probe long",
    )

    probes = queries.select(*_GRID, F.lit(True).alias("is_wanted")).distinct()
    # Keep frequent shingles in the summary even if no query probes them, so that the join handles their skew.
    probe_summary = posting_stats.table.join(probes, _GRID, "left").filter(
        F.col("is_wanted") | (F.col("n_rows") > _CELL_WINDOWS)
    )
    postings = join_summary(
        postings.select(*key, "probe"),
        probe_summary.select(*_GRID, "n_rows", "is_wanted"),
        _GRID,
    )
    return queries.unionByName(
        sources.select(excerpt_columns).join(
            postings.filter("is_wanted").select(*key, "probe"), key
        )
    )


def _match_cells(
    rule: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, _CELL):
        yield from CellIndex(
            table, find_run_boundaries(table, _CELL), rule.width, rule.threshold
        ).matches()


def _merge_adjacent_spans(runs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Merge runs of shingles whose word ranges overlap or are adjacent."""
    window_spec = Window.partitionBy("doc_id").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("end", F.col("last") + rule.shingle_words)
        .withColumn("opens", F.coalesce(F.col("first") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(
            F.min("source_id").alias("source_id"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("span")
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            None if text_spans is None else _remove_spans_from_text(text, text_spans)
            for text, text_spans in pairs
        ],
        pa.binary(),
    )


def _remove_spans_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
    data = np.frombuffer(text, np.uint8)
    word_starts = np.append(find_word_bounds(data)[0], len(data))
    keep_mask = np.ones(len(data), bool)
    for span in spans:
        keep_mask[
            word_starts[span["first_word"]] : word_starts[
                span["first_word"] + span["n_words"]
            ]
        ] = False
    return data[keep_mask].tobytes()
