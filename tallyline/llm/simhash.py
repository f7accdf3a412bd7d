"""Near-duplicate document detection using SimHash and an inverted index on fingerprint bytes.

Two fingerprints within Hamming distance d agree in at least 8 - d of their eight bytes. Fingerprints
are indexed by (position, byte). Matching bytes are counted for each pair in a posting list, and
candidates with at least 8 - d are then verified by their exact Hamming distance.

The posting list for a single byte would contain 1/256 of the corpus, so the index stores intersections
of three such lists, chosen so that every pair with enough matching bytes co-occurs in one of them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components, union_sets
from tallyline.llm.corpus import deduplicate_by_doc_id, text_bytes, unique_column_name
from tallyline.llm.hashing import SEED
from tallyline.llm.tasks import lengths_to_offsets, make_text_udf, rebatch_by_key
from tallyline.operators.batches import find_run_boundaries
from tallyline.operators.joins import join_summary, broadcast_if_small
from tallyline.sources.scratch import materialize, materialize_result

# Longer posting lists are split into parts of about this size, and each pair of parts is compared independently.
LIST_PART_ROWS = 1024

_N_BYTES = 8
_BYTES_PER_LIST = 3
_SLICE_BYTES = 2**20
_PENDING_LINKS = 2**20


def simhash(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed long. A bit is set if over half the shingle hashes set it.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words (or all, if
    there are fewer) joined with spaces and hashed with XXH64. Null text or text without words hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes_per_text = [
            _hash_shingles(text, shingle_words) for text in texts.to_pylist()
        ]
        hashes = np.concatenate(hashes_per_text)
        offsets = lengths_to_offsets([len(h) for h in hashes_per_text])
        n_shingles = np.diff(offsets)
        has_words = n_shingles > 0
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(64 if len(hashes) else 0):
            bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets[:-1][has_words])
            fingerprints[has_words] |= (2 * bit_counts > n_shingles[has_words]).astype(
                np.uint64
            ) << bit
        return pa.array(fingerprints.view(np.int64))

    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return make_text_udf(compute_fingerprints, "long", _SLICE_BYTES)(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in a row's connected component. Null and empty texts have fingerprint zero and are
    matched like any other. Duplicate rows and rows with null ids are included; ``component_id`` is
    null only if every id in the group is null. Identical fingerprints are deduplicated before comparison.
    """
    if not 0 <= max_distance < _N_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_N_BYTES - 1}, not {max_distance}"
        )

    def compute_groups() -> DataFrame:
        rows = materialize(
            docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
        )
        distinct = materialize(
            rows.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")
            )
        )
        roots = connected_components(
            find_spanning_edges(distinct.select("fingerprint"), max_distance)
        )
        with_roots = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        groups = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("n_rows")
        )
        component_ids = join_summary(with_roots, groups, ["root"]).select(
            "fingerprint", "component_id", F.col("n_docs").alias("n_rows")
        )
        return join_summary(rows, component_ids, ["fingerprint"]).select(
            "doc_id", "fingerprint", "component_id"
        )

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all columns.

    Rows are first deduplicated by id (see ``deduplicate_by_doc_id``). Rows with a null id are retained.
    """
    docs = deduplicate_by_doc_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    join_key = unique_column_name(docs, "duplicate_id")
    duplicates = broadcast_if_small(
        groups.filter("doc_id != component_id").select(F.col("doc_id").alias(join_key))
    )
    return docs.join(duplicates, F.col("doc_id") == F.col(join_key), "left_anti")


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that preserve the similarity graph's connected components.

    Every pair within ``max_distance`` is found, but a task emits only one edge per fingerprint, which
    avoids quadratic output for dense groups.
    """
    cells = _assign_cells(_postings(fingerprints, _N_BYTES - max_distance))
    partitioned = cells.repartition("list", "cell").sortWithinPartitions("list", "cell")
    return partitioned.mapInArrow(
        partial(_emit_cell_edges, max_distance), "fingerprint long, other long"
    )


def _hash_shingles(text: bytes, n_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(n_words, len(words)))),
            strict=False,
        ),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def _postings(fingerprints: DataFrame, min_shared_bytes: int) -> DataFrame:
    """Index each fingerprint by every combination of byte positions that could be the first a close pair shares."""
    n_key_bytes = min(_BYTES_PER_LIST, min_shared_bytes)
    position_sets = combinations(
        range(_N_BYTES - min_shared_bytes + n_key_bytes), n_key_bytes
    )
    masks = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    )
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks.view(np.int64).tolist())).alias("mask")
    )
    key_bytes = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return masked.select(F.xxhash64("mask", key_bytes).alias("list"), "fingerprint")


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Add the ``cell`` partition key. A short posting list is one cell; a long one gets a cell per pair of parts."""
    part_counts = postings.groupBy("list").agg(
        F.ceil(F.count("*") / LIST_PART_ROWS).alias("n_parts")
    )
    n_parts = F.coalesce("n_parts", F.lit(2))
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    return (
        postings.join(
            broadcast_if_small(part_counts.filter("n_parts > 2")), "list", "left"
        )
        .withColumn(
            "other", F.explode(F.array_remove(F.sequence(F.lit(0), n_parts - 1), part))
        )
        .select(
            "list",
            (F.least(part, "other") * n_parts + F.greatest(part, "other")).alias(
                "cell"
            ),
            "fingerprint",
        )
    )


def _emit_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, ["list", "cell"]):
        values = table["fingerprint"].to_numpy()
        bounds = find_run_boundaries(table, ["list", "cell"])
        nodes, node_idx = np.unique(values, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(
            values.view(np.uint64), np.repeat(bounds[1:], np.diff(bounds)), max_distance
        ):
            roots = union_sets(roots, node_idx[left], node_idx[right])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _find_close_pairs(
    fingerprints: np.ndarray, cell_ends: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of all pairs within ``max_distance`` in each cell, as bounded batches of shape (2, n)."""
    left = np.arange(len(fingerprints))
    offset = 1
    pending = []
    n_pending = 0
    while len(left := left[left + offset < cell_ends[left]]):
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        n_shared_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_shared_bytes >= _N_BYTES - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pending.append(np.stack([matches, matches + offset]))
        n_pending = n_pending + len(matches)
        offset = offset + 1
        if n_pending >= _PENDING_LINKS:
            yield np.hstack(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield np.hstack(pending)
