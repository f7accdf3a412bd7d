"""Vectorized matching of passages against their candidate sources, with bounds that prune most comparisons.

A similar source marks a passage as duplicated from the first to the last shingle they share. A comparison is
skipped only if it cannot reach the similarity threshold or cannot mark any additional shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.compact_windows import (
    rolling_distinct_counts,
    flag_valid_window_starts,
    find_true_runs,
    rolling_sums,
)
from tallyline.llm.tasks import (
    binary_array,
    byte_view,
    slice_by_size,
    list_offsets,
    lengths_to_offsets,
)

BITS_PER_PAGE = 64
# Wildcard probe that matches every source.
ANY_SHINGLE = -1

_LOW_32_BITS_MASK = 2**32 - 1
_TRIES_FACTOR = 8
# These limits bound the size of intermediate arrays, regardless of the number of pairs in a cell.
_STEP_ITEMS = 2**19
_SORTED_ITEMS = 2**16


def prune_candidate_runs(
    docs: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Filter the ``open`` runs of start positions, dropping passages with too many new shingles to be duplicates.

    ``new`` is a paged bitmap of first-occurrence shingles, and ``marked`` holds the runs of known duplicate
    shingles. Each output run has ``marks``, a mask with one byte per shingle of its passages.
    """
    offsets = lengths_to_offsets(
        docs["n_pages"].to_numpy().astype(np.int64) * BITS_PER_PAGE
    )
    pages = docs["new"].flatten()
    doc_idx = _offsets_to_sequence_ids(list_offsets(docs["new"]))
    page_idx = offsets[doc_idx] // BITS_PER_PAGE + pages.field("page").to_numpy()
    in_bounds = page_idx < offsets[doc_idx + 1] // BITS_PER_PAGE
    bitmap = np.zeros(offsets[-1] // BITS_PER_PAGE, "<i8")
    bitmap[page_idx[in_bounds]] = pages.field("bits").to_numpy()[in_bounds]
    is_seen = np.unpackbits(bitmap.view(np.uint8), bitorder="little") == 0

    is_marked = _flag_positions_in_runs(docs["marked"], offsets)
    is_candidate = _flag_positions_in_runs(docs["open"], offsets) & (
        rolling_sums(is_seen, width) / width >= threshold
    )
    is_candidate[: len(is_seen) - width + 1] &= _covers_unmarked(
        *_find_match_bounds(is_seen, width), is_marked
    )
    first, last = find_true_runs(is_candidate)
    doc_idx = offsets.searchsorted(first, "right") - 1
    sizes = last - first + width
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "first": (first - offsets[doc_idx]).astype(np.int32),
            "last": (last - offsets[doc_idx]).astype(np.int32),
            "marks": binary_array(
                is_marked[_concat_ranges(first, sizes)].astype(np.uint8),
                lengths_to_offsets(sizes),
            ),
        }
    )


def expand_runs_to_positions(
    runs: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and relative position of every item covered by one of its sequence's runs."""
    positions = np.flatnonzero(_flag_positions_in_runs(runs, offsets))
    sequence_ids = _offsets_to_sequence_ids(positions.searchsorted(offsets))
    return sequence_ids, positions - offsets[sequence_ids]


def with_shingle_sets(excerpts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Add ``held`` (an excerpt's sorted distinct shingles) and ``least_size`` (minimum distinct count per passage)."""
    shingles, offsets = _unpack_shingles(excerpts["shingles"])
    keys = np.sort(_offsets_to_sequence_ids(offsets) << 32 | shingles)
    distinct = np.flatnonzero(np.diff(keys, prepend=-1))
    sets = pa.ListArray.from_arrays(
        distinct.searchsorted(offsets).astype(np.int32),
        keys[distinct] & _LOW_32_BITS_MASK,
    )
    sizes = np.where(
        flag_valid_window_starts(offsets, width),
        rolling_distinct_counts(shingles, width),
        width,
    )
    min_sizes = np.minimum.reduceat(sizes, offsets[:-1]).astype(np.int32)
    return excerpts.append_column("held", sets).append_column(
        "least_size", pa.array(min_sizes)
    )


def with_probes(
    seekers: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Explode each excerpt into one row per ``probe`` shingle. Any source that can add marks contains a probe.

    ``holders`` lists the shingles that may occur in earlier sources, with the count and ``least_size`` of the
    sources containing them. If probes would not prune most sources, ``ANY_SHINGLE`` is the only probe.
    """
    shingles, offsets = _unpack_shingles(seekers["shingles"])
    row_idx = _offsets_to_sequence_ids(offsets)
    shingle_stats = seekers["holders"].flatten()
    keys = (
        _offsets_to_sequence_ids(list_offsets(seekers["holders"])) << 32
        | shingle_stats.field("probe").to_numpy()
    )
    stats_idx = (
        pc.index_in(row_idx << 32 | shingles, pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
    )
    n_sources, min_sizes = (
        np.append(shingle_stats.field(name), 0)[stats_idx]
        for name in ("n_rows", "least_size")
    )
    probes = _select_probe_shingles(
        shingles,
        offsets,
        byte_view(seekers["marks"])[0] > 0,
        n_sources,
        min_sizes,
        width,
        threshold,
    )
    n_candidates = np.bincount(row_idx[probes], n_sources[probes], seekers.num_rows)
    use_wildcard = 2 * n_candidates > np.maximum.reduceat(n_sources, offsets[:-1])
    probes = probes[~use_wildcard[row_idx[probes]]]
    wildcards = np.flatnonzero(use_wildcard)
    values = pa.array(np.append(shingles[probes], np.full_like(wildcards, ANY_SHINGLE)))
    return (
        seekers.drop_columns("holders")
        .take(np.append(row_idx[probes], wildcards))
        .append_column("probe", values)
    )


class CellIndex:
    """Inverted shingle index for cells (groups) of excerpts with ``doc_id``, ``first`` and packed ``shingles``.

    Excerpts with ``marks`` (seekers) are matched against earlier ones without (sources) in the same cell. Every
    passage in a cell contains the shingle that produced its signature, so an excerpt's marks form a single run.
    """

    def __init__(
        self, excerpts: pa.Table, cell_bounds: np.ndarray, width: int, threshold: float
    ):
        self._width = width
        self._threshold = threshold
        self._n_rows = excerpts.num_rows
        self._doc_ids = excerpts["doc_id"].to_numpy()
        self._firsts = excerpts["first"].to_numpy()
        self._shingles, self._offsets = _unpack_shingles(
            excerpts["shingles"].combine_chunks()
        )
        self._n_starts = np.diff(self._offsets) - width + 1
        self._is_seeker = excerpts["marks"].is_valid().to_numpy()
        row = _offsets_to_sequence_ids(self._offsets)
        base = self._offsets[row]
        in_seeker = self._is_seeker[row]
        self._is_marked = np.zeros(len(row), bool)
        self._is_marked[in_seeker] = byte_view(
            excerpts["marks"].combine_chunks().drop_null()
        )[0]

        self._numbers = _factorize(
            _offsets_to_sequence_ids(cell_bounds)[row] << 32 | self._shingles
        )
        order = np.sort(self._numbers << 32 | np.arange(len(row))) & _LOW_32_BITS_MASK
        postings = (self._numbers << 32 | row)[order]
        is_distinct = np.diff(postings, prepend=-1) != 0

        # A position counts for windows starting in [``_enters``, ``_leaves``), where its shingle first occurs there.
        position = np.arange(len(row)) - base
        repeats = np.flatnonzero(~is_distinct)
        self._enters, self._leaves = np.maximum(position - width + 1, 0), np.minimum(
            position + 1, self._n_starts[row]
        )
        later = order[repeats]
        self._enters[later] = np.clip(
            position[order[repeats - 1]] + 1, self._enters[later], self._leaves[later]
        )
        self._sizes = _count_interval_coverage(
            base + self._enters, base + self._leaves, len(row)
        )
        self._least_sizes = np.minimum.reduceat(
            np.where(self._sizes > 0, self._sizes, width), self._offsets[:-1]
        )

        is_indexed = (~in_seeker & (self._enters < self._leaves))[order]
        self._posted_places = order[is_indexed]
        self._postings = postings[is_indexed & is_distinct]
        self._posting_bounds = np.flatnonzero(np.append(is_distinct[is_indexed], True))
        self._least_holder_sizes = np.full(len(row), width)
        np.minimum.at(
            self._least_holder_sizes,
            self._postings >> 32,
            self._least_sizes[self._postings & _LOW_32_BITS_MASK],
        )

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield the shingle runs that duplicate earlier passages: ``doc_id``, ``source_id``, ``first`` and ``last``.

        Each seeker scans its sources in order, in growing batches, until no remaining source could add marks.
        """
        seekers, batch_size = np.flatnonzero(self._is_seeker), _TRIES_FACTOR
        cursors = np.zeros_like(seekers)
        while len(seekers):
            positions, offsets = self._places(seekers)
            seeker_idx, keys = (
                _offsets_to_sequence_ids(offsets),
                self._numbers[positions] << 32,
            )
            starts, ends = (
                self._postings.searchsorted(keys | rows[seeker_idx])
                for rows in (cursors, seekers)
            )
            source_stats = (
                ends - starts,
                self._least_holder_sizes[self._numbers[positions]],
            )
            seeker_arrays = (
                self._shingles[positions],
                offsets,
                self._is_marked[positions],
            )
            probes = _select_probe_shingles(
                *seeker_arrays, *source_stats, self._width, self._threshold
            )
            seeker_idx, keys, starts, ends = (
                seeker_idx[probes],
                keys[probes],
                starts[probes],
                ends[probes],
            )

            cursors, has_more = seekers.copy(), starts + batch_size < ends
            np.minimum.at(
                cursors,
                seeker_idx[has_more],
                self._postings[starts[has_more] + batch_size] & _LOW_32_BITS_MASK,
            )
            sizes = self._postings.searchsorted(keys | cursors[seeker_idx]) - starts
            for rows in slice_by_size(
                np.bincount(seeker_idx, sizes).astype(np.int64), _STEP_ITEMS
            ):
                chunk = slice(*seeker_idx.searchsorted([rows.start, rows.stop]))
                sources = (
                    self._postings[_concat_ranges(starts[chunk], sizes[chunk])]
                    & _LOW_32_BITS_MASK
                )
                pairs = np.unique(
                    seekers[seeker_idx[chunk]].repeat(sizes[chunk]) << 32 | sources
                )
                yield self._mark(pairs >> 32, pairs & _LOW_32_BITS_MASK)
            is_active = cursors < seekers
            seekers, cursors, batch_size = (
                seekers[is_active],
                cursors[is_active],
                batch_size * _TRIES_FACTOR,
            )

    def _mark(self, seekers: np.ndarray, sources: np.ndarray) -> pa.RecordBatch:
        """Compare pairs and mark duplicates. Return one run per updated seeker and the earliest source adding marks."""
        first = np.full_like(seekers, len(self._is_marked))
        last = np.full_like(seekers, -1)
        by_source_length = self._n_starts[sources].argsort(kind="stable")
        costs = (self._n_starts[seekers] + self._width) * (self._n_starts[sources] + 1)
        for rows in slice_by_size(costs[by_source_length], _STEP_ITEMS):
            chunk = by_source_length[rows]
            chunk = chunk[self._may_mark(seekers[chunk], sources[chunk])]
            if len(chunk):
                pair_idx, positions = self._similar_places(
                    seekers[chunk], sources[chunk]
                )
                np.minimum.at(first, chunk[pair_idx], positions)
                np.maximum.at(last, chunk[pair_idx], positions)

        new_matches = np.flatnonzero(_covers_unmarked(first, last, self._is_marked))
        starts = np.flatnonzero(np.diff(seekers[new_matches], prepend=-1))
        first = np.minimum.reduceat(first[new_matches], starts)
        last = np.maximum.reduceat(last[new_matches], starts)
        self._is_marked[_concat_ranges(first, last - first + 1)] = True
        seekers = seekers[new_matches[starts]]
        sources = sources[new_matches[starts]]
        shift = self._firsts[seekers] - self._offsets[seekers]
        return pa.record_batch(
            {"doc_id": self._doc_ids[seekers], "source_id": self._doc_ids[sources]}
            | {
                "first": (first + shift).astype(np.int32),
                "last": (last + shift).astype(np.int32),
            }
        )

    def _may_mark(self, seekers: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Flag pairs that could add marks in the best case, where one source passage contains all shared shingles."""
        positions, offsets = self._places(seekers)
        pair_idx = _offsets_to_sequence_ids(offsets)
        in_source = self._look_up(positions, sources[pair_idx])[1]
        base = offsets[pair_idx[in_source]]
        hits = positions[in_source]
        starts = _concat_ranges(offsets[:-1], self._n_starts[seekers])
        n_hits = _count_interval_coverage(
            base + self._enters[hits], base + self._leaves[hits], len(positions)
        )[starts]
        upper_bound = _similarity_upper_bound(
            n_hits,
            self._sizes[positions[starts]],
            self._least_sizes[sources[pair_idx[starts]]],
        )
        starts = starts[upper_bound >= self._threshold]
        first, last = _find_match_bounds(in_source, self._width)
        starts = starts[
            _covers_unmarked(first[starts], last[starts], self._is_marked[positions])
        ]
        return np.bincount(pair_idx[starts], minlength=len(seekers)) > 0

    def _similar_places(
        self, seekers: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair index and seeker position of each shingle shared by similar passages, at any alignment.

        In the overlap matrix of seeker starts by source starts, each pair of equal shingles increments a rectangle.
        """
        seeker_pos, offsets = self._places(seekers)
        pair_idx = _offsets_to_sequence_ids(offsets)
        posting_idx, in_source = self._look_up(seeker_pos, sources[pair_idx])
        posting_starts = self._posting_bounds[posting_idx[in_source]]
        n_occurrences = (
            self._posting_bounds[posting_idx[in_source] + 1] - posting_starts
        )
        seeker_pos = seeker_pos[in_source].repeat(n_occurrences)
        pair_idx = pair_idx[in_source].repeat(n_occurrences)
        source_pos = self._posted_places[_concat_ranges(posting_starts, n_occurrences)]

        bounds = lengths_to_offsets(self._n_starts[seekers])
        columns = np.arange(self._n_starts[sources].max())
        top = bounds[pair_idx] + self._enters[seeker_pos]
        bottom = bounds[pair_idx] + self._leaves[seeker_pos]
        left = self._enters[source_pos]
        right = self._leaves[source_pos]
        n_shared = _count_rectangle_coverage(
            top, bottom, left, right, bounds[-1], len(columns)
        )

        row_to_pair = _offsets_to_sequence_ids(bounds)
        seeker = seekers[row_to_pair]
        source = sources[row_to_pair]
        start = np.arange(bounds[-1]) - bounds[row_to_pair]
        # Overlapping passages of the same document are trivially similar, but are not duplicates.
        n_before = self._firsts[seeker] + start - self._width + 1 - self._firsts[source]
        n_allowed = np.where(
            self._doc_ids[seeker] == self._doc_ids[source], n_before, len(columns)
        )
        source_sizes = self._sizes.take(
            self._offsets[sources, None] + columns, mode="clip"
        )[row_to_pair]
        n_union = (
            self._sizes[self._offsets[seeker] + start, None] + source_sizes - n_shared
        )
        is_similar = (n_shared / n_union >= self._threshold) & (
            columns < n_allowed[:, None]
        )

        cumsums = (
            np.pad(is_similar, (1, 0))
            .cumsum(axis=1, dtype=np.int32)
            .cumsum(axis=0, dtype=np.int32)
        )
        top = bounds[pair_idx] + np.maximum(
            seeker_pos - self._offsets[seekers[pair_idx]] - self._width + 1, 0
        )
        is_shared = (
            cumsums[bottom, right] - cumsums[top, right]
            > cumsums[bottom, left] - cumsums[top, left]
        )
        return pair_idx[is_shared], seeker_pos[is_shared]

    def _look_up(
        self, positions: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search the postings for each (shingle at position, source). Return insertion indices and a found mask."""
        keys = self._numbers[positions] << 32 | sources
        posting_idx = self._postings.searchsorted(keys)
        return posting_idx, self._postings.take(posting_idx, mode="clip") == keys

    def _places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle positions of the given excerpts, and their offsets."""
        sizes = self._n_starts[rows] + self._width - 1
        return _concat_ranges(self._offsets[rows], sizes), lengths_to_offsets(sizes)


def _select_probe_shingles(
    shingles: np.ndarray,
    offsets: np.ndarray,
    is_marked: np.ndarray,
    n_sources: np.ndarray,
    min_sizes: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Return the positions of a few rare shingles per excerpt, such that any source that can add marks contains one.

    Prefix filtering: taken rarest first, a shingle is needed if a source with it could match without the earlier ones.
    """
    row_idx = _offsets_to_sequence_ids(offsets)
    has_source = n_sources > 0
    codes = _factorize(row_idx << 32 | shingles)
    first_positions = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[
        codes
    ]
    is_candidate = flag_valid_window_starts(offsets, width)
    is_candidate[: len(row_idx) - width + 1] &= _covers_unmarked(
        *_find_match_bounds(has_source, width), is_marked
    )
    starts = np.flatnonzero(is_candidate)
    passages = sliding_window_view(n_sources << 32 | first_positions, width)
    is_rare, is_unmarked = np.zeros((2, len(row_idx)), bool)
    for chunk in slice_by_size(np.full_like(starts, width), _SORTED_ITEMS):
        ranked = np.sort(passages[starts[chunk]], axis=1)
        rank = (np.diff(ranked, prepend=-1) != 0).cumsum(axis=1)
        positions = ranked & _LOW_32_BITS_MASK
        sizes = rank[:, -1:]
        is_rare[
            positions[
                _similarity_upper_bound(sizes - rank + 1, sizes, min_sizes[positions])
                >= threshold
            ]
        ] = True

    # To add marks, a source must contain an unmarked shingle, unless it can fill a gap between marked runs.
    is_unmarked[first_positions[~is_marked]] = True
    is_run_start = is_marked & ~np.roll(is_marked, 1)
    is_run_start[offsets[:-1]] = is_marked[offsets[:-1]]
    has_one_run = np.bincount(row_idx[is_run_start], minlength=len(offsets) - 1) == 1
    is_cheaper = (
        np.add.reduceat(n_sources * is_rare - n_sources * is_unmarked, offsets[:-1]) > 0
    )
    return np.flatnonzero(
        has_source & np.where((has_one_run & is_cheaper)[row_idx], is_unmarked, is_rare)
    )


def _similarity_upper_bound(
    max_shared: np.ndarray, size: np.ndarray, min_other_size: np.ndarray
) -> np.ndarray:
    return max_shared / (size + np.maximum(min_other_size - max_shared, 0))


def _unpack_shingles(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(excerpts)
    shingles = data.view(np.uint32)
    return shingles, offsets // shingles.itemsize


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_match_bounds(
    is_match: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last match position per sliding window along the last axis. With no match, first > last."""
    size = is_match.shape[-1]
    positions = np.arange(size, dtype=np.int32)
    next_match = np.minimum.accumulate(
        np.where(is_match, positions, size)[..., ::-1], axis=-1
    )[..., ::-1]
    prev_match = np.maximum.accumulate(np.where(is_match, positions, -1), axis=-1)
    return next_match[..., : size - width + 1], prev_match[..., width - 1 :]


def _covers_unmarked(
    first: np.ndarray, last: np.ndarray, is_marked: np.ndarray
) -> np.ndarray:
    n_unmarked = lengths_to_offsets(~is_marked)
    return n_unmarked[last + 1] > n_unmarked[first]


def _flag_positions_in_runs(run_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """For each sequence delimited by ``offsets``, flag the items in its runs (``first`` to ``last``, inclusive)."""
    runs = run_lists.flatten()
    sequence_ids = _offsets_to_sequence_ids(list_offsets(run_lists))
    base = offsets[sequence_ids]
    limit = offsets[sequence_ids + 1]
    starts = base + runs.field("first").to_numpy()
    ends = base + runs.field("last").to_numpy() + 1
    return (
        _count_interval_coverage(
            np.minimum(starts, limit), np.minimum(ends, limit), offsets[-1]
        )
        > 0
    )


def _count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position."""
    return (
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    ).cumsum()[:size]


def _count_rectangle_coverage(
    top: np.ndarray,
    bottom: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_rows: int,
    n_columns: int,
) -> np.ndarray:
    """Count the half-open rectangles that cover each element of a matrix."""
    size = (n_rows + 1) * n_columns
    opened, closed = (
        _count_interval_coverage(row * n_columns + left, row * n_columns + right, size)
        for row in (top, bottom)
    )
    return (opened - closed).reshape(-1, n_columns)[:-1].cumsum(axis=0)


def _offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + (starts - lengths_to_offsets(sizes)[:-1]).repeat(
        sizes
    )
