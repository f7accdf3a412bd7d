"""Array operations for passage deduplication: shingling, compact windows and sliding-window similarity."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyline.llm.hashing import hash_int64
from tallyline.llm.tasks import lengths_to_offsets

_POSITION_BITS = 32
_CHUNK_BYTES = 8


class CompactWindows(NamedTuple):
    """Each node's text index and position, and the first and last start of the passages it is the min-hash of."""

    text: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last byte index of each word, splitting on ASCII whitespace."""
    return find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def hash_shingle_sequences(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``n_words``-word shingle in binary texts, ignoring ASCII case, and per-text offsets."""
    raw_texts = texts.to_pylist()
    data = np.frombuffer(b" ".join([*raw_texts, b" " * _CHUNK_BYTES]).lower(), np.uint8)
    word_starts, word_ends = find_word_bounds(data)
    # Read each word in 8-byte chunks and hash each chunk together with its position in the word.
    n_chunks = (word_ends - word_starts) // _CHUNK_BYTES + 1
    first_chunks = lengths_to_offsets(n_chunks)[:-1]
    byte_offset = (
        np.arange(n_chunks.sum()) - first_chunks.repeat(n_chunks)
    ) * _CHUNK_BYTES
    remaining_bytes = (word_ends - word_starts + 1).repeat(n_chunks) - byte_offset
    chunks = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=1)[
        word_starts.repeat(n_chunks) + byte_offset
    ]
    chunks <<= (8 * np.maximum(_CHUNK_BYTES - remaining_bytes, 0)).astype(np.uint64)
    word_hashes = np.add.reduceat(hash_int64(chunks, remaining_bytes), first_chunks)

    word_offsets = word_starts.searchsorted(
        lengths_to_offsets([len(text) + 1 for text in raw_texts])
    )
    starts = np.flatnonzero(flag_valid_window_starts(word_offsets, n_words))
    return _rolling_reduce(word_hashes, n_words, _combine_hashes)[
        starts
    ], starts.searchsorted(word_offsets)


def flag_self_repeats(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Flag start positions whose window of ``width`` hashes duplicates an earlier window in the same text."""
    is_duplicate = flag_valid_window_starts(offsets, width)
    starts = np.flatnonzero(is_duplicate)
    text_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    is_duplicate[starts] = ~flag_first_occurrences(
        _rolling_reduce(hashes, width, _combine_hashes)[starts], text_ids[starts]
    )
    return is_duplicate


def flag_first_occurrences(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each hash within its text."""
    return ~pd.Series(hash_int64(hashes, text_ids)).duplicated().to_numpy()


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int, starts: np.ndarray
) -> CompactWindows:
    """Return each text's Cartesian tree nodes whose subtrees cover a ``width``-hash window at one of ``starts``.

    The root is the minimum hash, and its children are the trees of the hashes to its left and right.
    Every passage that contains a node and lies within its subtree therefore has that node as its
    min-hash. The subtree spans ``first`` to ``last + width - 1``. There are about 2 / (width + 1) such
    nodes per hash. Hashes are compared by their upper 32 bits, with ties going to the leftmost.

    A subtree is wide enough if and only if its root is the minimum of ``width`` consecutive hashes.
    These minima are computed by doubling, which takes O(log width) passes even when repetitive
    text degenerates the tree into a chain.
    """
    packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    centres = (
        _rolling_reduce(packed, width, np.minimum)[starts] & (2**_POSITION_BITS - 1)
    ).astype(np.int64)
    is_run_start = (np.diff(centres, prepend=-1) != 0) | (
        np.diff(starts, prepend=-1) != 1
    )
    is_run_end = np.roll(is_run_start, -1)
    text_ids = offsets.searchsorted(centres[is_run_start], "right") - 1
    base = offsets[text_ids]
    return CompactWindows(
        text_ids,
        centres[is_run_start] - base,
        starts[is_run_start] - base,
        starts[is_run_end] - base,
    )


def flag_valid_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Flag start positions where a window of ``width`` items fits within one sequence delimited by ``offsets``."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= width


def count_window_overlaps(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of two sequences' windows of ``width`` values at each position."""
    union = rolling_distinct_counts(np.column_stack([left, right]).ravel(), 2 * width)[
        ::2
    ]
    return (
        rolling_distinct_counts(left, width)
        + rolling_distinct_counts(right, width)
        - union,
        union,
    )


def rolling_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum the ``width`` values starting at each position, truncating windows at the end of the array."""
    prefix_sums = np.concatenate([[0], values.cumsum()])
    return (
        prefix_sums[np.minimum(np.arange(len(values)) + width, len(values))]
        - prefix_sums[:-1]
    )


def find_ranges_with_min_weight(
    first: np.ndarray,
    last: np.ndarray,
    weight: np.ndarray,
    offsets: np.ndarray,
    min_weight: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges where a group's intervals have a total weight of at least ``min_weight``.

    Returns each range's group offset and its first and last position. ``min_weight`` must be positive.
    """
    base = np.arange(len(offsets) - 1).repeat(np.diff(offsets)) << _POSITION_BITS
    events = np.concatenate([base + first, base + last + 1])
    order = events.argsort()
    events = events[order]
    running_weights = np.concatenate([weight, -weight])[order].cumsum()
    is_last_event = np.diff(events, append=-1) != 0
    events, (starts, ends) = events[is_last_event], find_true_runs(
        running_weights[is_last_event] >= min_weight
    )
    return (
        offsets[events[starts] >> _POSITION_BITS],
        events[starts].astype(np.int32),
        (events[ends + 1] - 1).astype(np.int32),
    )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - 1


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by repeated doubling. The combined spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return hash_int64(earlier, later)


def rolling_distinct_counts(values: np.ndarray, width: int) -> np.ndarray:
    """Count distinct values per window: ``width`` minus one for each pair of successive occurrences it contains."""
    packed = np.sort(pd.factorize(values)[0] << _POSITION_BITS | np.arange(len(values)))
    duplicates = np.flatnonzero(np.diff(packed) < width)
    earlier = packed[duplicates] & (2**_POSITION_BITS - 1)
    later = packed[duplicates + 1] & (2**_POSITION_BITS - 1)
    pairs_entering = np.bincount(
        np.maximum(later - width + 1, 0), minlength=len(values)
    )
    return (
        width
        - (pairs_entering - np.bincount(earlier + 1, minlength=len(values))).cumsum()
    )
