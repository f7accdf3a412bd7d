"""A priority queue for small integer ranks, whose cost per operation is independent of the queue size."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank and a hierarchical bitmap of the non-empty buckets.

    Each bit represents a bucket at the lowest level, and a word of the level below at all other levels.
    Finding the minimum rank therefore takes one find-first-set per level: three for 250,000 ranks.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = max(-(-n_ranks // _WORD_BITS), 1)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        ends = [*(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        starts = [0, *ends[:-1]]
        for rank, start, end in zip(ranks[starts].tolist(), starts, ends, strict=True):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the lowest rank and return that rank and its positions, in arbitrary order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                return
