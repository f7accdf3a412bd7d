"""Byte-level BPE encoding and decoding using a published table of merge ranks.

A regex splits each text into pre-tokens. Within a pre-token, the adjacent pair whose concatenated
bytes have the lowest rank is merged, leftmost first, until no mergeable pair remains.

Each task builds linked lists over the bytes of a batch's distinct pre-tokens and enqueues every
adjacent pair by rank in a ``RankQueue``. It then repeatedly pops the lowest-rank bucket, skipping
entries invalidated by earlier merges. This avoids scanning a pre-token for its best pair, so a
million-byte pre-token costs about as much as a million bytes of short ones.
"""

import base64
from collections import defaultdict
from collections.abc import Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import decodable_text
from tallyline.llm.rank_queue import RankQueue
from tallyline.llm.tasks import (
    byte_view,
    concatenate_binary_groups,
    slice_by_size,
    list_offsets,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    make_text_udf,
)

# Pre-tokenization regex of the public byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_SLICE_BYTES = 8 * 2**20
_SLICE_IDS = 2**20
_NO_RANK = 2**31 - 1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full ``text`` into ``ids``, without special tokens. Null or empty text gives an empty array."""
    if missing := [value for value in range(256) if bytes([value]) not in ranks]:
        raise ValueError(f"every byte needs a rank, but {missing[0]} has none")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, Encoder, dict(ranks), pattern
    )
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn("ids", encode_udf(decodable_text()))


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null for a null array or any null or unknown id."""
    get_vocabulary = broadcast_with_worker_cache(
        encoded.sparkSession, _build_token_lookup, dict(ranks)
    )

    def decode(ids: pa.Array) -> pa.Array:
        slices = slice_by_size(np.diff(list_offsets(ids)), _SLICE_IDS)
        return pa.concat_arrays(
            [_decode_batch(ids[rows], get_vocabulary()) for rows in slices]
        )

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def _decode_batch(ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    offsets = list_offsets(ids)
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
    is_valid[
        np.searchsorted(
            offsets, pc.indices_nonzero(tokens.is_null()).to_numpy(), "right"
        )
        - 1
    ] = False
    return pc.if_else(
        is_valid, concatenate_binary_groups(tokens.fill_null(b""), offsets), None
    )


def _build_token_lookup(ranks: Ranks) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


class Encoder:
    """A vectorized BPE encoder for batches of texts."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing group")
        self.n_ranks = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs = np.array([*(pair for pair, _ in merges), 2**63 - 1], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), _NO_RANK], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank (also the id) of each pair's merged token, or a sentinel above all ranks if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        pre_token_index = defaultdict(count().__next__)
        matches = map(self._pattern.findall, texts.to_pylist())
        indexed_texts = [
            np.fromiter(map(pre_token_index.__getitem__, pre_tokens), np.int32)
            for pre_tokens in matches
        ]
        encoded_distinct = _LinkedTokens(
            self, pa.array(list(pre_token_index), pa.large_string())
        ).merge_all()
        encoded = encoded_distinct.take(np.concatenate(indexed_texts))
        text_offsets = list_offsets(encoded)[
            lengths_to_offsets([len(pre_tokens) for pre_tokens in indexed_texts])
        ]
        return pa.ListArray.from_arrays(text_offsets, encoded.flatten())


class _LinkedTokens:
    """Pre-tokens stored as doubly linked lists of tokens, indexed by the position of each token's first byte.

    A shared sentinel node, whose token never merges, marks both ends of every list.
    """

    def __init__(self, encoder: Encoder, pre_tokens: pa.Array):
        data, self._offsets = byte_view(pre_tokens)
        self._encoder = encoder
        self._queue = RankQueue(encoder.n_ranks)
        sentinel = len(data)
        self._tokens = np.append(encoder.byte_ids[data], np.int32(_NO_RANK))
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before[self._offsets] = self._after[self._offsets - 1] = sentinel
        # The merge rank of each token with its successor. A queue entry with a different rank is stale.
        self._ranks = np.full(sentinel + 1, _NO_RANK, np.int32)
        self._file(
            np.arange(sentinel, dtype=np.int32),
            encoder.rank_of(self._tokens[:-1], self._tokens[self._after[:-1]]),
        )

    def merge_all(self) -> pa.Array:
        """Merge until no mergeable pair remains and return the token ids of each pre-token."""
        while self._queue:
            rank, positions = self._queue.pop()
            if len(positions := positions[self._ranks[positions] == rank]):
                positions.sort()
                self._merge(rank, positions)
        remaining = np.flatnonzero(self._tokens != _NO_RANK)
        return pa.ListArray.from_arrays(
            remaining.searchsorted(self._offsets), self._tokens[remaining]
        )

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._ranks[positions] = ranks
        can_merge = ranks != _NO_RANK
        self._queue.push(ranks[can_merge], positions[can_merge])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge one bucket's pairs in a vectorized step, with the same result as merging them sequentially."""
        left = self._without_overlaps(positions)
        predecessors = self._before[left]
        right = self._after[left]
        successors = self._after[right]
        merged = np.full(len(left), rank, np.int32)
        follows_merge = np.append(False, successors[:-1] == left[1:])
        previous_tokens = np.where(follows_merge, rank, self._tokens[predecessors])
        rank_before = self._encoder.rank_of(previous_tokens, merged)
        rank_after = self._encoder.rank_of(merged, self._tokens[successors])

        # A new lower-rank pair takes priority over the remaining pairs in its pre-token, so requeue those.
        if (has_lower_rank := np.minimum(rank_before, rank_after) < rank).any():
            preempting = left[has_lower_rank]
            starts = self._offsets[self._offsets.searchsorted(positions, "right") - 1]
            if (
                is_deferred := preempting.searchsorted(positions)
                > preempting.searchsorted(starts)
            ).any():
                self._file(positions[is_deferred], self._ranks[positions[is_deferred]])
                self._merge(rank, positions[~is_deferred])
                return

        self._tokens[left], self._tokens[right], self._ranks[right] = (
            rank,
            _NO_RANK,
            _NO_RANK,
        )
        self._after[left], self._before[successors] = successors, left
        is_last = np.append(~follows_merge[1:], True)
        self._file(
            np.append(self._before[left], left[is_last]),
            np.append(rank_before, rank_after[is_last]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, such as those of a repeated letter."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]
