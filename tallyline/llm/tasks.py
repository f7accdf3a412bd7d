"""Helpers for operators that process Arrow batches of complete texts inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.batches import find_run_boundaries

Built = TypeVar("Built")


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Built], *data: Any
) -> Callable[[], Built]:
    """Broadcast plain ``data`` of bounded size and return a getter that caches ``factory(*data)`` per process."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``slice_bytes`` of complete, non-null texts at a time."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        results = []
        for rows in slice_text_batch(texts, slice_bytes):
            results.append(func(texts[rows]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # The UDF is deterministic. The flag only stops Spark from duplicating the call in downstream expressions.
    return F.arrow_udf(apply_to_batch, return_type).asNondeterministic()


def slice_text_batch(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch into contiguous row slices that exceed ``slice_bytes`` by at most one text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that rows with equal keys stay together. Each key group must be of bounded size."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*pending, batch])
            last_group_start = find_run_boundaries(table, keys)[-2]
            pending = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending:
        yield pa.Table.from_batches(pending)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a concatenated array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    return (
        np.frombuffer(
            data,
            np.uint8,
            offsets[-1],
            np.frombuffer(offsets_buffer, np.int64)[binary.offset],
        ),
        offsets,
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``data``, with one value per pair of adjacent element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concatenate_binary_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` between each pair of adjacent offsets."""
    data, value_offsets = byte_view(values)
    return binary_array(data, value_offsets[offsets])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of a list array into its flattened values. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
