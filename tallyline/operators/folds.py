"""Per-key reductions and ordered folds using binary functions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from tallyline.operators import batches
from tallyline.operators.aggregates import top_per_group
from tallyline.operators.batches import (
    iter_blocks,
    aggregate_ordered_chunks,
    python_values,
    find_run_boundaries,
    extend_schema,
)
from tallyline.operators.joins import KeySummary, join_summary, null_safe_join
from tallyline.sources.scratch import materialize, materialize_with_metrics

Aggregates = dict[str, Column]
Combiner = Callable[[Any, Any], Any]

HEAD_RUNS = 1024
PIECES_PER_PASS = 32
CHUNK_VALUES = 4096

# 300 halvings shrink the largest difference between two 32-bit floats below the smallest.
PAIRWISE_TAIL = 300
# Approximate value count at which a key's pairwise mean stops collecting all values into one list.
HOT_KEY_VALUES = 2**16

_SAMPLES_PER_HOT_KEY = 32


def combine_per_key(
    df: DataFrame, keys: Sequence[str], value: str, combine: Combiner
) -> DataFrame:
    """Reduce each key's non-null values to ``combined`` with an associative, commutative function.

    Values are combined map-side first, so only partial results are shuffled. To combine per
    key and window, apply ``tumbling_window`` and include ``window_start`` in the keys.
    """
    batches.validate_key_types(df, keys)
    keys, block_rows = list(keys), batches.BLOCK_ROWS
    schema = extend_schema(df, keys, combined=df.schema[value].dataType)
    arrow_schema = to_arrow_schema(schema)

    def reduce_groups(
        groups: pa.Table, values: pa.Array, bounds: np.ndarray
    ) -> pa.Table:
        py_values = python_values(values)
        results = [
            reduce(combine, py_values[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        return pa.Table.from_arrays(
            [*groups.select(keys).columns, results], schema=arrow_schema
        )

    def reduce_unsorted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(rows, block_rows):
            groups = block.group_by(keys, use_threads=False).aggregate(
                [("combined", "list")]
            )
            lists = groups["combined_list"].combine_chunks()
            yield from reduce_groups(
                groups, lists.values, lists.offsets.to_numpy()
            ).to_batches()

    def reduce_sorted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = arrow_schema.empty_table()
        for block in iter_blocks(rows, block_rows):
            block = pa.concat_tables([pending_group, block.cast(arrow_schema)])
            bounds = find_run_boundaries(block, keys)
            results = reduce_groups(block.take(bounds[:-1]), block["combined"], bounds)
            pending_group = results[-1:]
            yield from results[:-1].to_batches()
        yield from pending_group.to_batches()

    return (
        df.where(F.col(value).isNotNull())
        .select(*keys, F.col(value).alias("combined"))
        .mapInArrow(reduce_unsorted, schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_sorted, schema)
    )


def fold_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, step: Combiner
) -> DataFrame:
    """Fold each key's non-null values by ``order`` with any pure function ``step(running, next)``.

    Returns the keys, ``combined`` and ``n_values``. The accumulator starts at the key's first
    value, and the result is always bit-identical to a sequential fold.

    A long history is split into segments (identified by ``piece``), which are folded independently
    in parallel. The true accumulator is then propagated through only the head of each segment.
    For steps such as exponential smoothing or last-value, the initial value has no effect by then:
    once the two accumulators match they stay equal, so the segment's result is reused. If they
    differ, the rest of the segment is refolded, with a bounded number of segments per pass. A step
    that never converges therefore costs one pass per ``PIECES_PER_PASS`` million values of the
    longest history; if it is associative and commutative, use ``combine_per_key``.

    Repeated values can keep two accumulators one ULP apart indefinitely, so head length is
    measured in runs of equal values. Any number of consecutive duplicates counts as one run.
    """
    value_type = df.schema[value].dataType
    head_runs = HEAD_RUNS
    chunk_size = CHUNK_VALUES

    def fold_block(values: pa.ChunkedArray, bounds: np.ndarray) -> list[list[Any]]:
        py_values = python_values(values)
        first, *others = (
            py_values[start:end] for start, end in pairwise(bounds.tolist())
        )
        runs = [list(run) for _, run in islice(groupby(first, repr), head_runs)]
        head = [run[0] for run in runs]
        repeats = [len(run) for run in runs]
        head_result = reduce(step, first[: sum(repeats)])
        rest = first[sum(repeats) :]
        results = [
            reduce(step, rest, head_result),
            *(reduce(step, segment) for segment in others),
        ]
        is_complete = [0 < index < len(others) for index in range(len(results))]
        chunks = [
            rest[start : start + chunk_size]
            for start in range(0, len(rest), chunk_size)
        ]
        return [
            results,
            is_complete,
            *(
                [field] + [None] * len(others)
                for field in (head, repeats, head_result, chunks)
            ),
        ]

    partial_results = aggregate_ordered_chunks(
        df,
        keys,
        order,
        value,
        fold_block,
        combined=value_type,
        is_whole=BooleanType(),
        head=ArrayType(value_type),
        repeats=ArrayType(IntegerType()),
        after_head=value_type,
        chunks=ArrayType(ArrayType(value_type)),
    )
    # Chunk 0 holds the segment summary. Values after the head go in separate rows of bounded size.
    chunks = F.array_prepend(
        F.coalesce("chunks", F.array()), F.lit(None).cast(ArrayType(value_type))
    )
    materialized = materialize(
        partial_results.select("*", F.posexplode(chunks).alias("chunk", "rest"))
        .withColumns(
            {
                name: F.when(F.col("chunk") == 0, F.col(name))
                for name in ("head", "repeats")
            }
        )
        .drop("chunks")
    )
    segments = materialized.where("chunk = 0").drop("rest")
    tails = materialized.where("chunk > 0")
    merged = _fold_chunks_in_passes(
        segments.where(~F.col("is_whole")),
        tails.select(*keys, "piece", "chunk", "rest"),
        keys,
        step,
    )
    results = [segments.where("is_whole"), *merged]
    return reduce(
        DataFrame.union,
        (result.select(*keys, "combined", "n_values") for result in results),
    )


def _fold_chunks_in_passes(
    heads: DataFrame, tails: DataFrame, keys: Sequence[str], step: Combiner
) -> Iterator[DataFrame]:
    """Merge each key's segments, yielding the keys completed in each pass."""
    work = heads
    while True:
        progress, counts = materialize_with_metrics(
            _relay(work, keys, step),
            done=F.count_if("is_done"),
            left=F.count_if(~F.col("is_done")),
        )
        if counts["done"]:
            yield progress.where("is_done")
        if not counts["left"]:
            return
        incomplete = progress.where(~F.col("is_done"))
        last_merged = incomplete.select(*keys, F.col("piece").alias("reached"))
        remaining = null_safe_join(heads, last_merged, keys, "inner").where(
            F.col("piece") > F.col("reached")
        )
        next_segments = top_per_group(
            remaining, keys, ["piece"], PIECES_PER_PASS
        ).select("piece")
        inputs = [
            remaining,
            tails.join(next_segments, "piece", "left_semi"),
            incomplete,
        ]
        work = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)


def _relay(work: DataFrame, keys: Sequence[str], step: Combiner) -> DataFrame:
    """Merge each key's segments in order, stopping at the first that needs chunks missing from ``work``."""
    schema = extend_schema(
        work, [*keys, "piece", "n_values", "combined"], is_done=BooleanType()
    )
    arrow_schema = to_arrow_schema(schema)

    def merge_segments(rows: Iterator[dict[str, Any]]) -> dict[str, Any]:
        segments = (
            list(segment_rows)
            for _, segment_rows in groupby(rows, lambda row: row["piece"])
        )
        merged = next(segments)[0]
        for segment, *chunks in segments:
            running = _fold_runs(
                step, merged["combined"], segment["head"], segment["repeats"]
            )
            if repr(running) == repr(segment["after_head"]):
                running = segment["combined"]
            elif segment["n_values"] > sum(segment["repeats"]):
                if not chunks:
                    return merged | {"is_done": False}
                running = reduce(
                    step,
                    (value for chunk in chunks for value in chunk["rest"]),
                    running,
                )
            merged = segment | {
                "combined": running,
                "n_values": merged["n_values"] + segment["n_values"],
            }
        return merged | {"is_done": True}

    def merge_partition(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in rows
            for index in range(batch.num_rows)
        )
        for _, key_rows in groupby(records, lambda row: [row[key] for key in keys]):
            yield pa.RecordBatch.from_pylist([merge_segments(key_rows)], arrow_schema)

    return (
        work.repartition(*keys)
        .sortWithinPartitions(*keys, "piece", "chunk")
        .mapInArrow(merge_partition, schema)
    )


def _fold_runs(step: Combiner, running: Any, values: list, repeats: list[int]) -> Any:
    """Fold run-length encoded values, ending each run early once the accumulator reaches a fixed point."""
    for value, run_length in zip(values, repeats, strict=True):
        running = step(running, value)
        for _ in range(run_length - 1):
            previous, running = running, step(running, value)
            if repr(previous) == repr(running):
                break
    return running


def pairwise_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    *,
    unique_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Compute each key's ``mean`` as ``(running + next) / 2`` in 32-bit floats, plus any ``aggregates``.

    Later values have more weight: 10, 20, 60 give 37.5. Rows with a missing key or value are dropped.

    Hot keys are detected by sampling and folded from their tails. All other keys use a single
    aggregation. Both paths are bit-identical to a sequential fold. Set ``unique_order`` if no two
    rows tie in ``order``: sampling then hashes those columns, before the others are computed.
    """
    keys = list(keys)
    rows = df.withColumn("_value", F.col(value).cast("float")).dropna(
        subset=[*keys, "_value"]
    )
    rows_per_sample = max(HOT_KEY_VALUES // _SAMPLES_PER_HOT_KEY, 1)
    sample_key = (
        F.xxhash64(*order) if unique_order else F.floor(F.rand(0) * rows_per_sample)
    )
    sizes = (
        rows.where(sample_key % rows_per_sample == 0)
        .groupBy(*keys)
        .agg((F.count("*") * rows_per_sample).alias("n_rows"))
    )
    hot_keys = KeySummary(sizes.where(F.col("n_rows") >= HOT_KEY_VALUES), keys)
    if hot_keys.is_empty():
        return _pairwise_mean_full_history(rows, keys, order, aggregates)
    joined = hot_keys.attach_to(rows)
    is_hot = F.col("n_rows").isNotNull()
    hot_key_means = _pairwise_mean_from_tails(
        joined.where(is_hot).drop("n_rows"), keys, order, aggregates
    )
    return _pairwise_mean_full_history(
        joined.where(~is_hot), keys, order, aggregates
    ).unionByName(hot_key_means)


def _pairwise_fold(values: Column, start: Column) -> Column:
    return F.aggregate(
        values,
        start,
        lambda running, new: F.coalesce(((running + new) / 2).cast("float"), new),
    )


def _pairwise_mean_full_history(
    rows: DataFrame, keys: list[str], order: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    values = F.sort_array(F.collect_list(F.struct(*order, "_value")))["_value"]
    mean = _pairwise_fold(values, F.lit(None).cast("float"))
    return rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in ({"mean": mean} | aggregates).items())
    )


def _pairwise_mean_from_tails(
    rows: DataFrame, keys: list[str], order: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Compute the pairwise mean, shuffling only the last ``PAIRWISE_TAIL`` values of each key.

    The step is monotonic, and the accumulator entering the tail lies between the key's minimum and
    maximum, so the tail is folded from both bounds. If the two results match, the result is exact.
    The rare keys where rounding prevents convergence fall back to a full ``fold_in_order``.
    """
    key_stats = rows.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    newest_first = [F.desc(name) for name in (*order, "_value")]
    tails = (
        top_per_group(rows, keys, newest_first, PAIRWISE_TAIL, "_age")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("_age", "_value")), asc=False)[
                "_value"
            ].alias("_tail")
        )
    )
    tail = F.col("_tail")
    lower_bound = _pairwise_fold(tail, F.col("_least"))
    upper_bound = _pairwise_fold(tail, F.col("_greatest"))
    mean = F.when(F.col("_n") <= PAIRWISE_TAIL, _pairwise_fold(tail, tail[0])).when(
        lower_bound == upper_bound, lower_bound
    )
    means, counts = materialize_with_metrics(
        key_stats.join(tails, keys).select(
            *keys, "_n", mean.alias("mean"), *aggregates
        ),
        unsettled=F.count_if(F.col("mean").isNull()),
    )
    if not counts["unsettled"]:
        return means.drop("_n")

    unconverged_keys = means.where(F.col("mean").isNull()).select(
        *keys, F.col("_n").alias("n_rows")
    )
    unconverged_rows = join_summary(rows, unconverged_keys, keys).where(
        F.col("n_rows").isNotNull()
    )
    folded = fold_in_order(
        unconverged_rows, keys, order, "_value", _float32_midpoint
    ).select(*keys, "combined")
    return means.join(folded, keys, "left").select(
        *keys, F.coalesce("mean", "combined").alias("mean"), *aggregates
    )


def _float32_midpoint(running: float, new: float) -> float:
    return float((np.float32(running) + np.float32(new)) / np.float32(2))
