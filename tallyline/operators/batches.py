"""Arrow helpers for transformations that need to run Python on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
)

import tallyline
from tallyline.session import shuffle_partitions

# Pickle task functions by value, so executors need Arrow and NumPy installed but not this package.
cloudpickle.register_pickle_by_value(tallyline)

BLOCK_ROWS = 2**20
BLOCK_BYTES = 32 * 2**20


def python_values(array: pa.Array | pa.ChunkedArray) -> list[Any]:
    """Convert an Arrow array to a Python list, with ``None`` for null. Integers are never cast to float."""
    is_string = pa.types.is_string(array.type) or pa.types.is_large_string(array.type)
    is_numeric = pa.types.is_integer(array.type) or pa.types.is_floating(array.type)
    if is_string or (is_numeric and array.null_count == 0):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist()


def extend_schema(
    df: DataFrame, columns: Sequence[str], **added: DataType
) -> StructType:
    """Build a schema from the given ``columns`` of ``df``, followed by the ``added`` fields."""
    types = {name: df.schema[name].dataType for name in columns} | added
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def validate_key_types(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if ``keys`` is empty or a key has a type that Arrow and Spark compare differently."""
    if not keys:
        raise ValueError("name at least one key column")
    for key in keys:
        data_type = df.schema[key].dataType
        if not isinstance(data_type, AtomicType) or isinstance(
            data_type, FloatType | DoubleType
        ):
            raise TypeError(
                f"the key {key} must not be nested or floating-point: {data_type.simpleString()}"
            )


def iter_blocks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Buffer record batches and yield a table whenever the buffer reaches ``n_rows`` or ``BLOCK_BYTES``."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows = buffered_rows + batch.num_rows
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_rows >= n_rows or buffered_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def find_run_boundaries(block: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.zeros(block.num_rows + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        previous = block[key][:-1]
        current = block[key][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_boundary[1:-1] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_boundary)


def deduplicate_within_batches(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows by ``id_col`` within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every row, so a heavily duplicated id would skew one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[id_col]), batch[id_col]))

    return df.mapInArrow(deduplicate, df.schema)


def aggregate_ordered_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    sum_up: Callable[[pa.ChunkedArray, np.ndarray], Sequence[Any]],
    **outputs: DataType,
) -> DataFrame:
    """Split each key's ordered values into bounded-size chunks and aggregate each chunk to one row.

    Rows are range-partitioned on key and order, so a hot key is spread across as many tasks as it
    needs. ``sum_up`` receives a block of values and its chunk boundaries, and returns one column per
    entry of ``outputs``. Only the first chunk in a block can continue an earlier chunk's key.

    Returns the keys, ``piece`` (the sort key for a key's chunks), ``n_values`` and the outputs.
    """
    validate_key_types(df, keys)
    keys, block_rows = list(keys), BLOCK_ROWS
    schema = extend_schema(df, keys, piece=LongType(), n_values=LongType(), **outputs)
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_rows):
            bounds = find_run_boundaries(block, keys)
            first_rows = block.select([*keys, "piece"]).take(bounds[:-1])
            columns = [
                *first_rows.columns,
                np.diff(bounds),
                *sum_up(block[value], bounds),
            ]
            yield from pa.Table.from_arrays(columns, schema=arrow_schema).to_batches()

    # The value is a tiebreaker. The source partition id lets duplicate rows span partitions, and an
    # explicit partition count stops AQE from coalescing them again because they compress so well.
    sort_cols = list(dict.fromkeys([*keys, *order, value]))
    return (
        df.select(*sort_cols, F.spark_partition_id().alias("_source"))
        .where(F.col(value).isNotNull())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *sort_cols, "_source")
        .sortWithinPartitions(*sort_cols)
        .select(*keys, F.monotonically_increasing_id().alias("piece"), value)
        .mapInArrow(aggregate_partition, schema)
    )
