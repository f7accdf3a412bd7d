"""Apply user-defined Python code to a DataFrame in Arrow batches.

User code receives plain Python values, with ``None`` for null. It may run more than once for
a row when a task is retried. Prefer built-in column expressions where possible.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyline.operators.batches import python_values


class Processor(ABC):
    """Base class for configurable row processors that may hold resources.

    Each task gets its own copy. It calls ``setup`` before the first row, ``teardown`` after the
    last row or on failure, and the bundle hooks around each batch of rows.
    """

    def setup(self) -> None:
        """Initialize per-task resources that cannot be serialized, such as a connection or a compiled pattern."""

    def start_bundle(self) -> None:
        """Prepare for a batch of rows."""

    @abstractmethod
    def process(self, *values: Any) -> Iterable[tuple] | None:
        """Return zero or more output rows for one input row."""

    def finish_bundle(self) -> None:
        """Flush any data buffered during the batch."""

    def teardown(self) -> None:
        """Release the resources acquired in ``setup``."""


def map_rows(
    df: DataFrame,
    function: Callable[..., Any],
    input_cols: Sequence[str],
    output_col: str,
    result_type: DataType | str,
) -> DataFrame:
    """Add ``output_col`` by applying ``function`` to the ``input_cols`` of each row."""
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(python_values, columns))), arrow_type)

    return df.withColumn(output_col, F.arrow_udf(apply, result_type)(*input_cols))


def flat_map_rows(
    df: DataFrame,
    function: Callable[..., Iterable[tuple] | None],
    input_cols: Sequence[str],
    schema: StructType | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to the ``input_cols`` of each row and emit one row per returned tuple.

    The output has the ``keep`` columns followed by the fields of ``schema``. Include the event time
    in ``keep`` to propagate it, or in ``schema`` to set it per output row.
    """
    return process_rows(df, _FunctionProcessor(function), input_cols, schema, keep)


def process_rows(
    df: DataFrame,
    processor: Processor,
    input_cols: Sequence[str],
    schema: StructType | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a ``Processor`` as in ``flat_map_rows``, calling its lifecycle hooks."""
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    row_type = to_arrow_type(schema)
    output_cols = [*keep, *schema.names]

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        outputs, end_offsets = [], []
        processor.start_bundle()
        for emitted in map(
            processor.process, *(python_values(batch[name]) for name in input_cols)
        ):
            outputs.extend(emitted or ())
            end_offsets.append(len(outputs))
        processor.finish_bundle()
        source_indices = np.repeat(
            np.arange(batch.num_rows), np.diff(end_offsets, prepend=0)
        )
        passthrough = [batch[name].take(source_indices) for name in keep]
        return pa.RecordBatch.from_arrays(
            [*passthrough, *pa.array(outputs, row_type).flatten()], output_cols
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor.setup()
        try:
            yield from (process_batch(batch) for batch in batches if batch.num_rows)
        finally:
            processor.teardown()

    result_schema = StructType([*(df.schema[name] for name in keep), *schema])
    return df.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        process_partition, result_schema
    )


class _FunctionProcessor(Processor):
    def __init__(self, function: Callable[..., Iterable[tuple] | None]):
        self._function = function

    def process(self, *values: Any) -> Iterable[tuple] | None:
        return self._function(*values)
