"""Skew-resistant joins of per-key summaries back onto their source rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from tallyline.session import shuffle_partitions
from tallyline.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20

_SLICES_PER_PARTITION = 16
_MOST_SLICES = 100_000


def slice_count(spark: SparkSession) -> int:
    """Return the number of equal-sized slices needed for hash partitioning to balance a shuffle.

    A key is hot when it fills more than one slice, so this also bounds the number of hot keys.
    """
    return min(_SLICES_PER_PARTITION * shuffle_partitions(spark), _MOST_SLICES)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on the memory that one row uses in a hash table."""
    return sum(
        (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(32).cast("long"),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its estimated size fits ``BROADCAST_BYTES``.

    Larger inputs are shuffled. If the other side may have hot keys, use a ``KeySummary``.
    """
    materialized, metrics = materialize_with_metrics(
        df, bytes=F.sum(estimate_row_bytes(df))
    )
    return (
        F.broadcast(materialized)
        if (metrics["bytes"] or 0) <= BROADCAST_BYTES
        else materialized
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast: bool = False,
) -> DataFrame:
    """Join with null-safe equality, so null keys match as in ``groupBy``. Key columns come from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(key_aliases)
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(F.broadcast(right) if broadcast else right, condition, how).drop(
        *key_aliases.values()
    )


class KeySummary:
    """A materialized table with size statistics, holding one row per key with its row count in ``n_rows``."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, bytes=F.sum(estimate_row_bytes(table)), rows=F.sum("n_rows")
        )
        self._bytes = metrics["bytes"] or 0
        self._rows = metrics["rows"] or 0

    def is_empty(self) -> bool:
        return self._bytes == 0

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Left-join the summary onto its source rows, or a subset of them.

        If the summary fits ``BROADCAST_BYTES``, it is broadcast to avoid a shuffle. Otherwise
        both sides are shuffled, with each hot key salted in proportion to its row count and
        its summary row replicated for every salt.
        """
        if self._bytes <= BROADCAST_BYTES:
            return null_safe_join(rows, self.table, self.keys, broadcast=True)

        rows_per_salt = max(self._rows / slice_count(rows.sparkSession), 1)
        n_salts = F.greatest(F.ceil(F.col("n_rows") / rows_per_salt), F.lit(1))
        hot_keys = self.table.filter(n_salts > 1).select(
            *self.keys, n_salts.alias("_salts")
        )
        row_hash = F.xxhash64(
            F.spark_partition_id(),
            *(field.name for field in rows.schema if _is_atomic(field.dataType)),
        )
        salted = null_safe_join(rows, hot_keys, self.keys, broadcast=True).withColumn(
            "_salt", F.coalesce(F.pmod(row_hash, "_salts"), F.lit(0))
        )
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return null_safe_join(salted, replicated, [*self.keys, "_salt"]).drop(
            "_salt", "_salts"
        )


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a single-use ``KeySummary`` and left-join it onto ``rows``."""
    return KeySummary(summary, keys).attach_to(rows)


def _is_atomic(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = F.lit(24).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + 2 * F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    if not _is_atomic(data_type):
        raise TypeError(f"cannot size a value of the type {data_type.simpleString()}")
    return base_bytes
