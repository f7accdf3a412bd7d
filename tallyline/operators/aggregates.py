"""Per-key aggregations. Each combines rows map-side before the shuffle, so hot keys do not cause skew."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyline.functions.columns import ColumnOrName
from tallyline.functions.numbers import exact_sum, safe_divide, widen_to_decimal
from tallyline.functions.times import fixed_window


def count_per_element(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Count the rows for each distinct value of ``columns`` as ``n_occurrences``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n_occurrences"))


def sum_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Sum an integer column per key as ``total``. Fails if a total overflows 64 bits."""
    return df.groupBy(*keys).agg(exact_sum(value_col).alias("total"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Supports batch and streaming DataFrames.

    A shuffle does not preserve row order, so the caller defines "latest" with arrival-order or
    event-time columns. The remaining columns break ties, which makes the result deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def windowed_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute the mean of ``value_col`` per key and window. Supports batch and streaming DataFrames.

    Uses tumbling windows, or sliding windows if ``slide`` is set. Returns the keys, ``window_start``,
    ``mean``, ``n_values`` and ``first_event_time``. Rows with a null key, a null time, or a null or
    non-finite value are dropped. The input does not need to be sorted.
    """
    if isinstance(df.schema[value_col].dataType, IntegralType):
        addend = widen_to_decimal(value_col)
        is_valid = F.isnotnull(value_col)
    else:
        # Spark orders NaN above infinity, so one comparison removes both.
        addend = F.col(value_col)
        is_valid = F.abs(value_col) < math.inf
    for key in keys:
        is_valid &= F.isnotnull(key)
    return (
        df.filter(is_valid)
        .withColumn("window_start", fixed_window(time_col, size, slide)["start"])
        .groupBy(*keys, "window_start")
        .agg(
            safe_divide(F.sum(addend), F.count("*")).alias("mean"),
            F.count("*").alias("n_values"),
            F.min(time_col).alias("first_event_time"),
        )
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, with a 1-based row number in ``rank_col``.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit
    within each partition before the shuffle, so no task has to process a large group in full.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)
