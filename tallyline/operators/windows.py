"""Event times and tumbling windows as ordinary columns, for DataFrames of any schema."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName
from tallyline.functions.times import MILLISECOND, fixed_window, timestamp_literal

WINDOW_COLUMNS = ("window_start", "window_end", "window_last")


def tumbling_window(
    df: DataFrame, size: timedelta, time: str = "event_time"
) -> DataFrame:
    """Add each row's window bounds and ``window_last``, the window's last millisecond.

    Windows are half-open and aligned to the Unix epoch, including for pre-epoch timestamps.
    Rows with a null timestamp belong to no window and are dropped.
    """
    window = fixed_window(time, size)
    bounds = (window["start"], window["end"], window["end"] - F.lit(MILLISECOND))
    return df.withColumns(dict(zip(WINDOW_COLUMNS, bounds, strict=True)))


def merge_windows(df: DataFrame) -> DataFrame:
    """Drop the window columns so that results from all windows form one dataset. Rows are not aggregated."""
    return df.drop(*WINDOW_COLUMNS)


def assign_random_event_time(
    df: DataFrame,
    id_columns: Sequence[ColumnOrName],
    base: datetime,
    span: timedelta,
    seed: int,
) -> DataFrame:
    """Add ``event_time``, sampled uniformly from ``[base, base + span)`` with millisecond precision.

    The offset is a hash of the seed and ``id_columns``, which should uniquely identify each row.
    Unlike ``rand``, this is deterministic across repartitioning and retries.
    """
    if not id_columns:
        raise ValueError("name the columns that identify a row")
    if span < MILLISECOND:
        raise ValueError(f"the span must be at least a millisecond, not {span}")
    base = base.replace(microsecond=base.microsecond // 1000 * 1000)
    offset_ms = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), *id_columns), F.lit(span // MILLISECOND)
    )
    return df.withColumn(
        "event_time", timestamp_literal(base) + F.lit(MILLISECOND) * offset_ms
    )
