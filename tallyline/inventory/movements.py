"""Stock movements, time-weighted means and stockouts derived from each item's consecutive readings.

Each function needs a reading's adjacent rows in event order and gets them from ``scan_history``,
which distributes a hot key across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import narrow_to_bigint, safe_divide, widen_to_decimal
from tallyline.functions.times import (
    MICROSECOND,
    THIRTY_DAYS,
    from_epoch_micros,
    since_epoch,
    window_start,
)
from tallyline.inventory.feed import EVENT_ORDER, select_core_readings
from tallyline.operators.history import last_before, previous, scan_history


def compute_stock_movements(
    feed: DataFrame, size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Compute inbound and outbound units per item and window.

    Each delta between two consecutive readings is assigned to the window of the later reading.
    """
    readings = scan_history(
        select_core_readings(feed),
        ["item_id"],
        EVENT_ORDER,
        previous_qty=previous("qty"),
    )
    is_increase = F.col("qty") > F.col("previous_qty")
    is_decrease = F.col("qty") < F.col("previous_qty")
    qty_delta = widen_to_decimal("qty") - F.col("previous_qty")
    return (
        readings.withColumn("window_start", window_start("event_time", size))
        .groupBy("item_id", "window_start")
        .agg(
            narrow_to_bigint(
                F.coalesce(F.sum(F.when(is_increase, qty_delta)), F.lit(0))
            ).alias("units_in"),
            narrow_to_bigint(
                F.coalesce(-F.sum(F.when(is_decrease, qty_delta)), F.lit(0))
            ).alias("units_out"),
            F.count_if(is_increase).alias("n_rises"),
        )
    )


def compute_time_weighted_means(
    feed: DataFrame,
    size: timedelta = THIRTY_DAYS,
    max_validity: timedelta = THIRTY_DAYS,
) -> DataFrame:
    """Compute the time-weighted mean stock per item and window.

    A reading is valid until the item's next reading, up to ``max_validity``. A burst of readings
    is therefore weighted only by the duration it covers.
    """
    # Use epoch microseconds, which makes the time arithmetic several times cheaper.
    size_micros = size // MICROSECOND
    readings = select_core_readings(feed).withColumn(
        "event_time", since_epoch("event_time")
    )
    intervals = scan_history(
        readings,
        ["item_id"],
        EVENT_ORDER,
        backwards=True,
        next_time=previous("event_time"),
    )
    valid_from = F.col("event_time")
    valid_to = F.least("next_time", valid_from + max_validity // MICROSECOND)
    window_starts = F.sequence(
        valid_from - F.pmod(valid_from, F.lit(size_micros)),
        valid_to,
        F.lit(size_micros),
    )
    return (
        intervals.withColumn("start", F.explode(window_starts))
        .withColumn(
            "micros",
            F.least(valid_to, F.col("start") + size_micros)
            - F.greatest(valid_from, "start"),
        )
        .filter(F.col("micros") > 0)
        .groupBy("item_id", "start")
        .agg(
            F.sum(widen_to_decimal("qty") * F.col("micros")).alias("weighted"),
            F.sum("micros").alias("micros"),
        )
        .select(
            "item_id",
            from_epoch_micros("start").alias("window_start"),
            safe_divide("weighted", "micros").alias("mean_qty"),
            (F.col("micros") / 1e6).alias("held_seconds"),
        )
    )


def stockout_spells(feed: DataFrame) -> DataFrame:
    """Find runs of consecutive readings with ``qty <= 0``. ``ended_at`` is null for an ongoing stockout.

    All readings in a stockout share the same next in-stock reading, so grouping by it handles
    stockouts of any length. Redelivered readings are deduplicated.
    """
    in_stock_reading = F.when(F.col("qty") > 0, F.struct("event_time", "reading_id"))
    readings = scan_history(
        select_core_readings(feed),
        ["item_id"],
        EVENT_ORDER,
        backwards=True,
        restocked=last_before(in_stock_reading),
        next_id=previous("reading_id"),
    )
    return (
        readings.filter(
            (F.col("qty") <= 0) & ~F.col("reading_id").eqNullSafe(F.col("next_id"))
        )
        .groupBy("item_id", "restocked")
        .agg(
            F.min(F.struct(*EVENT_ORDER)).alias("first"),
            F.count("*").alias("n_readings"),
        )
        .select(
            "item_id",
            F.col("first.reading_id").alias("first_reading_id"),
            F.col("first.event_time").alias("started_at"),
            F.col("restocked.event_time").alias("ended_at"),
            "n_readings",
        )
    )
