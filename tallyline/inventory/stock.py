"""Current, point-in-time, daily and windowed stock levels.

Window functions in this module run on one row per item and period, never on raw readings. Partition
size is therefore bounded by the number of periods, even for hot keys.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import exact_mean, narrow_to_bigint, widen_to_decimal
from tallyline.functions.times import THIRTY_DAYS, timestamp_literal, window_start
from tallyline.inventory.feed import (
    EVENT_ORDER,
    select_core_readings,
    filter_valid_readings,
)
from tallyline.operators.aggregates import latest_per_key, top_per_group, windowed_mean
from tallyline.operators.sketches import distinct_sketch

_MEAN_COLUMN_RENAMES = {"mean": "mean_qty", "n_values": "n_readings"}


def get_current_stock(feed: DataFrame) -> DataFrame:
    """Return each item's latest reading (batch or streaming). A late-arriving older reading never replaces it."""
    return latest_per_key(filter_valid_readings(feed), ["item_id"], EVENT_ORDER)


def stock_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return each item's stock at ``as_of``, from all readings and from only those received by then (``known_*``)."""
    reading = F.struct(*EVENT_ORDER, "qty")
    return (
        filter_valid_readings(feed)
        .filter(F.col("event_time") <= timestamp_literal(as_of))
        .groupBy("item_id")
        .agg(
            F.max(reading).alias("now"),
            F.max(
                F.when(F.col("received_at") <= timestamp_literal(as_of), reading)
            ).alias("then"),
        )
        .select(
            "item_id",
            F.col("now.qty").alias("qty"),
            F.col("now.event_time").alias("counted_at"),
            F.col("then.qty").alias("known_qty"),
            F.col("then.event_time").alias("known_counted_at"),
        )
    )


def compute_daily_stock_on_hand(feed: DataFrame, valid_days: int = 30) -> DataFrame:
    """Compute the total stock at the end of each day.

    An item's last reading of a day is forward-filled until its next reading, for at most ``valid_days``.
    Readings that cover the same date range are pre-aggregated before the range is exploded into days.
    """
    readings = select_core_readings(feed).withColumn("day", F.to_date("event_time"))
    next_day = F.lead("day").over(Window.partitionBy("item_id").orderBy("day"))
    range_totals = (
        latest_per_key(readings, ["item_id", "day"], EVENT_ORDER)
        .withColumn("n_days", F.least(F.datediff(next_day, "day"), F.lit(valid_days)))
        .groupBy("day", "n_days")
        .agg(
            F.count("*").alias("n_items"),
            F.sum(widen_to_decimal("qty")).alias("total_qty"),
            F.count_if(F.col("qty") <= 0).alias("n_out_of_stock"),
        )
    )
    return (
        range_totals.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
        )
        .groupBy(F.date_add("day", "days_later").alias("stock_date"))
        .agg(
            F.sum("n_items").alias("n_items"),
            narrow_to_bigint(F.sum("total_qty")).alias("total_qty"),
            F.sum("n_out_of_stock").alias("n_out_of_stock"),
        )
    )


def stale_items(
    feed: DataFrame,
    register: DataFrame,
    now: datetime,
    max_age: timedelta = THIRTY_DAYS,
) -> DataFrame:
    """Find items with no stock count within ``max_age`` of ``now`` in either the feed or the register."""
    register_rows = register.select(
        "item_id", "counted_at", F.lit(True).alias("in_register")
    )
    feed_rows = filter_valid_readings(feed).select(
        "item_id", "event_time", F.lit(False)
    )
    return (
        register_rows.union(feed_rows)
        .groupBy("item_id")
        .agg(
            F.max("counted_at").alias("last_counted_at"),
            F.bool_or("in_register").alias("in_register"),
        )
        .filter(
            F.col("last_counted_at").isNull()
            | (F.col("last_counted_at") < timestamp_literal(now - max_age))
        )
    )


def compute_window_means(
    readings: DataFrame, size: timedelta = THIRTY_DAYS, slide: timedelta | None = None
) -> DataFrame:
    """Compute the mean stock per item and window (batch or streaming). Pass ``slide`` for sliding windows."""
    return windowed_mean(
        readings, ["item_id"], "event_time", "qty", size, slide
    ).withColumnsRenamed(_MEAN_COLUMN_RENAMES)


def compute_calendar_month_means(readings: DataFrame) -> DataFrame:
    """Compute the mean stock per item and calendar month, for accounting that does not use fixed-size windows."""
    return (
        filter_valid_readings(readings)
        .groupBy(
            "item_id", F.trunc(F.to_date("event_time"), "month").alias("month_start")
        )
        .agg(exact_mean("qty").alias("mean_qty"), F.count("*").alias("n_readings"))
    )


def top_items_per_window(
    readings: DataFrame, limit: int = 10, size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Return the items with the highest mean stock in each window, breaking ties by item id."""
    order_by = [F.desc("mean_qty"), "item_id"]
    top_items = top_per_group(
        compute_window_means(readings, size),
        ["window_start"],
        order_by,
        limit,
        "item_rank",
    )
    return top_items.select(
        "window_start", "item_rank", "item_id", "mean_qty", "n_readings"
    )


def summarize_stock_per_window(
    readings: DataFrame, arrival: Sequence[str], size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Compute the opening, closing, minimum and maximum stock per item and window.

    ``arrival`` breaks ties between readings with the same event time. ``closing_change`` is relative
    to the immediately preceding window, and is null if the item has no readings in that window.
    """
    sort_key = F.struct("event_time", *arrival)
    window_spec = Window.partitionBy("item_id").orderBy("window_start")
    is_consecutive = F.lag("window_start").over(window_spec) + F.lit(size) == F.col(
        "window_start"
    )
    closing_change = narrow_to_bigint(
        widen_to_decimal("closing_qty") - F.lag("closing_qty").over(window_spec)
    )
    return (
        filter_valid_readings(readings)
        .withColumn("window_start", window_start("event_time", size))
        .groupBy("item_id", "window_start")
        .agg(
            F.min_by("qty", sort_key).alias("opening_qty"),
            F.max_by("qty", sort_key).alias("closing_qty"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
            F.count("*").alias("n_readings"),
        )
        .withColumn("closing_change", F.when(is_consecutive, closing_change))
    )


def estimate_distinct_items_per_window(
    readings: DataFrame, size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Estimate the number of distinct items in each window using HyperLogLog."""
    return (
        readings.withColumn("window_start", window_start("event_time", size))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_estimate(distinct_sketch("item_id")).alias("approx_items"),
        )
    )
