"""Validation, ordering and arrival delay analysis for the stock readings feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import narrow_to_bigint, safe_divide, widen_to_decimal
from tallyline.functions.times import (
    SECOND,
    THIRTY_DAYS,
    elapsed,
    fixed_window,
    window_start,
)
from tallyline.operators.as_of import as_of_join
from tallyline.operators.history import max_before, scan_history
from tallyline.operators.joins import join_summary
from tallyline.operators.quantiles import approx_percentiles, lower_median
from tallyline.sources.scratch import materialize, materialize_result

# Sort keys for arrival order and event-time order. Readings that tie are duplicates.
RECEIPT_ORDER = ("received_at", "reading_id")
EVENT_ORDER = ("event_time", *RECEIPT_ORDER)


def filter_valid_readings(feed: DataFrame) -> DataFrame:
    """Keep readings with a non-null item, event time and quantity. Unlike ``dropna``, this allows predicate pushdown."""
    return feed.filter(
        F.isnotnull("item_id") & F.isnotnull("event_time") & F.isnotnull("qty")
    )


def select_core_readings(feed: DataFrame) -> DataFrame:
    """Select the item id, sort keys and quantity of valid readings."""
    return filter_valid_readings(feed).select("item_id", *EVENT_ORDER, "qty")


def out_of_order_mean(
    feed: DataFrame, window_size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Compute the mean and out-of-order count per item and window, including all late readings.

    A reading is out of order when another in the same item and window has a later event time but
    was received earlier.
    """
    keys = ["item_id", "window_start"]
    # Break ties by event time so that readings received together do not mark each other out of order.
    arrivals = scan_history(
        select_core_readings(feed).withColumn(
            "window_start", window_start("event_time", window_size)
        ),
        keys,
        ["received_at", "event_time", "reading_id"],
        newest_so_far=max_before("event_time"),
    )
    out_of_order_count = F.when(
        F.col("newest_so_far") > F.col("event_time"), F.col("copies")
    ).otherwise(0)
    return arrivals.groupBy(*keys).agg(
        safe_divide(
            F.sum(widen_to_decimal("qty") * F.col("copies")), F.sum("copies")
        ).alias("mean_qty"),
        F.sum("copies").alias("n_readings"),
        F.min("event_time").alias("first_event_time"),
        F.sum(out_of_order_count).alias("n_out_of_order"),
    )


def profile_arrival_delays(
    feed: DataFrame, window_size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """For each arrival date, summarize delays in seconds and count readings received after their window ended.

    Duplicate deliveries of a reading are counted once.
    """
    readings = feed.select("reading_id", "event_time", "received_at").distinct()
    # Readings with a null event time are windowed by arrival time, so they never count as late.
    window = fixed_window(F.coalesce("event_time", "received_at"), window_size)
    delays = materialize(
        readings.withColumn("window_end", window["end"])
        .groupBy(
            F.to_date("received_at").alias("received_date"),
            elapsed("event_time", "received_at").alias("micros"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("received_at") >= F.col("window_end")).alias("n_missed"),
        )
    )
    daily_stats = delays.groupBy("received_date").agg(
        F.sum("n").alias("n_readings"),
        F.sum(F.when(F.col("micros").isNull(), F.col("n")).otherwise(0)).alias(
            "n_untimed"
        ),
        F.sum(F.when(F.col("micros") < 0, F.col("n")).otherwise(0)).alias("n_early"),
        F.sum("n_missed").alias("n_after_window"),
        F.max("micros").alias("longest"),
    )
    medians = lower_median(delays, ["received_date"], "micros", "n")
    return (
        daily_stats.join(medians, "received_date", "left")
        .withColumns(
            {"median_delay": F.col("median") / 1e6, "max_delay": F.col("longest") / 1e6}
        )
        .drop("longest", "median", "n_rows")
    )


def estimate_delay_percentiles(
    feed: DataFrame, percentiles: Sequence[int], window_size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Estimate arrival delay percentiles per window, in whole seconds, to help choose a watermark delay."""
    delays = feed.select(
        window_start("event_time", window_size),
        elapsed("event_time", "received_at", SECOND).alias("delay"),
    )
    estimates = approx_percentiles(delays, ["window_start"], "delay", percentiles)
    return estimates.withColumnsRenamed(
        {"n_values": "n_readings", "value": "delay_seconds"}
    )


def find_conflicting_readings(feed: DataFrame) -> DataFrame:
    """Find conflicting quantities for the same item and event time, and report the last one received."""
    return (
        select_core_readings(feed)
        .distinct()
        .groupBy("item_id", "event_time")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
            F.max_by("qty", F.struct("received_at", "reading_id")).alias("last_qty"),
        )
        .filter(F.col("min_qty") < F.col("max_qty"))
    )


def find_quantity_outliers(feed: DataFrame, factor: int = 6) -> DataFrame:
    """Find readings more than ``factor`` median absolute deviations (MAD) from their item's median.

    This catches errors such as typos. Both medians are exact, and the MAD is clamped to at least 1.
    Duplicate deliveries of a reading are counted once.
    """
    readings = filter_valid_readings(feed).select(
        "reading_id", "item_id", "event_time", "qty"
    )
    bounds = materialize_result(
        feed.sparkSession, lambda: _compute_outlier_bounds(readings, factor)
    )
    return (
        join_summary(readings, bounds, ["item_id"])
        .filter((F.col("qty") < F.col("lowest")) | (F.col("qty") > F.col("highest")))
        .select(*readings.columns, "median_qty", "median_deviation")
        .distinct()
    )


def join_feed_stock_as_of(
    readings: DataFrame, feed: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """As-of join each reading to its item's latest valid feed reading at or before its event time.

    Adds ``feed_reading_id``, ``feed_event_time`` and ``feed_qty``, which are null if there is no match.
    Feed readings are eligible regardless of arrival time. ``id_cols`` must uniquely identify each reading.
    """
    matched = as_of_join(
        readings,
        select_core_readings(feed),
        ["item_id"],
        "event_time",
        id_cols,
        RECEIPT_ORDER,
        "feed",
    )
    return matched.select(
        *readings.columns,
        *(
            F.col("feed")[name].alias(f"feed_{name}")
            for name in ("reading_id", "event_time", "qty")
        ),
    )


def _compute_outlier_bounds(readings: DataFrame, factor: int) -> DataFrame:
    histogram = materialize(
        readings.groupBy("item_id", "qty").agg(
            F.count_distinct("reading_id").alias("n")
        )
    )
    medians = lower_median(histogram, ["item_id"], "qty", "n").withColumnRenamed(
        "median", "median_qty"
    )
    deviations = join_summary(histogram, medians, ["item_id"]).withColumn(
        "distance", F.abs(widen_to_decimal("qty") - F.col("median_qty"))
    )
    max_deviation = factor * F.greatest("median", F.lit(1))
    # A bound that overflows 64 bits becomes null, which is safe because no quantity can lie beyond it.
    return lower_median(deviations, ["item_id", "median_qty"], "distance", "n").select(
        "item_id",
        "n_rows",
        "median_qty",
        narrow_to_bigint("median").alias("median_deviation"),
        (F.col("median_qty") - max_deviation).try_cast("long").alias("lowest"),
        (F.col("median_qty") + max_deviation).try_cast("long").alias("highest"),
    )
