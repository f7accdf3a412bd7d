"""Inventory reports. Each takes the output of ``parse_records`` and returns typed rows with a formatted line."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.reports import (
    format_key_value_line,
    format_mean_line,
    format_record_line,
    format_timestamped_record_line,
)
from tallyline.functions.times import THIRTY_DAYS
from tallyline.inventory.parsing import QUANTITY_FIELD, with_event_time, with_quantity
from tallyline.operators.aggregates import latest_per_key, sum_per_key, windowed_mean
from tallyline.operators.folds import pairwise_mean
from tallyline.operators.records import float_measure
from tallyline.operators.windows import tumbling_window


def keyed_report(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Report every record keyed by item id, with the ``keep`` columns. Time and quantity are not validated."""
    return records.select(*keep, "item_id", format_record_line("item_id", "fields"))


def event_time_report(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Report every record that has a valid timestamp, with its ``event_time`` and the ``keep`` columns."""
    return with_event_time(records).select(
        *keep,
        "item_id",
        "event_time",
        format_timestamped_record_line("item_id", "fields", "event_time")
    )


def get_latest_quantities(records: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Return each item's latest quantity according to the ``arrival`` columns. The time field is ignored."""
    quantities = with_quantity(records).select("item_id", "qty", *arrival)
    return latest_per_key(quantities, ["item_id"], arrival).select("item_id", "qty")


def latest_report(records: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Add a formatted line to each row of ``get_latest_quantities``."""
    return get_latest_quantities(records, arrival).select(
        "*", format_key_value_line("item_id", "qty")
    )


def quantity_total_report(records: DataFrame) -> DataFrame:
    """Report the total quantity per item. The time field is ignored."""
    totals = sum_per_key(with_quantity(records), ["item_id"], "qty")
    return totals.select(
        "item_id",
        F.col("total").alias("total_qty"),
        format_key_value_line("item_id", "total"),
    )


def windowed_mean_report(
    records: DataFrame, size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Report the arithmetic mean per item and window. The result is independent of record order."""
    readings = with_quantity(with_event_time(records))
    return _format_mean_rows(
        windowed_mean(readings, ["item_id"], "event_time", "qty", size)
    )


def pairwise_mean_report(
    records: DataFrame, arrival: Sequence[str], size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Report the running pairwise mean per item and window, which weights later arrivals more heavily."""
    readings = tumbling_window(
        float_measure(with_event_time(records), QUANTITY_FIELD, "qty"), size
    )
    keys = ["item_id", "window_start"]
    means = pairwise_mean(
        readings,
        keys,
        arrival,
        "qty",
        unique_order=True,
        first_event_time=F.min("event_time"),
    )
    return _format_mean_rows(means)


def _format_mean_rows(means: DataFrame) -> DataFrame:
    return means.select(
        "item_id",
        "window_start",
        F.col("mean").alias("mean_qty"),
        "first_event_time",
        format_mean_line("item_id", "mean", "first_event_time"),
    )
