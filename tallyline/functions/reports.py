"""Line formatters for text reports. Each returns a column named ``report_line``."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.functions.numbers import format_float
from tallyline.functions.times import (
    MILLISECOND,
    format_time_of_day,
    format_datetime,
    since_epoch,
)


def _format_line(template: str, *values: ColumnOrName) -> Column:
    """Fill each ``{}`` with a value. ``concat`` is several times faster than ``format_string``."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [as_column(value).cast("string"), F.lit(suffix)]
    return F.concat_ws("", *parts).alias("report_line")


def format_record_line(key: ColumnOrName, fields: ColumnOrName) -> Column:
    """Format as ``KEY: first|second|third``. Pipes inside fields are not escaped."""
    return _format_line("{}: {}", key, F.concat_ws("|", fields))


def format_timestamped_record_line(
    key: ColumnOrName, fields: ColumnOrName, timestamp: ColumnOrName
) -> Column:
    """Format as ``KEY: first|second|third (2024-05-06 07:08:09 +0000 UTC)``."""
    return _format_line(
        "{}: {} ({} +0000 UTC)",
        key,
        F.concat_ws("|", fields),
        format_datetime(timestamp),
    )


def format_key_value_line(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Format as ``KEY,17``, without quoting."""
    return _format_line("{},{}", key, value)


def format_mean_line(
    key: ColumnOrName, mean: ColumnOrName, timestamp: ColumnOrName
) -> Column:
    """Format as ``KEY: 17.5 (2024-05-06 07:08:09 +0000 UTC)``, with the mean at 32-bit precision."""
    return _format_line(
        "{}: {} ({} +0000 UTC)", key, format_float(mean), format_datetime(timestamp)
    )


def format_count_line(word: ColumnOrName, count: ColumnOrName) -> Column:
    """Format as ``word: 3``."""
    return _format_line("{}: {}", word, count)


def format_windowed_count_line(
    word: ColumnOrName,
    count: ColumnOrName,
    timestamp: ColumnOrName,
    start: ColumnOrName,
    window_size: timedelta,
) -> Column:
    """Format as ``00:31:07.250@[0:3600000) 00:59:59.999 word: 3``.

    The prefix is the row's time, its window bounds in epoch milliseconds and the window's last millisecond.
    """
    end = as_column(start) + F.lit(window_size)
    return _format_line(
        "{}@[{}:{}) {} {}: {}",
        format_time_of_day(timestamp),
        since_epoch(start, MILLISECOND),
        since_epoch(end, MILLISECOND),
        format_time_of_day(end - F.lit(MILLISECOND)),
        word,
        count,
    )
