"""Event-time arithmetic.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Spark's ``date_format``, ``date_trunc``
and ``unix_micros`` convert them through the session time zone, which shifts values in a
daylight-saving gap by an hour. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
THIRTY_DAYS = timedelta(days=30)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A naive ``datetime`` is treated as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    seconds, micros = divmod(duration // MICROSECOND, 1_000_000)
    return f"{seconds}.{micros:06d} seconds"


def fixed_window(
    timestamp: ColumnOrName, window_size: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the half-open window ``(start, end)`` containing ``timestamp``, aligned to the Unix epoch.

    Spark drops rows with a null timestamp from any step that uses this expression. If ``slide``
    is set, it also duplicates each row for every sliding window that contains it.
    """
    if window_size <= timedelta(0):
        raise ValueError(f"a window must have a positive length, not {window_size}")
    return F.window(
        timestamp,
        format_duration(window_size),
        format_duration(window_size if slide is None else slide),
    )


def window_start(timestamp: ColumnOrName, window_size: timedelta) -> Column:
    """Return the start of ``fixed_window``, aliased as ``window_start``."""
    return fixed_window(timestamp, window_size)["start"].alias("window_start")


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = MICROSECOND
) -> Column:
    """Return the time from ``start`` to ``end`` in the given ``unit``, rounded down."""
    micros = F.call_function(
        "div", as_column(end) - as_column(start), F.lit(MICROSECOND)
    )
    if unit == MICROSECOND:
        return micros
    unit_micros = F.lit(unit // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


def since_epoch(timestamp: ColumnOrName, unit: timedelta = MICROSECOND) -> Column:
    """Convert ``timestamp`` to Unix epoch time in the given ``unit``, rounded down."""
    return elapsed(timestamp_literal(EPOCH), timestamp, unit)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of ``since_epoch``."""
    return timestamp_literal(EPOCH) + F.lit(MICROSECOND) * as_column(micros)


def to_zoned(timestamp: ColumnOrName) -> Column:
    """Return the same instant as a zoned ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(since_epoch(timestamp))


def from_zoned(timestamp: ColumnOrName) -> Column:
    """Convert a zoned ``timestamp`` to ``timestamp_ntz`` in UTC. Inverse of ``to_zoned``."""
    return from_epoch_micros(F.unix_micros(timestamp))


def format_datetime(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_date_hour(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH``."""
    return F.substring_index(as_column(timestamp).cast("string"), ":", 1)


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format as ``HH:mm:ss.SSS``, truncated to milliseconds."""
    time_text = F.substring_index(as_column(timestamp).cast("string"), " ", -1)
    return F.rpad(
        F.when(time_text.contains("."), time_text).otherwise(
            F.concat(time_text, F.lit("."))
        ),
        12,
        "0",
    )
