"""Incremental batch upserts that keep stored tables up to date without reprocessing earlier input."""

from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import safe_divide, widen_to_decimal
from tallyline.functions.times import DAY, THIRTY_DAYS, timestamp_literal
from tallyline.inventory.feed import filter_valid_readings
from tallyline.inventory.stock import get_current_stock
from tallyline.operators.windows import tumbling_window
from tallyline.operators.words import count_words
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.scratch import materialize, scratch_scope

_REGISTER_COLUMNS = ("item_id", "description", "qty", "counted_at")
_WINDOW_KEYS = ["item_id", "window_start", "window_end"]


def initialize_register(opening_stock: DataFrame, path: str) -> None:
    """Create the register at ``path`` from ``opening_stock`` if it does not already exist."""
    table = _register_table(opening_stock.sparkSession, path)
    if not table.exists():
        table.upsert(opening_stock.select(*_REGISTER_COLUMNS))


def upsert_register(feed: DataFrame, path: str) -> DataFrame:
    """Upsert each item's latest reading into the register, unless the stored row is at least as recent.

    Returns the merged register with each row's ``outcome``: ``inserted``, ``updated`` or ``kept``.
    Only changed rows are written, and the operation is idempotent.
    """
    latest = (
        get_current_stock(feed)
        .withColumnRenamed("event_time", "counted_at")
        .select(*_REGISTER_COLUMNS)
    )
    table = _register_table(feed.sparkSession, path)
    table.create(latest.schema)
    existing = table.read().select(
        "item_id",
        F.col("counted_at").alias("old_time"),
        F.lit(True).alias("was_stored"),
    )
    is_newer = F.col("old_time").isNull() | (F.col("old_time") < F.col("counted_at"))
    table.upsert(
        latest.join(existing, "item_id", "left")
        .filter(is_newer)
        .select(*_REGISTER_COLUMNS)
    )

    outcome = (
        F.when(F.col("was_stored").isNull(), "inserted")
        .when(F.col("counted_at").eqNullSafe(F.col("old_time")), "kept")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(existing, "item_id", "left")
        .select(*_REGISTER_COLUMNS, outcome.alias("outcome"))
    )


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored register: ``item_id``, ``description``, ``qty`` and ``counted_at``."""
    return _register_table(spark, path).read()


def merge_window_means(
    feed: DataFrame, path: str, batch: str, size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Merge a named batch of readings, including arbitrarily late data, into the stored means per item and window.

    The table stores exact sums and counts, so the means are independent of batch boundaries. A
    batch whose name is already committed is skipped. Returns the merged means, with ``old_mean_qty``
    and ``n_added`` to show what this call changed.
    """
    table = _sums_table(feed.sparkSession, path)
    sums = (
        tumbling_window(filter_valid_readings(feed), size)
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.sum(widen_to_decimal("qty")).alias("total_qty"),
            F.count("*").alias("n_readings"),
        )
    )
    table.create(sums.schema)
    existing = _compute_means_from_sums(table.read()).withColumnsRenamed(
        {"mean_qty": "old_mean_qty", "n_readings": "old_n"}
    )
    table.upsert(sums, batch)
    n_added = F.col("n_readings") - F.coalesce("old_n", F.lit(0))
    return (
        _compute_means_from_sums(table.read())
        .join(existing, _WINDOW_KEYS, "left")
        .withColumn("n_added", n_added)
        .drop("old_n")
    )


def read_window_means(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ``mean_qty`` and ``n_readings`` per item and window."""
    return _compute_means_from_sums(_sums_table(spark, path).read())


def merge_daily_word_counts(
    lines: DataFrame, path: str, before: date | None = None
) -> DataFrame:
    """Merge the word counts for each ``received_at`` date into a stored table, and return the table.

    Each day is one commit, and committed days are skipped, so an interrupted run resumes where it
    left off. A day is merged only once, so days on or after ``before`` are deferred to a later run.
    The cutoff defaults to the latest day in the input, or today if that is earlier, since that day
    may be incomplete. Pass ``date.max`` if the input is known to be complete.
    """
    table = _words_table(lines.sparkSession, path)
    merged_days = sorted(map(date.fromisoformat, table.batch_names()))
    line_counts = _count_lines_per_day(lines.filter(~_is_received_on(merged_days)))
    before = before or min(
        max([*merged_days, *line_counts], default=date.max), datetime.now(UTC).date()
    )
    pending_days = sorted(day for day in line_counts if day < before)
    word_counts = count_words(
        lines.filter(_is_received_on(pending_days)).withColumn(
            "day", F.to_date("received_at")
        ),
        by=["day"],
    )
    word_counts = word_counts.withColumns(
        {"first_batch": F.col("day"), "last_batch": F.col("day")}
    )
    table.create(word_counts.drop("day").schema)
    with scratch_scope():
        word_counts = materialize(word_counts, partition_by=["day"])
        for day in pending_days:
            table.upsert(
                word_counts.filter(F.col("day") == day.isoformat()).drop("day"),
                day.isoformat(),
                line_counts[day],
            )
    return table.read()


def count_unmerged_lines(lines: DataFrame, path: str) -> dict[date, int]:
    """Count the late-arriving lines for each day that has grown since ``merge_daily_word_counts`` merged it."""
    batch_sizes = _words_table(lines.sparkSession, path).batch_sizes()
    merged_counts = {
        date.fromisoformat(batch_name): n for batch_name, n in batch_sizes.items()
    }
    current_counts = _count_lines_per_day(
        lines.filter(_is_received_on(sorted(merged_counts)))
    )
    return {
        day: n - merged_counts[day]
        for day, n in sorted(current_counts.items())
        if n > merged_counts[day]
    }


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored count of each word, with the first and last day it was seen."""
    return _words_table(spark, path).read()


def _register_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["item_id"])


def _sums_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        _WINDOW_KEYS,
        [F.sum(name).alias(name) for name in ("total_qty", "n_readings")],
    )


def _words_table(spark: SparkSession, path: str) -> KeyedTable:
    agg_funcs = {"word_count": F.sum, "first_batch": F.min, "last_batch": F.max}
    return KeyedTable(
        spark,
        path,
        ["word"],
        [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
    )


def _compute_means_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        *_WINDOW_KEYS,
        safe_divide("total_qty", "n_readings").alias("mean_qty"),
        "n_readings"
    )


def _count_lines_per_day(lines: DataFrame) -> dict[date, int]:
    return dict(
        lines.filter(F.isnotnull("received_at"))
        .groupBy(F.to_date("received_at"))
        .count()
        .collect()
    )


def _start_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time()))


def _is_received_on(sorted_days: list[date]) -> Column:
    """Match ``sorted_days`` using contiguous range predicates, so Parquet statistics can skip whole files."""
    predicate = F.lit(False)
    for _, indexed_days in groupby(
        enumerate(sorted_days), lambda pair: pair[1].toordinal() - pair[0]
    ):
        day_range = [day for _, day in indexed_days]
        predicate |= (F.col("received_at") >= _start_of_day(day_range[0])) & (
            F.col("received_at") < _start_of_day(day_range[-1] + DAY)
        )
    return predicate
