"""Word counts over a stream of lines."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyline.functions.times import (
    EPOCH,
    HOUR,
    format_duration,
    fixed_window,
    from_zoned,
    to_zoned,
)
from tallyline.operators.metrics import Metrics
from tallyline.operators.words import count_and_measure, count_words
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.scratch import cached
from tallyline.streaming.runner import (
    read_appended,
    result_path,
    start,
    start_appends,
    start_upserts,
)
from tallyline.text.hourly import windowed_word_counts


def start_running_counts(
    lines: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a running count for each word."""
    return start_upserts(
        count_words(lines), _running_table(lines.sparkSession, folder), folder, every
    )


def read_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _running_table(spark, folder).read()


def start_windowed_counts(
    lines: DataFrame,
    folder: str,
    size: timedelta = HOUR,
    *,
    every: timedelta | None = None
) -> StreamingQuery:
    """Maintain word counts per ``event_time`` window, updating past windows when late data arrives.

    Window state is never evicted. For bounded state, use ``start_closed_windows``.
    """
    counts = windowed_word_counts(lines, size)
    return start_upserts(
        counts, _windowed_table(lines.sparkSession, folder), folder, every
    )


def read_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _windowed_table(spark, folder).read()


def start_closed_windows(
    lines: DataFrame,
    folder: str,
    wait: timedelta,
    size: timedelta = HOUR,
    *,
    every: timedelta | None = None
) -> StreamingQuery:
    """Emit each window's final word counts once, then evict its state.

    ``wait`` is the watermark delay: a window closes once any line's ``event_time`` is at least that
    far past its end. Lines that arrive for a closed window may be dropped.
    """
    # Spark's watermark starts at the Unix epoch and would drop events before 1970. Shift event times
    # forward by a whole number of windows to avoid this.
    offset = F.lit(math.ceil((EPOCH - datetime.min) / size) * size)
    windowed_df = (
        lines.filter(F.isnotnull("event_time") & F.isnotnull("line"))
        .select(to_zoned(F.col("event_time") + offset).alias("event_time"), "line")
        .withWatermark("event_time", format_duration(wait))
        .withColumn("window", fixed_window("event_time", size))
    )
    counts = count_words(windowed_df, by=["window"])
    final_counts = counts.select(
        (from_zoned("window.start") - offset).alias("window_start"),
        "word",
        "word_count",
    )
    return start_appends(final_counts, folder, every)


def read_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(
        spark, folder, "window_start timestamp_ntz, word string, word_count bigint"
    )


def start_measured_counts(
    lines: DataFrame, folder: str, metrics: Metrics, *, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a running count for each word and record ``metrics`` for each micro-batch.

    Both are computed in a single pass and written with the batch ID, so replays are idempotent.
    Spark's built-in progress metrics do not survive a restart.
    """
    counts_table = _additive_counts_table(lines.sparkSession, folder)
    metrics_table = _metrics_table(lines.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_and_measure(batch_df, metrics)) as agg_df:
            counts_table.upsert(
                agg_df.filter(F.isnotnull("word")).select("word", "word_count"),
                batch_id,
            )
            batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
            metrics_table.upsert(agg_df.agg(batch_id_col, *metrics.totals()), batch_id)

    counts_table.create(count_words(lines).schema)
    metrics_table.create(
        StructType(
            [StructField(name, LongType()) for name in ("batch_id", *metrics.names())]
        )
    )
    return start(
        lines.sparkSession, lines.writeStream.foreachBatch(upsert_batch), folder, every
    )


def read_measured_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the word counts written by ``start_measured_counts``."""
    return _additive_counts_table(spark, folder).read()


def read_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row of metrics per ``batch_id``. Use ``Metrics.totals`` to aggregate them."""
    return _metrics_table(spark, folder).read()


def _running_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, result_path(folder), ["word"])


def _windowed_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, result_path(folder), ["window_start", "word"])


def _additive_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, result_path(folder), ["word"], [F.sum("word_count").alias("word_count")]
    )


def _metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, result_path(folder, "metrics"), ["batch_id"])
