"""Streaming queries that process all available feed data and write to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.times import HOUR
from tallyline.operators.words import text_metrics
from tallyline.plans import sql
from tallyline.plans.stock import LATEST_BY_EVENT_TIME_SQL
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import stream_table
from tallyline.streaming import inventory, words


def stream_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings stream into the current stock table and return the table."""
    folder = scratch_folder(spark, "current-stock")
    inventory.start_current_stock(
        stream_table(spark, data_dir, "stock_readings"), folder
    ).awaitTermination()
    return inventory.read_current_stock(spark, folder)


STREAM_LATEST_PER_KEY_SQL = (
    f"SELECT item_id, reading_id, event_time, qty FROM ({LATEST_BY_EVENT_TIME_SQL})"
)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings stream and return the stored readings."""
    folder = scratch_folder(spark, "distinct-readings")
    inventory.start_distinct_readings(
        stream_table(spark, data_dir, "stock_readings"), folder
    ).awaitTermination()
    return inventory.read_distinct_readings(spark, folder)


STREAM_DISTINCT_READINGS_SQL = """
SELECT DISTINCT reading_id, event_time, item_id, description, qty, received_at FROM stock_readings
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly word counts over the ``timed_lines`` stream, including all late data."""
    folder = scratch_folder(spark, "hourly-counts")
    words.start_windowed_counts(
        stream_table(spark, data_dir, "timed_lines"), folder
    ).awaitTermination()
    return words.read_windowed_counts(spark, folder)


STREAM_WORD_COUNT_SQL = (
    f"WITH {sql.windowed_word_counts_cte('1 HOUR')} SELECT * FROM counts"
)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for the hourly windows finalized under a one-hour watermark delay.

    Files are read in bounded micro-batches, oldest first, so their modification times must match arrival order.
    """
    folder = scratch_folder(spark, "closed-hours")
    words.start_closed_windows(
        stream_table(spark, data_dir, "timed_lines"), folder, wait=HOUR
    ).awaitTermination()
    return words.read_closed_windows(spark, folder)


STREAM_CLOSED_HOURS_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 HOUR")}
SELECT window_start, word, word_count
FROM counts
WHERE window_start + INTERVAL 2 HOUR <= (SELECT max(event_time) FROM timed_lines WHERE line IS NOT NULL)
"""


def stream_text_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming word count over ``timed_lines`` and aggregate its metrics across micro-batches."""
    folder = scratch_folder(spark, "measured-counts")
    metrics = text_metrics(small_word_limit=6)
    words.start_measured_counts(
        stream_table(spark, data_dir, "timed_lines"), folder, metrics
    ).awaitTermination()
    totals_df = words.read_batch_metrics(spark, folder).agg(*metrics.totals())
    return totals_df.withColumnRenamed("count_bytes", "n_lines")


STREAM_TEXT_METRICS_SQL = f"SELECT {sql.line_metrics(6)} FROM timed_lines"
