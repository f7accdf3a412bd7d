"""Streaming queries over incoming report files (``stream_lines``) and the stock readings feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.times import THIRTY_DAYS
from tallyline.inventory.feed import select_core_readings
from tallyline.inventory.parsing import parse_readings
from tallyline.inventory.stock import get_current_stock, compute_window_means
from tallyline.jobs import loading
from tallyline.operators.batches import deduplicate_within_batches
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.numbered import number_lines
from tallyline.sources.paths import join_path, make_folder
from tallyline.sources.scratch import cached, scratch_scope
from tallyline.sources.tables import SCHEMAS
from tallyline.sources.text import with_scan_id
from tallyline.streaming.runner import (
    read_appended,
    result_path,
    start_appends,
    start_on_small_files,
    start_upserts,
)


def start_window_means(
    lines: DataFrame,
    folder: str,
    size: timedelta = THIRTY_DAYS,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the mean per item and window from a stream of raw reports.

    No watermark is used, because reports can arrive months late and must still update their
    windows. The state holds one sum, count and timestamp per item and window.
    """
    means = compute_window_means(parse_readings(lines), size)
    return start_upserts(means, _means_table(lines.sparkSession, folder), folder, every)


def read_window_means(spark: SparkSession, folder: str) -> DataFrame:
    return _means_table(spark, folder).read()


def start_current_stock(
    feed: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table of the latest reading per item. A late-arriving reading never overwrites a newer one."""
    stock = get_current_stock(select_core_readings(feed)).select(
        "item_id", "reading_id", "event_time", "qty"
    )
    return start_upserts(stock, _stock_table(feed.sparkSession, folder), folder, every)


def read_current_stock(spark: SparkSession, folder: str) -> DataFrame:
    return _stock_table(spark, folder).read()


def start_distinct_readings(
    feed: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamingQuery:
    """Append readings deduplicated by ``reading_id``, no matter how late a duplicate arrives.

    A watermark would let late duplicates through, so the state retains every ID, but no other columns.
    """
    return start_appends(
        deduplicate_within_batches(feed, "reading_id").dropDuplicates(["reading_id"]),
        folder,
        every,
    )


def read_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder, SCHEMAS["stock_readings"])


def start_loading(
    lines: DataFrame, folder: str, *, every: timedelta | None = None
) -> StreamingQuery:
    """Load incoming reports into a typed table and a quarantine table, like ``load_readings``.

    Each micro-batch writes its own partition in both tables and overwrites it on replay.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(with_scan_id(batch_df)) as batch_lines:
            loading.write_load(
                number_lines(batch_lines),
                join_path(result_path(folder), f"batch={batch_id}"),
            )

    make_folder(lines.sparkSession, result_path(folder))
    return start_on_small_files(
        lines.sparkSession, lines.writeStream.foreachBatch(load_batch), folder, every
    )


def read_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return loading.read_loaded_table(spark, result_path(folder))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return loading.read_quarantine(spark, result_path(folder))


def read_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return loading.read_load_summary(spark, result_path(folder))


def _means_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, result_path(folder), ["item_id", "window_start"])


def _stock_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, result_path(folder), ["item_id"])
