"""Incremental merge jobs, each starting from an empty table in the shared scratch directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import timestamp_literal
from tallyline.jobs import merges
from tallyline.plans import sql
from tallyline.plans.stock import LATEST_BY_EVENT_TIME_SQL
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table

SECOND_BATCH_FROM = datetime(2024, 10, 1)


def upsert_stock_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each item's latest reading into a stored copy of the stock register."""
    path = scratch_folder(spark, "register")
    merges.initialize_register(read_table(spark, data_dir, "stock_register"), path)
    return merges.upsert_register(read_table(spark, data_dir, "stock_readings"), path)


UPSERT_STOCK_REGISTER_SQL = f"""
WITH changes AS (
    SELECT newest.item_id, newest.description, newest.qty, event_time AS counted_at,
           if(stock_register.item_id IS NULL, 'inserted', 'updated') AS outcome
    FROM ({LATEST_BY_EVENT_TIME_SQL}) AS newest LEFT JOIN stock_register USING (item_id)
    WHERE stock_register.counted_at IS NULL OR stock_register.counted_at < event_time
)
SELECT * FROM changes
UNION ALL
SELECT item_id, description, qty, counted_at, 'kept' FROM stock_register ANTI JOIN changes USING (item_id)
"""


def restate_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings in two batches, split at ``SECOND_BATCH_FROM``, and return the old and new window means."""
    path = scratch_folder(spark, "means")
    readings_df = read_table(spark, data_dir, "stock_readings")
    is_first_batch = F.col("received_at") < timestamp_literal(SECOND_BATCH_FROM)
    merges.merge_window_means(readings_df.filter(is_first_batch), path, batch="first")
    return merges.merge_window_means(
        readings_df.filter(~is_first_batch), path, batch="second"
    ).drop("window_end")


RESTATE_WINDOW_MEANS_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, {sql.window_start("event_time")} AS window_start, {sql.MEAN_QTY} AS mean_qty,
       count(*) AS n_readings, avg(qty) FILTER (received_at < '{SECOND_BATCH_FROM}') AS old_mean_qty,
       count(*) FILTER (received_at >= '{SECOND_BATCH_FROM}') AS n_added
FROM usable
GROUP BY ALL
"""


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word counts from ``timed_lines`` into a stored table, one batch per received date."""
    lines_df = read_table(spark, data_dir, "timed_lines")
    return merges.merge_daily_word_counts(
        lines_df, scratch_folder(spark, "word-counts"), before=date.max
    )


MERGE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS word_count, min(received_at)::DATE AS first_batch, max(received_at)::DATE AS last_batch
FROM (SELECT received_at, unnest({sql.WORDS}) AS word FROM timed_lines)
GROUP BY word
"""
