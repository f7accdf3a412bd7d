"""Queries that apply the generic event-time and per-key operators to typed tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR, THIRTY_DAYS
from tallyline.inventory.feed import RECEIPT_ORDER, filter_valid_readings
from tallyline.inventory.stock import compute_window_means
from tallyline.operators import aggregates, folds, windows
from tallyline.plans import sql
from tallyline.sources.tables import read_table

SPREAD_BASE = datetime(2024, 1, 1, 0, 30)
SPREAD_SEED = 42


def windowed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean shipped quantity of each part per 30-day window."""
    shipments_df = read_table(spark, data_dir, "lineitem")
    means_df = aggregates.windowed_mean(
        shipments_df, ["l_partkey"], "l_shipdate", "l_quantity", THIRTY_DAYS
    )
    return means_df.select(
        F.col("l_partkey").alias("item_id"),
        "window_start",
        (F.col("window_start") + F.lit(THIRTY_DAYS)).alias("window_end"),
        F.col("mean").alias("mean_qty"),
        F.col("n_values").alias("n_readings"),
        "first_event_time",
    )


WINDOWED_MEAN_SQL = f"""
SELECT l_partkey AS item_id, {sql.window_start("l_shipdate")} AS window_start,
       window_start + INTERVAL 30 DAY AS window_end, avg(l_quantity) AS mean_qty,
       count(*) AS n_readings, min(l_shipdate) AS first_event_time
FROM lineitem
WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity)
GROUP BY item_id, window_start
"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a non-null event time, adding their 30-day window's bounds and last millisecond."""
    return windows.tumbling_window(
        read_table(spark, data_dir, "stock_readings"), THIRTY_DAYS
    )


TUMBLING_WINDOW_SQL = f"""
SELECT reading_id, event_time, item_id, description, qty, received_at,
       {sql.window_start("event_time")} AS window_start, window_start + INTERVAL 30 DAY AS window_end,
       window_end - INTERVAL 1 MILLISECOND AS window_last
FROM stock_readings
WHERE event_time IS NOT NULL
"""


def window_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped line's event time with its hourly window's bounds and last millisecond."""
    hourly_df = windows.tumbling_window(
        read_table(spark, data_dir, "timed_lines"), HOUR
    )
    return hourly_df.select("message_id", "event_time", *windows.WINDOW_COLUMNS)


WINDOW_METADATA_SQL = """
SELECT message_id, event_time, date_trunc('hour', event_time) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, window_end - INTERVAL 1 MILLISECOND AS window_last
FROM timed_lines
WHERE event_time IS NOT NULL
"""


def merge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 30-day means without window columns, distinguished only by first event time."""
    return windows.merge_windows(
        compute_window_means(read_table(spark, data_dir, "stock_readings"))
    )


MERGE_WINDOWS_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, {sql.MEAN_QTY} AS mean_qty, count(*) AS n_readings, min(event_time) AS first_event_time
FROM usable
GROUP BY item_id, {sql.window_start("event_time")}
"""


def spread_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prose line a reproducible random event time in the two hours starting at ``SPREAD_BASE``."""
    lines_df = read_table(spark, data_dir, "prose_lines")
    return windows.assign_random_event_time(
        lines_df, ["text_id", "line_no"], SPREAD_BASE, 2 * HOUR, SPREAD_SEED
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading for each item by arrival time, regardless of event time."""
    valid_df = filter_valid_readings(read_table(spark, data_dir, "stock_readings"))
    return aggregates.latest_per_key(
        valid_df.select("item_id", *RECEIPT_ORDER, "qty"), ["item_id"], RECEIPT_ORDER
    )


LATEST_PER_KEY_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, received_at, reading_id, qty
FROM usable
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at DESC, reading_id DESC) = 1
"""


def sum_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantities of each item's valid readings."""
    valid_df = filter_valid_readings(read_table(spark, data_dir, "stock_readings"))
    return aggregates.sum_per_key(valid_df, ["item_id"], "qty")


SUM_PER_KEY_SQL = f"WITH {sql.USABLE_CTE} SELECT item_id, sum(qty)::BIGINT AS total FROM usable GROUP BY item_id"


def pairwise_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise mean of each item's readings per 30-day window, in arrival order."""
    df = windows.tumbling_window(
        filter_valid_readings(read_table(spark, data_dir, "stock_readings")),
        THIRTY_DAYS,
    )
    return folds.pairwise_mean(
        df, ["item_id", "window_start"], RECEIPT_ORDER, "qty", n_readings=F.count("*")
    )


PAIRWISE_MEAN_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, {sql.window_start("event_time")} AS window_start,
       {sql.pairwise_mean("received_at, reading_id")} AS mean, count(*) AS n_readings
FROM usable
GROUP BY item_id, window_start
"""
