"""Data quality queries for the feed: out-of-order and late readings, conflicts, outliers and description changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.inventory import feed
from tallyline.inventory.items import write_description_history
from tallyline.inventory.parsing import parse_readings
from tallyline.plans import sql
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import LINE_ORDER, read_table


def out_of_order_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quantity and number of out-of-order readings per item and 30-day window."""
    return feed.out_of_order_mean(read_table(spark, data_dir, "stock_readings"))


OUT_OF_ORDER_MEAN_SQL = f"""
WITH {sql.USABLE_CTE}, arrivals AS (
    SELECT *, {sql.window_start("event_time")} AS window_start,
           max(event_time) OVER (
               PARTITION BY item_id, window_start ORDER BY received_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_before
    FROM usable
)
SELECT item_id, window_start, {sql.MEAN_QTY} AS mean_qty, count(*) AS n_readings,
       min(event_time) AS first_event_time, count(*) FILTER (newest_before > event_time) AS n_out_of_order
FROM arrivals
GROUP BY ALL
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by received date, counting readings that arrive after their window ends."""
    return feed.profile_arrival_delays(read_table(spark, data_dir, "stock_readings"))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH delays AS (
    SELECT DISTINCT reading_id, event_time, received_at,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM stock_readings
)
SELECT received_at::DATE AS received_date, count(*) AS n_readings,
       count(*) FILTER (event_time IS NULL) AS n_untimed, count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (received_at >= {sql.window_start("event_time")} + INTERVAL 30 DAY) AS n_after_window,
       quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM delays
GROUP BY ALL
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting quantities for the same item and event time."""
    return feed.find_conflicting_readings(read_table(spark, data_dir, "stock_readings"))


CONFLICTING_READINGS_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, event_time, count(DISTINCT reading_id) AS n_readings, min(qty) AS min_qty,
       max(qty) AS max_qty, last(qty ORDER BY received_at, reading_id) AS last_qty
FROM usable
GROUP BY item_id, event_time
HAVING min_qty < max_qty
"""


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than six median absolute deviations (MAD) from their item's median quantity."""
    return feed.find_quantity_outliers(read_table(spark, data_dir, "stock_readings"))


QUANTITY_OUTLIERS_SQL = f"""
WITH {sql.USABLE_CTE}, centred AS (
    SELECT *, quantile_disc(qty, 0.5) OVER (PARTITION BY item_id) AS median_qty,
           abs(qty::HUGEINT - median_qty) AS distance
    FROM (SELECT DISTINCT * FROM usable)
)
SELECT reading_id, item_id, event_time, qty, median_qty,
       (quantile_disc(distance, 0.5) OVER (PARTITION BY item_id))::BIGINT AS median_deviation
FROM centred
QUALIFY distance > 6 * greatest(median_deviation::HUGEINT, 1)
"""


def item_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each item's description history with validity intervals (SCD Type 2)."""
    return write_description_history(
        read_table(spark, data_dir, "stock_readings"), scratch_folder(spark, "names")
    )


ITEM_DESCRIPTION_HISTORY_SQL = f"""
WITH named AS (
    SELECT DISTINCT *, {sql.normalize_text("description")} AS name
    FROM stock_readings
    WHERE item_id IS NOT NULL AND event_time IS NOT NULL AND name <> ''
), changes AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY item_id ORDER BY {sql.EVENT_ORDER}) AS is_new
    FROM named
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY item_id ORDER BY {sql.EVENT_ORDER}) AS version_no
    FROM changes
)
SELECT item_id, version_no, any_value(description) FILTER (is_new) AS description, min(event_time) AS valid_from,
       lead(valid_from) OVER (PARTITION BY item_id ORDER BY version_no) AS valid_to, count(*) AS n_readings
FROM numbered
GROUP BY item_id, version_no
"""


def feed_stock_at_report_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quantity in the raw reports to the feed's stock level as of its event time."""
    readings_df = parse_readings(read_table(spark, data_dir, "report_lines"))
    reported_df = readings_df.select(
        *LINE_ORDER, "item_id", "event_time", readings_df["qty"].alias("reported_qty")
    )
    return feed.join_feed_stock_as_of(
        reported_df, read_table(spark, data_dir, "stock_readings"), LINE_ORDER
    )


FEED_STOCK_AT_REPORT_TIME_SQL = f"""
WITH {sql.REPORTS_CTE}, {sql.USABLE_CTE}, feed AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY item_id, event_time ORDER BY {sql.NEWEST_FIRST}) = 1
)
SELECT file_id, line_no, readings.item_id, readings.event_time, readings.qty AS reported_qty,
       feed.reading_id AS feed_reading_id, feed.event_time AS feed_event_time, feed.qty AS feed_qty
FROM readings ASOF LEFT JOIN feed ON readings.item_id = feed.item_id AND readings.event_time >= feed.event_time
"""
