"""Stock level and movement queries over the readings feed and raw reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyline.inventory import movements, stock
from tallyline.inventory.parsing import parse_readings
from tallyline.plans import sql
from tallyline.sources.tables import LINE_ORDER, read_table

MID_YEAR = datetime(2024, 7, 1)
YEAR_END = datetime(2025, 1, 1)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_readings")


def _read_reported_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, data_dir, "report_lines"))


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock reading for each item by event time."""
    latest_df = stock.get_current_stock(_read_feed(spark, data_dir))
    return latest_df.select("item_id", "reading_id", "event_time", "description", "qty")


LATEST_BY_EVENT_TIME_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, reading_id, event_time, description, qty
FROM usable
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's stock as of ``MID_YEAR``, with and without readings received after that time."""
    return stock.stock_as_of(_read_feed(spark, data_dir), MID_YEAR)


STOCK_AS_OF_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, last(qty ORDER BY {sql.EVENT_ORDER}) AS qty, max(event_time) AS counted_at,
       last(qty ORDER BY {sql.EVENT_ORDER}) FILTER (received_at <= '{MID_YEAR}') AS known_qty,
       max(event_time) FILTER (received_at <= '{MID_YEAR}') AS known_counted_at
FROM usable
WHERE event_time <= '{MID_YEAR}'
GROUP BY item_id
"""


def daily_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total end-of-day stock, forward-filling each reading for up to 30 days."""
    return stock.compute_daily_stock_on_hand(_read_feed(spark, data_dir))


DAILY_STOCK_ON_HAND_SQL = f"""
WITH {sql.USABLE_CTE}, standing AS (
    SELECT event_time::DATE + days_later::INTEGER AS stock_date, qty
    FROM (SELECT *, unnest(range(30)) AS days_later FROM usable)
    QUALIFY row_number() OVER (PARTITION BY item_id, stock_date ORDER BY {sql.NEWEST_FIRST}) = 1
)
SELECT stock_date, count(*) AS n_items, sum(qty)::BIGINT AS total_qty,
       count(*) FILTER (qty <= 0) AS n_out_of_stock
FROM standing
GROUP BY stock_date
"""


def stale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that were never counted, or last counted more than 30 days before ``YEAR_END``."""
    return stock.stale_items(
        _read_feed(spark, data_dir),
        read_table(spark, data_dir, "stock_register"),
        YEAR_END,
    )


STALE_ITEMS_SQL = f"""
WITH {sql.USABLE_CTE}, counted AS (SELECT item_id, max(event_time) AS newest FROM usable GROUP BY item_id)
SELECT item_id, greatest(newest, counted_at) AS last_counted_at,
       stock_register.item_id IS NOT NULL AS in_register
FROM stock_register FULL JOIN counted USING (item_id)
WHERE last_counted_at IS NULL OR last_counted_at < TIMESTAMP '{YEAR_END}' - INTERVAL 30 DAY
"""


def window_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's opening, closing, minimum and maximum reported stock per 30-day window."""
    return stock.summarize_stock_per_window(
        _read_reported_readings(spark, data_dir), LINE_ORDER
    )


WINDOW_STOCK_SUMMARY_SQL = f"""
WITH {sql.REPORTS_CTE}, summary AS (
    SELECT item_id, {sql.window_start("event_time")} AS window_start,
           first(qty ORDER BY event_time, file_id, line_no) AS opening_qty,
           last(qty ORDER BY event_time, file_id, line_no) AS closing_qty,
           min(qty) AS min_qty, max(qty) AS max_qty, count(*) AS n_readings
    FROM readings GROUP BY ALL
)
SELECT this.*, this.closing_qty - earlier.closing_qty AS closing_change
FROM summary AS this
LEFT JOIN summary AS earlier
    ON earlier.item_id = this.item_id AND earlier.window_start + INTERVAL 30 DAY = this.window_start
"""


def calendar_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean reported stock per calendar month."""
    return stock.compute_calendar_month_means(_read_reported_readings(spark, data_dir))


CALENDAR_MONTH_MEAN_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT item_id, date_trunc('month', event_time)::DATE AS month_start, {sql.MEAN_QTY} AS mean_qty,
       count(*) AS n_readings
FROM readings
GROUP BY ALL
"""


def sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean stock over 30-day sliding windows with a 10-day slide."""
    return stock.compute_window_means(
        _read_feed(spark, data_dir), slide=timedelta(days=10)
    ).drop("first_event_time")


SLIDING_MEAN_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id, {sql.window_start("event_time", "10 DAY")} - to_days(days_back) AS window_start,
       {sql.MEAN_QTY} AS mean_qty, count(*) AS n_readings
FROM (SELECT *, unnest([0, 10, 20]) AS days_back FROM usable)
GROUP BY ALL
"""


def top_items_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by mean stock in each 30-day window."""
    return stock.top_items_per_window(_read_feed(spark, data_dir))


TOP_ITEMS_PER_WINDOW_SQL = f"""
WITH {sql.USABLE_CTE}, means AS (
    SELECT {sql.window_start("event_time")} AS window_start, item_id, {sql.MEAN_QTY} AS mean_qty,
           count(*) AS n_readings
    FROM usable GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY mean_qty DESC, item_id)::INTEGER AS item_rank,
       item_id, mean_qty, n_readings
FROM means
QUALIFY item_rank <= 10
"""


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean stock per 30-day window, weighted by how long each reading was in effect."""
    return movements.compute_time_weighted_means(_read_feed(spark, data_dir))


TIME_WEIGHTED_MEAN_SQL = f"""
WITH {sql.USABLE_CTE}, holds AS (
    SELECT item_id, qty, event_time,
           least(lead(event_time) OVER (PARTITION BY item_id ORDER BY {sql.EVENT_ORDER}),
                 event_time + INTERVAL 30 DAY) AS held_until
    FROM usable
), parts AS (
    SELECT item_id, qty, {sql.window_start("event_time")} + to_days(days_later) AS window_start,
           epoch_us(least(held_until, window_start + INTERVAL 30 DAY))
               - epoch_us(greatest(event_time, window_start)) AS micros
    FROM (SELECT *, unnest([0, 30]) AS days_later FROM holds)
)
SELECT item_id, window_start, sum(qty::HUGEINT * micros)::DOUBLE / sum(micros) AS mean_qty,
       sum(micros) / 1e6 AS held_seconds
FROM parts
WHERE micros > 0
GROUP BY ALL
"""


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound and outbound units per item and 30-day window."""
    return movements.compute_stock_movements(_read_feed(spark, data_dir))


STOCK_MOVEMENTS_SQL = f"""
WITH {sql.USABLE_CTE}, steps AS (
    SELECT *, qty::HUGEINT - lag(qty) OVER (PARTITION BY item_id ORDER BY {sql.EVENT_ORDER}) AS change
    FROM usable
)
SELECT item_id, {sql.window_start("event_time")} AS window_start,
       sum(greatest(change, 0))::BIGINT AS units_in, sum(greatest(-change, 0))::BIGINT AS units_out,
       count(*) FILTER (change > 0) AS n_rises
FROM steps
GROUP BY ALL
"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each item was out of stock."""
    return movements.stockout_spells(_read_feed(spark, data_dir))


STOCKOUT_SPELLS_SQL = f"""
WITH {sql.USABLE_CTE}, runs AS (
    SELECT *, count(*) FILTER (qty > 0) OVER history AS run, lead(event_time) OVER history AS next_time
    FROM (SELECT DISTINCT * FROM usable)
    WINDOW history AS (PARTITION BY item_id ORDER BY {sql.EVENT_ORDER})
)
SELECT item_id, first(reading_id ORDER BY {sql.EVENT_ORDER}) AS first_reading_id,
       min(event_time) AS started_at, last(next_time ORDER BY {sql.EVENT_ORDER}) AS ended_at,
       count(*) AS n_readings
FROM runs
WHERE qty <= 0
GROUP BY item_id, run
"""
