"""Queries that apply the report formats and the text sink directly to stored lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.reports import format_count_line
from tallyline.functions.times import DAY
from tallyline.inventory import reports
from tallyline.inventory.parsing import parse_records
from tallyline.operators.words import count_words
from tallyline.plans import sql
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import LINE_ORDER, read_table
from tallyline.sources.text import read_written_lines, write_lines
from tallyline.text.hourly import windowed_word_counts, with_report_line


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "report_lines"))


def report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record as ``ITEM: field|field|...``."""
    return reports.keyed_report(_read_records(spark, data_dir))


REPORT_RECORDS_SQL = f"WITH {sql.REPORTS_CTE} SELECT item_id, {sql.RECORD_LINE} AS report_line FROM records"


def report_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record with a valid timestamp as ``ITEM: field|field|... (time)``."""
    return reports.event_time_report(_read_records(spark, data_dir))


REPORT_EVENT_TIME_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT item_id, event_time, {sql.RECORD_LINE} || {sql.time_suffix("event_time")} AS report_line
FROM records
WHERE event_time IS NOT NULL
"""


def report_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each item's latest quantity by arrival order as ``ITEM,quantity``."""
    return reports.latest_report(_read_records(spark, data_dir), LINE_ORDER)


REPORT_KEY_VALUE_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT item_id, qty, item_id || ',' || qty AS report_line
FROM records
WHERE qty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_id DESC, line_no DESC) = 1
"""


def report_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each item's mean quantity per 30-day window as ``ITEM: mean (first event time)``."""
    return reports.windowed_mean_report(_read_records(spark, data_dir))


REPORT_MEAN_SQL = f"""
WITH {sql.REPORTS_CTE}, means AS (
    SELECT item_id, {sql.window_start("event_time")} AS window_start, {sql.MEAN_QTY} AS mean_qty,
           min(event_time) AS first_event_time
    FROM readings GROUP BY ALL
)
SELECT *, {sql.mean_line("mean_qty")} AS report_line FROM means
"""


def report_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the prose corpus and format each as ``word: count``."""
    return count_words(read_table(spark, data_dir, "prose_lines")).select(
        "*", format_count_line("word", "word_count")
    )


REPORT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS word_count, word || ': ' || count(*) AS report_line
FROM (SELECT unnest({sql.WORDS}) AS word FROM prose_lines)
GROUP BY word
"""


def report_windowed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format daily word counts from ``timed_lines`` with their first event time and window bounds."""
    return with_report_line(
        windowed_word_counts(read_table(spark, data_dir, "timed_lines"), DAY), DAY
    )


REPORT_WINDOWED_COUNT_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 DAY")}
SELECT *, {sql.windowed_count_line("1 DAY")} AS report_line FROM counts
"""


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prose lines to text files and read them back."""
    output_dir = scratch_folder(spark, "text")
    write_lines(read_table(spark, data_dir, "prose_lines"), output_dir)
    return read_written_lines(spark, output_dir)


TEXT_SINK_SQL = "SELECT line FROM prose_lines"
