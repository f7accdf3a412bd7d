"""Word counts and line metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import DAY
from tallyline.jobs.word_counts import SMALL_WORD_LIMIT, write_word_counts
from tallyline.operators import words
from tallyline.operators.windows import tumbling_window
from tallyline.plans import sql
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table
from tallyline.text import hourly

WAITS_IN_MINUTES = (0, 5, 15, 60, 180, 720, 1440)

_LINE_SIZES = ("sum_bytes", "min_bytes", "max_bytes")


def _read_prose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prose_lines")


def _read_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_lines")


def _line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_prose_lines(spark, data_dir).agg(*words.line_metrics().aggregates())


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize ``prose_lines`` into one row per word, with its text ID and line number."""
    return words.tokenize(_read_prose_lines(spark, data_dir))


TOKENIZE_SQL = f"SELECT text_id, line_no, unnest({sql.WORDS}) AS word FROM prose_lines"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in ``prose_lines``."""
    return words.count_words(_read_prose_lines(spark, data_dir))


WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS word_count FROM ({TOKENIZE_SQL}) GROUP BY word"
)


def blank_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty or whitespace-only lines in ``prose_lines``."""
    return _line_metrics(spark, data_dir).select("blank_lines")


BLANK_LINE_COUNT_SQL = (
    f"SELECT count(*) AS blank_lines FROM prose_lines WHERE {sql.IS_BLANK}"
)


def small_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in ``prose_lines`` that are shorter than ``SMALL_WORD_LIMIT``."""
    return words.measure_text(
        _read_prose_lines(spark, data_dir), words.text_metrics(SMALL_WORD_LIMIT)
    ).select("small_words")


SMALL_WORD_COUNT_SQL = f"""
SELECT count(*) AS small_words FROM ({TOKENIZE_SQL}) WHERE length(word) < {SMALL_WORD_LIMIT}
"""


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, minimum and maximum of prose line lengths in bytes."""
    return _line_metrics(spark, data_dir).select(
        F.col("count_bytes").alias("n_lines"), *_LINE_SIZES
    )


LINE_LENGTH_STATS_SQL = """
SELECT count(*) AS n_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS sum_bytes,
       min(strlen(line)) AS min_bytes, max(strlen(line)) AS max_bytes
FROM prose_lines
"""


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, blank-line, word and small-word counts and line length statistics for each text."""
    metrics = words.text_metrics(SMALL_WORD_LIMIT).with_counters(
        n_words=F.isnotnull("word")
    )
    return words.measure_text(
        _read_prose_lines(spark, data_dir), metrics, by=["text_id"]
    ).select(
        "text_id",
        F.col("count_bytes").alias("n_lines"),
        "blank_lines",
        "n_words",
        "small_words",
        *_LINE_SIZES,
    )


TEXT_PROFILE_SQL = f"""
SELECT text_id, n_lines, blank_lines, n_words, small_words, sum_bytes, min_bytes, max_bytes
FROM (
    SELECT text_id, sum(len({sql.WORDS}))::BIGINT AS n_words, {sql.line_metrics(SMALL_WORD_LIMIT)}
    FROM prose_lines GROUP BY text_id
)
"""


def observe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts for ``prose_lines`` and return the metrics observed during the run."""
    output_path = scratch_folder(spark, "word-counts")
    result = write_word_counts(
        _read_prose_lines(spark, data_dir),
        output_path,
        words.text_metrics(SMALL_WORD_LIMIT),
    )
    metric_cols = (
        F.lit(value).cast("long").alias(name) for name, value in result.metrics.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(*metric_cols)
        .withColumnRenamed("count_bytes", "n_lines")
    )


OBSERVE_METRICS_SQL = f"SELECT {sql.line_metrics(SMALL_WORD_LIMIT)} FROM prose_lines"


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ``timed_lines`` per hourly event-time window and add a formatted report line to each row."""
    return hourly.with_report_line(
        hourly.windowed_word_counts(_read_timed_lines(spark, data_dir))
    )


WINDOWED_WORD_COUNT_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 HOUR")}
SELECT *, {sql.windowed_count_line("1 HOUR")} AS report_line FROM counts
"""


def composite_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same word count transform to ``timed_lines`` globally and per day, and union the results."""
    lines_df = _read_timed_lines(spark, data_dir)
    overall_df = lines_df.transform(words.count_words)
    daily_df = lines_df.transform(tumbling_window, DAY).transform(
        words.count_words, by=["window_start"]
    )
    return overall_df.select(
        F.lit("all").alias("window_label"), "word", "word_count"
    ).union(
        daily_df.select(F.to_date("window_start").cast("string"), "word", "word_count")
    )


COMPOSITE_TRANSFORM_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 DAY")}
SELECT strftime(window_start, '%Y-%m-%d') AS window_label, word, word_count FROM counts
UNION ALL
SELECT 'all', word, count(*) FROM (SELECT unnest({sql.WORDS}) AS word FROM timed_lines) GROUP BY word
"""


def top_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's ten most frequent words of six or more characters."""
    return hourly.top_words(_read_timed_lines(spark, data_dir), min_length=6)


TOP_WORDS_PER_HOUR_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 HOUR")}
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY word_count DESC, word)::INTEGER AS word_rank,
       word, word_count
FROM counts
WHERE length(word) >= 6
QUALIFY word_rank <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten words by hour-over-hour growth in frequency."""
    return hourly.trending_words(_read_timed_lines(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 HOUR")}, grown AS (
    SELECT this.window_start, this.word, this.word_count, coalesce(earlier.word_count, 0) AS previous_count,
           this.word_count / (previous_count + 1) AS growth
    FROM counts AS this
    LEFT JOIN counts AS earlier
        ON earlier.word = this.word AND earlier.window_start + INTERVAL 1 HOUR = this.window_start
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY growth DESC, word_count DESC, word)::INTEGER
           AS word_rank,
       word, word_count, previous_count, growth
FROM grown
QUALIFY word_rank <= 10
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly total, distinct and new word counts and the cumulative vocabulary size."""
    return hourly.vocabulary_growth(_read_timed_lines(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH {sql.windowed_word_counts_cte("1 HOUR")}, hours AS (
    SELECT window_start, sum(word_count)::BIGINT AS n_words, count(*) AS n_distinct,
           count(*) FILTER (window_start = first_hour) AS n_new
    FROM (SELECT *, min(window_start) OVER (PARTITION BY word) AS first_hour FROM counts)
    GROUP BY window_start
)
SELECT *, (sum(n_new) OVER (ORDER BY window_start))::BIGINT AS vocabulary_size FROM hours
"""


def late_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and words that hourly windows would drop as late, for watermark delays from zero to one day."""
    delays = [timedelta(minutes=minutes) for minutes in WAITS_IN_MINUTES]
    return hourly.late_line_losses(
        _read_timed_lines(spark, data_dir), ["received_at", "message_id"], delays
    )


LATE_LINE_LOSSES_SQL = f"""
WITH seen AS (
    SELECT len({sql.WORDS}) AS words, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
           max(event_time) OVER (ORDER BY received_at, message_id) AS newest
    FROM timed_lines WHERE event_time IS NOT NULL AND line IS NOT NULL
)
SELECT 60 * wait::BIGINT AS wait_seconds, counts.*
FROM unnest({list(WAITS_IN_MINUTES)}) AS waits(wait), LATERAL (
    SELECT count(*) FILTER (is_late) AS late_lines, coalesce(sum(words) FILTER (is_late), 0)::BIGINT AS late_words,
           count(*) AS n_lines, coalesce(sum(words), 0)::BIGINT AS n_words
    FROM (SELECT words, newest >= window_end + to_minutes(wait) AS is_late FROM seen)
) AS counts
"""
