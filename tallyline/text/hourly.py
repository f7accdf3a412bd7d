"""Word usage over time. Input rows have ``event_time`` and ``line``; late data is never dropped.

Window functions here run on one row per word and hour, or one row per hour, so their partition
sizes are bounded by the time range of the data.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.reports import format_windowed_count_line
from tallyline.functions.times import HOUR, SECOND, format_date_hour
from tallyline.functions.words import extract_words
from tallyline.operators.aggregates import top_per_group
from tallyline.operators.history import max_before, scan_history
from tallyline.operators.sketches import distinct_sketch
from tallyline.operators.windows import tumbling_window
from tallyline.operators.words import count_words, tokenize


def windowed_word_counts(lines: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Return each word's count and earliest event time per window, for batch or streaming input."""
    return count_words(
        tumbling_window(lines, size), by=["window_start"], time="event_time"
    )


def with_report_line(counts: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Add a formatted report line to each row of ``windowed_word_counts``."""
    return counts.select(
        "*",
        format_windowed_count_line(
            "word", "word_count", "first_event_time", "window_start", size
        ),
    )


def top_words(
    lines: DataFrame, min_length: int, limit: int = 10, size: timedelta = HOUR
) -> DataFrame:
    """Return each window's most frequent words of at least ``min_length`` characters."""
    counts = windowed_word_counts(lines, size).filter(F.length("word") >= min_length)
    top_df = top_per_group(
        counts, ["window_start"], [F.desc("word_count"), "word"], limit, "word_rank"
    )
    return top_df.select("window_start", "word_rank", "word", "word_count")


def trending_words(
    lines: DataFrame, limit: int = 10, size: timedelta = HOUR
) -> DataFrame:
    """Return each window's top words by ``growth``, defined as count / (previous window's count + 1)."""
    word_window = Window.partitionBy("word").orderBy("window_start")
    is_consecutive = F.lag("window_start").over(word_window) + F.lit(size) == F.col(
        "window_start"
    )
    growth_df = (
        windowed_word_counts(lines, size)
        .withColumn(
            "previous_count",
            F.when(is_consecutive, F.lag("word_count").over(word_window)).otherwise(0),
        )
        .withColumn("growth", F.col("word_count") / (F.col("previous_count") + 1))
    )
    top_df = top_per_group(
        growth_df,
        ["window_start"],
        [F.desc("growth"), F.desc("word_count"), "word"],
        limit,
        "word_rank",
    )
    return top_df.select(
        "window_start", "word_rank", "word", "word_count", "previous_count", "growth"
    )


def vocabulary_growth(lines: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Return exact total, distinct and new word counts per window, with the cumulative vocabulary size."""
    first_window = F.min("window_start").over(Window.partitionBy("word"))
    return (
        windowed_word_counts(lines, size)
        .withColumn("is_new", F.col("window_start") == first_window)
        .groupBy("window_start")
        .agg(
            F.sum("word_count").alias("n_words"),
            F.count("*").alias("n_distinct"),
            F.count_if("is_new").alias("n_new"),
        )
        .withColumn(
            "vocabulary_size", F.sum("n_new").over(Window.orderBy("window_start"))
        )
    )


def late_line_losses(
    lines: DataFrame,
    arrival: Sequence[str],
    waits: Sequence[timedelta],
    size: timedelta = HOUR,
) -> DataFrame:
    """Return an upper bound on the lines and words a stream would drop for each watermark delay in ``waits``.

    A line is late if an earlier arrival has an event time at least the delay past the end of the
    line's window. The ``arrival`` columns define the arrival order.
    """
    line_word_counts = tumbling_window(lines.filter(F.isnotnull("line")), size).select(
        *arrival,
        "event_time",
        "window_end",
        F.array_size(extract_words("line")).alias("n_words")
    )
    history_df = scan_history(
        line_word_counts, [], arrival, newest=max_before("event_time")
    )

    def weighted_sum(value: Column) -> Column:
        return F.coalesce(F.sum(value * F.col("copies")), F.lit(0))

    def build_loss_metrics(delay: timedelta) -> Column:
        is_late = F.col("newest") - F.col("window_end") >= F.lit(delay)
        return F.struct(
            F.lit(delay // SECOND).cast("long").alias("wait_seconds"),
            weighted_sum(F.when(is_late, 1)).alias("late_lines"),
            weighted_sum(F.when(is_late, F.col("n_words"))).alias("late_words"),
            weighted_sum(F.lit(1)).alias("n_lines"),
            weighted_sum(F.col("n_words")).alias("n_words"),
        )

    return history_df.agg(
        F.array(*map(build_loss_metrics, waits)).alias("losses")
    ).select(F.inline("losses"))


def vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return one row of at most 16 KB per hour, with ``n_words`` and an HLL ``sketch`` of the distinct words."""
    return (
        tokenize(tumbling_window(lines, HOUR))
        .groupBy("window_start")
        .agg(F.count("*").alias("n_words"), distinct_sketch("word").alias("sketch"))
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per hour, per day and overall (``all``) using only ``vocabulary_sketches``.

    Sketches of the same hour from different runs merge correctly.
    """
    agg_exprs = [
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    ]
    labels = F.array(
        format_date_hour("window_start"), F.to_date("window_start").cast("string")
    )
    period_totals = (
        sketches.withColumn("window_label", F.explode(labels))
        .groupBy("window_label")
        .agg(*agg_exprs)
    )
    return period_totals.unionByName(
        sketches.agg(F.lit("all").alias("window_label"), *agg_exprs)
    )
