"""Word count jobs that read text files, write a text report and collect metrics on the input lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyline.functions.columns import ColumnOrName
from tallyline.functions.reports import format_count_line
from tallyline.functions.times import HOUR
from tallyline.operators.metrics import Metrics
from tallyline.operators.windows import (
    merge_windows,
    assign_random_event_time,
    tumbling_window,
)
from tallyline.operators.words import count_words_observed, text_metrics
from tallyline.sources.numbered import read_numbered_lines
from tallyline.sources.outputs import Output, validate_outputs
from tallyline.sources.scratch import store
from tallyline.sources.text import relative_file_path, read_lines, write_lines
from tallyline.text.hourly import with_report_line
from tallyline.text.vocabulary import word_index

logger = logging.getLogger(__name__)

# Default length thresholds (exclusive) for small words in the non-windowed and windowed jobs.
SMALL_WORD_LIMIT = 9
WINDOWED_SMALL_WORD_LIMIT = 6


@dataclass(frozen=True)
class WordCountResult:
    """The typed rows of a written report and the input metrics observed during the same run."""

    rows: DataFrame
    metrics: dict[str, int | None]


def run_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    small_word_limit: int = SMALL_WORD_LIMIT,
    *,
    single_file: bool = False,
    rows_path: str | None = None,
) -> WordCountResult:
    """Count every word in the files at ``input_path`` and write ``word: count`` lines.

    Metrics are defined by ``text_metrics``; small words are still included in the counts. With
    ``rows_path``, the typed rows are persisted there as Parquet.
    """
    validate_outputs(
        spark, [Output(output_path, is_file=single_file), rows_path], input_path
    )
    lines = read_lines(spark, input_path)
    metrics = text_metrics(small_word_limit)
    return write_word_counts(
        lines, output_path, metrics, single_file=single_file, rows_path=rows_path
    )


def write_word_counts(
    lines: DataFrame,
    output_path: str,
    metrics: Metrics,
    *,
    single_file: bool = False,
    rows_path: str | None = None,
) -> WordCountResult:
    """Like ``run_word_count``, but take a DataFrame of lines and custom metrics."""
    counts, observation = count_words_observed(lines, metrics)
    report_df = counts.select("*", format_count_line("word", "word_count"))
    return _write_with_metrics(
        report_df, observation, output_path, single_file, rows_path
    )


def run_windowed_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    base_time: datetime | None = None,
    seed: int = 0,
    *,
    span: timedelta = 2 * HOUR,
    small_word_limit: int = WINDOWED_SMALL_WORD_LIMIT,
    identity: Sequence[ColumnOrName] = (),
    single_file: bool = False,
    rows_path: str | None = None,
) -> WordCountResult:
    """Assign each line a random event time within ``span`` of ``base_time`` and count words per hour.

    All windows are written to one report. ``base_time`` defaults to now. A line's random offset depends
    only on the seed and on ``identity``, key columns derived from ``file_path`` and ``line_no``. The
    default key is the file path relative to the input's non-glob prefix, plus the line number, so each
    line is sampled independently and moving the input does not change the result.
    """
    validate_outputs(
        spark, [Output(output_path, is_file=single_file), rows_path], input_path
    )
    timestamped = assign_random_event_time(
        read_numbered_lines(spark, input_path),
        identity or [relative_file_path(spark, input_path), "line_no"],
        base_time or datetime.now(UTC),
        span,
        seed,
    )
    counts, observation = count_words_observed(
        tumbling_window(timestamped, HOUR),
        text_metrics(small_word_limit),
        by=["window_start"],
        time="event_time",
    )
    return _write_with_metrics(
        with_report_line(counts), observation, output_path, single_file, rows_path
    )


def write_word_index(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the ``word_index`` of ``lines`` as Parquet and return it.

    Each file is sorted by word so that lookups can use min/max statistics to skip most of the data.
    """
    validate_outputs(lines.sparkSession, [output_path])
    return store(word_index(lines).sortWithinPartitions("word", "text_id"), output_path)


def _write_with_metrics(
    report_df: DataFrame,
    observation: Observation,
    output_path: str,
    single_file: bool,
    rows_path: str | None,
) -> WordCountResult:
    if rows_path is not None:
        report_df = store(report_df, rows_path)
    write_lines(
        merge_windows(report_df), output_path, "report_line", single_file=single_file
    )
    metrics = observation.get
    logger.info("wrote word counts to %s: %s", output_path, metrics)
    return WordCountResult(report_df, metrics)
