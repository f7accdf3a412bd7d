"""Tokenization and word counts for batch and streaming DataFrames, with optional windowing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyline.functions.words import WORD_PATTERN, is_blank, extract_words
from tallyline.operators.metrics import Metrics


def tokenize(
    lines: DataFrame, column: str = "line", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Explode each line into one row per ``word``, keeping the other columns."""
    return lines.withColumn("word", F.explode(extract_words(column, pattern))).drop(
        column
    )


def count_words(
    lines: DataFrame, by: Sequence[str] = (), time: str | None = None
) -> DataFrame:
    """Return the ``word_count`` of each ``word`` in ``line``, grouped by ``by`` (e.g. a window).

    If ``time`` is given, also return that column's minimum as ``first_event_time``.
    """
    return tokenize(lines).groupBy(*by, "word").agg(*_word_aggregates(time))


def line_metrics() -> Metrics:
    """Define metrics for the number of blank lines and line length in UTF-8 bytes."""
    return Metrics({"blank_lines": is_blank("line")}, {"bytes": F.octet_length("line")})


def text_metrics(small_word_limit: int) -> Metrics:
    """Extend ``line_metrics`` with a counter for words strictly shorter than ``small_word_limit``."""
    return line_metrics().with_counters(small_words=F.length("word") < small_word_limit)


def measure_text(
    lines: DataFrame, metrics: Metrics, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``metrics`` grouped by the ``by`` columns.

    Each metric reads either ``line`` or ``word`` and covers every line or word exactly once.
    ``word`` is null on line rows, and ``line`` is null on word rows.
    """
    return _words_and_lines(lines).groupBy(*by).agg(*metrics.aggregates())


def count_and_measure(
    lines: DataFrame, metrics: Metrics, by: Sequence[str] = (), time: str | None = None
) -> DataFrame:
    """Compute ``count_words`` and ``measure_text`` in one scan and one shuffle.

    Each word's row holds its partial metrics, and one extra row per group, with a null ``word``,
    holds the line metrics. ``Metrics.totals`` combines them. The metrics are ordinary columns, so
    they stay exact when Spark recomputes tasks. Accumulators upstream of a shuffle would
    double-count the lines processed by a lost executor.
    """
    return (
        _words_and_lines(lines)
        .groupBy(*by, "word")
        .agg(*_word_aggregates(time), *metrics.aggregates())
    )


def count_words_observed(
    lines: DataFrame, metrics: Metrics, by: Sequence[str] = (), time: str | None = None
) -> tuple[DataFrame, Observation]:
    """Return word counts and an ``Observation`` that holds the metrics once the counts are written."""
    observation = Observation()
    observed_df = count_and_measure(lines, metrics, by, time).observe(
        observation, *metrics.totals()
    )
    return (
        observed_df.filter(F.col("word").isNotNull()).drop(*metrics.names()),
        observation,
    )


def count_words_and_rows(
    df: DataFrame, words: Column, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``word_count``, ``n_rows`` (rows containing the word) and ``aggregates`` per group and word.

    Sorting each row's words identifies the first occurrence of each word in that row. This avoids
    the second shuffle that a distinct count would need.
    """
    sorted_words_df = df.withColumn("words", F.sort_array(words))
    is_first_occurrence = ~F.col("word").eqNullSafe(F.get("words", F.col("place") - 1))
    return (
        _explode_words(sorted_words_df)
        .withColumn("is_first", is_first_occurrence)
        .groupBy(*by, "word")
        .agg(
            F.count("*").alias("word_count"),
            F.count_if("is_first").alias("n_rows"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return the ``pair_count`` of each bigram (``first_word``, ``second_word``) within a line.

    ``second_word`` is null for the last word of a line, so every word appears as a ``first_word``.
    """
    return (
        _explode_words(lines.select(extract_words("line").alias("words")))
        .select(
            F.col("word").alias("first_word"),
            F.get("words", F.col("place") + 1).alias("second_word"),
        )
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("pair_count"))
    )


def _words_and_lines(lines: DataFrame) -> DataFrame:
    words_with_sentinel = F.concat(
        extract_words("line"), F.array(F.lit(None).cast("string"))
    )
    tokens_df = lines.withColumn("word", F.explode(words_with_sentinel))
    return tokens_df.withColumn("line", F.when(F.col("word").isNull(), F.col("line")))


def _explode_words(df: DataFrame) -> DataFrame:
    """Outer-explode ``words``, since Catalyst adds a size check to an inner explode that repeats tokenization."""
    return df.select("*", F.posexplode_outer("words").alias("place", "word")).filter(
        F.col("word").isNotNull()
    )


def _word_aggregates(time: str | None) -> list[Column]:
    word_count = F.count("*").alias("word_count")
    return (
        [word_count]
        if time is None
        else [word_count, F.min(time).alias("first_event_time")]
    )
