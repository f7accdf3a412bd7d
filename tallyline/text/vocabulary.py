"""Vocabulary statistics for a corpus. Input lines have ``text_id``, ``line_no`` and ``line`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.words import ascii_lower, extract_words
from tallyline.operators.aggregates import top_per_group
from tallyline.operators.graph import random_walk_scores
from tallyline.operators.history import scan_history, sum_before
from tallyline.operators.joins import join_summary
from tallyline.operators.words import count_bigrams, count_words, count_words_and_rows
from tallyline.sources.scratch import materialize, materialize_with_metrics


def frequency_ranks(lines: DataFrame) -> DataFrame:
    """Rank words by frequency, breaking ties in byte order, and add the cumulative share of all occurrences."""
    counts, metrics = materialize_with_metrics(
        count_words(lines), words=F.sum("word_count")
    )
    ranked = scan_history(
        counts.withColumn("rarity", -F.col("word_count")),
        [],
        ["rarity", "word"],
        words_before=sum_before(F.lit(1)),
        occurrences_before=sum_before("word_count"),
    )
    cumulative_count = F.col("occurrences_before") + F.col("word_count")
    return ranked.select(
        "word",
        "word_count",
        (F.col("words_before") + 1).alias("word_rank"),
        (cumulative_count / F.lit(metrics["words"])).alias("cumulative_share"),
    )


def word_lengths(lines: DataFrame) -> DataFrame:
    """Count occurrences and distinct words per length, plus occurrences of all shorter words (``small_words``)."""
    # The unpartitioned window is safe: it has one row per length, and n lengths require n * n / 2 letters of text.
    shorter_lengths = Window.orderBy("word_length").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        count_words(lines)
        .groupBy(F.length("word").alias("word_length"))
        .agg(F.sum("word_count").alias("n_words"), F.count("*").alias("n_distinct"))
        .withColumn(
            "small_words", F.coalesce(F.sum("n_words").over(shorter_lengths), F.lit(0))
        )
    )


def word_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with the occurrence count, line count, and first and last line per word and text."""
    index = count_words_and_rows(
        lines,
        extract_words("line"),
        ["text_id"],
        first_line_no=F.min("line_no"),
        last_line_no=F.max("line_no"),
    )
    return index.select(
        "word",
        "text_id",
        "word_count",
        F.col("n_rows").alias("n_lines"),
        "first_line_no",
        "last_line_no",
    )


def caseless_word_counts(
    documents: DataFrame, by: Sequence[str], column: str = "text"
) -> DataFrame:
    """Compute word counts and document frequencies per group of documents, ignoring ASCII case."""
    counts = count_words_and_rows(documents, extract_words(ascii_lower(column)), by)
    return counts.withColumnRenamed("n_rows", "n_documents")


def word_pairs(lines: DataFrame) -> DataFrame:
    """Count bigrams and compute each one's share of the bigrams with the same first word."""
    bigrams = materialize(count_bigrams(lines).filter(F.col("second_word").isNotNull()))
    totals = bigrams.groupBy("first_word").agg(
        F.sum("pair_count").alias("total"), F.count("*").alias("n_rows")
    )
    return join_summary(bigrams, totals, ["first_word"]).select(
        *bigrams.columns, (F.col("pair_count") / F.col("total")).alias("follow_share")
    )


def distinctive_words(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` words of each text by TF-IDF.

    Scores are rounded to six decimals for ranking, so floating-point error in the logarithm does not affect ranks.
    """
    n_texts = lines.agg(F.count_distinct("text_id")).scalar()
    counts = materialize(count_words(lines, by=["text_id"]))
    doc_freqs = counts.groupBy("word").agg(F.count("*").alias("n_rows"))
    scored = join_summary(counts, doc_freqs, ["word"]).withColumn(
        "score", F.col("word_count") * F.log(n_texts / F.col("n_rows"))
    )
    top = top_per_group(
        scored, ["text_id"], [F.round("score", 6).desc(), "word"], limit, "word_rank"
    )
    return top.select("text_id", "word_rank", "word", "word_count", "score")


def word_centrality(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Score words for keyword extraction with a PageRank-style random walk over the bigram graph."""
    edges = count_bigrams(lines).toDF("source", "target", "weight")
    return random_walk_scores(edges, damping, tolerance).withColumnRenamed(
        "node", "word"
    )
