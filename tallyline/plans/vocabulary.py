"""Vocabulary statistics for a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.word_counts import write_word_index
from tallyline.plans import sql
from tallyline.plans.words import TOKENIZE_SQL, WORD_COUNT_SQL
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table
from tallyline.text import vocabulary


def _read_prose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prose_lines")


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of occurrences at each rank."""
    return vocabulary.frequency_ranks(_read_prose_lines(spark, data_dir))


WORD_FREQUENCY_RANKS_SQL = f"""
SELECT *, row_number() OVER ranking AS word_rank,
       sum(word_count) OVER ranking / sum(word_count) OVER () AS cumulative_share
FROM ({WORD_COUNT_SQL})
WINDOW ranking AS (ORDER BY word_count DESC, word)
"""


def small_word_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word length distribution and the small-word count at each length threshold."""
    return vocabulary.word_lengths(_read_prose_lines(spark, data_dir))


SMALL_WORD_LIMITS_SQL = f"""
SELECT *, (sum(n_words) OVER (ORDER BY word_length) - n_words)::BIGINT AS small_words
FROM (
    SELECT length(word)::INTEGER AS word_length, count(*) AS n_words, count(DISTINCT word) AS n_distinct
    FROM ({TOKENIZE_SQL}) GROUP BY word_length
)
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of word occurrences as a table and return it."""
    return write_word_index(
        _read_prose_lines(spark, data_dir), scratch_folder(spark, "word-index")
    )


WORD_INDEX_SQL = f"""
SELECT word, text_id, count(*) AS word_count, count(DISTINCT line_no) AS n_lines,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM ({TOKENIZE_SQL})
GROUP BY word, text_id
"""


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and compute the conditional probability of the second word given the first."""
    return vocabulary.word_pairs(_read_prose_lines(spark, data_dir))


WORD_PAIR_COUNT_SQL = f"""
WITH pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT {sql.WORDS} AS words FROM prose_lines)
)
SELECT first_word, second_word, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
FROM pairs
GROUP BY first_word, second_word
"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words in each text by TF-IDF score."""
    return vocabulary.distinctive_words(_read_prose_lines(spark, data_dir))


DISTINCTIVE_WORDS_SQL = f"""
WITH scored AS (
    SELECT text_id, word, count(*) AS word_count,
           count(*) * ln((SELECT count(DISTINCT text_id) FROM prose_lines) / count(*) OVER (PARTITION BY word))
               AS score
    FROM ({TOKENIZE_SQL}) GROUP BY text_id, word
)
SELECT text_id,
       row_number() OVER (PARTITION BY text_id ORDER BY round(score, 6) DESC, word)::INTEGER AS word_rank,
       word, word_count, score
FROM scored
QUALIFY word_rank <= 10
"""


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ``documents`` per language, ignoring ASCII case."""
    return vocabulary.caseless_word_counts(
        read_table(spark, data_dir, "documents"), by=["lang"]
    )


WORD_COUNT_BY_LANGUAGE_SQL = """
SELECT lang, lower(written) AS word, count(*) AS word_count, count(DISTINCT doc_id) AS n_documents
FROM (SELECT *, unnest(regexp_extract_all(text, '[a-zA-Z]+(''[a-zA-Z])?', 0)) AS written FROM documents)
GROUP BY ALL
"""
