"""Sketch-based approximate queries. Their results have error bounds rather than SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.inventory.feed import estimate_delay_percentiles
from tallyline.inventory.parsing import parse_readings
from tallyline.inventory.stock import estimate_distinct_items_per_window
from tallyline.operators.quantiles import approx_percentiles
from tallyline.operators.sketches import frequent_values
from tallyline.operators.words import tokenize
from tallyline.sources.scratch import scratch_folder, store
from tallyline.sources.tables import read_table
from tallyline.text.hourly import estimate_vocabulary, vocabulary_sketches


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items in the raw reports per 30-day window."""
    return estimate_distinct_items_per_window(
        parse_readings(read_table(spark, data_dir, "report_lines"))
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct words per hour, per day and overall."""
    sketches_df = vocabulary_sketches(read_table(spark, data_dir, "timed_lines"))
    return estimate_vocabulary(
        store(sketches_df, scratch_folder(spark, "vocabulary-sketches"))
    )


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of prose line length in bytes."""
    lines_df = read_table(spark, data_dir, "prose_lines")
    percentiles_df = approx_percentiles(
        lines_df, [], F.octet_length("line").cast("long"), [5, 25, 50, 75, 95, 99]
    )
    return percentiles_df.select("percentile", F.col("value").alias("line_bytes"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the prose, with their estimated counts."""
    frequent_df = frequent_values(
        tokenize(read_table(spark, data_dir, "prose_lines")), "word", share=0.001
    )
    return frequent_df.withColumnRenamed("total", "total_words")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles for the readings in each 30-day window."""
    return estimate_delay_percentiles(
        read_table(spark, data_dir, "stock_readings"), [50, 90, 95, 99]
    )
