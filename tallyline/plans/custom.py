"""Examples of running user-defined Python code: a UDF, a UDTF, a processor and two reducers."""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.words import WORD_PATTERN
from tallyline.inventory.feed import EVENT_ORDER, filter_valid_readings
from tallyline.operators import folds
from tallyline.operators.custom import Processor, flat_map_rows, map_rows, process_rows
from tallyline.plans import sql
from tallyline.sources.tables import read_table


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading using a Python UDF that formats nulls as empty strings."""

    def format_label(
        item_id: str | None, description: str | None, qty: int | None
    ) -> str:
        return f"{item_id or ''}: {description or ''}|{'' if qty is None else qty}"

    readings_df = read_table(spark, data_dir, "stock_readings")
    labelled_df = map_rows(
        readings_df, format_label, ["item_id", "description", "qty"], "label", "string"
    )
    return labelled_df.select("reading_id", "label")


UDF_MAP_SQL = "SELECT reading_id, concat(item_id, ': ', description, '|', qty) AS label FROM stock_readings"


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into numbered words using a Python UDTF, keeping the message ID and event time."""
    word_regex = re.compile(WORD_PATTERN)

    def enumerate_words(line: str | None) -> Iterator[tuple[int, str]]:
        for word_no, match in enumerate(word_regex.finditer(line or ""), start=1):
            yield word_no, match[0]

    lines_df = read_table(spark, data_dir, "timed_lines")
    return flat_map_rows(
        lines_df,
        enumerate_words,
        ["line"],
        "word_no int, word string",
        ["message_id", "event_time"],
    )


UDTF_FLAT_MAP_SQL = f"""
SELECT message_id, event_time, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
FROM (SELECT *, {sql.WORDS} AS words FROM timed_lines)
"""


class SmallWordCounter(Processor):
    """Count each line's words and those shorter than ``limit``, skipping lines with no words."""

    def __init__(self, pattern: str, limit: int):
        self.pattern = pattern
        self.limit = limit
        self._word: re.Pattern | None = None

    def setup(self) -> None:
        self._word = re.compile(self.pattern)

    def process(self, line: str | None) -> Iterator[tuple[int, int]]:
        lengths = [len(match[0]) for match in self._word.finditer(line or "")]
        if lengths:
            yield len(lengths), sum(length < self.limit for length in lengths)

    def teardown(self) -> None:
        self._word = None


def configured_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each prose line's words, and those shorter than six characters, using a ``Processor``."""
    lines_df = read_table(spark, data_dir, "prose_lines")
    counter = SmallWordCounter(WORD_PATTERN, limit=6)
    return process_rows(
        lines_df,
        counter,
        ["line"],
        "n_words bigint, small_words bigint",
        ["text_id", "line_no"],
    )


CONFIGURED_PROCESSOR_SQL = f"""
SELECT text_id, line_no, len({sql.WORDS}) AS n_words, {sql.small_words(6)} AS small_words
FROM prose_lines
WHERE n_words > 0
"""


def combine_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's pack size as the greatest common divisor of its non-negative quantities."""
    valid_df = read_table(spark, data_dir, "stock_readings").filter(
        F.isnotnull("item_id") & (F.col("qty") >= 0)
    )
    return folds.combine_per_key(valid_df, ["item_id"], "qty", math.gcd)


COMBINE_PER_KEY_SQL = """
SELECT item_id, list_reduce(list(qty), lambda a, b: gcd(a, b)) AS combined
FROM stock_readings
WHERE item_id IS NOT NULL AND qty >= 0
GROUP BY item_id
"""


def combine_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's exponentially smoothed stock level over its full history in event-time order."""
    readings_df = filter_valid_readings(read_table(spark, data_dir, "stock_readings"))
    smoothed_df = folds.fold_in_order(
        readings_df.withColumn("qty", F.col("qty").cast("double")),
        ["item_id"],
        EVENT_ORDER,
        "qty",
        lambda acc, qty: 0.9 * acc + 0.1 * qty,
    )
    return smoothed_df.withColumnRenamed("n_values", "n_readings")


COMBINE_IN_ORDER_SQL = f"""
WITH {sql.USABLE_CTE}
SELECT item_id,
       list_reduce(list(qty::DOUBLE ORDER BY {sql.EVENT_ORDER}), lambda a, b: 0.9 * a + 0.1 * b) AS combined,
       count(*) AS n_readings
FROM usable
GROUP BY item_id
"""
