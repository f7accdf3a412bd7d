from pyspark.sql import functions as F

from tallyline.functions.words import is_blank, extract_words
from tallyline.operators.metrics import Metrics, observe
from tallyline.operators.words import (
    count_words,
    count_words_observed,
    measure_text,
    text_metrics,
)
from tests.made_up import EDGE_CASE_PROSE
from tests.support import make_df, physical_plan, rows


def test_extract_words_tokenizes_edge_cases(spark):
    line = F.lit("we'll don't O'Neil it’s café The the a1b")
    expected = [
        "we'l",
        "l",
        "don't",
        "O",
        "Neil",
        "it",
        "s",
        "caf",
        "The",
        "the",
        "a",
        "b",
    ]
    assert spark.range(1).select(extract_words(line)).first()[0] == expected


def test_is_blank_matches_only_empty_or_whitespace_lines(spark):
    blank = ["", "\t", " ", "\u0085", " ", " "]
    non_blank = ["\u200b", "\x1c", "\ufeff", " x"]
    assert rows(
        make_df(spark, zip(blank + non_blank), "line string").filter(is_blank("line"))
    ) == sorted(zip(blank))


def test_text_metrics_use_byte_lengths_and_exclusive_small_word_limit(spark):
    lines_df = make_df(spark, zip(["", "né four fives", "it's"]), "line string")
    actual = measure_text(lines_df, text_metrics(small_word_limit=5)).first().asDict()
    expected_byte_stats = {
        "count_bytes": 3,
        "sum_bytes": 18,
        "min_bytes": 0,
        "max_bytes": 14,
    }
    assert actual == {"blank_lines": 1, "small_words": 3} | expected_byte_stats


def test_count_words_observed_returns_counts_and_custom_metrics_in_one_pass(spark):
    lines_df = make_df(spark, zip([*EDGE_CASE_PROSE, None]), "line string")
    metrics = Metrics(
        counters={
            "capitalized_lines": F.col("line").rlike("[A-Z]"),
            "echoes": F.col("word") == "echo",
        },
        distributions={"letters": F.length("word")},
    )
    counts_df, observation = count_words_observed(lines_df, metrics)
    assert rows(counts_df) == rows(count_words(lines_df))
    assert observation.get == measure_text(lines_df, metrics).first().asDict()
    assert (
        observation.get.items()
        >= {
            "capitalized_lines": 1,
            "echoes": 3,
            "min_letters": 1,
            "max_letters": 7,
        }.items()
    )


def test_metrics_are_observed_after_the_last_shuffle(spark):
    counts_df, _ = count_words_observed(
        make_df(spark, zip(EDGE_CASE_PROSE), "line string"), text_metrics(9)
    )
    last_stage, _, earlier_stages = physical_plan(counts_df).partition("Exchange")
    assert "CollectMetrics" in last_stage and "CollectMetrics" not in earlier_stages


def test_observe_collects_metrics_on_any_dataframe(spark):
    observed_df, observation = observe(
        spark.range(10), Metrics({"even": F.col("id") % 2 == 0}, {"id": F.col("id")})
    )
    assert len(observed_df.collect()) == 10
    assert observation.get == {
        "even": 5,
        "count_id": 10,
        "sum_id": 45,
        "min_id": 0,
        "max_id": 9,
    }
