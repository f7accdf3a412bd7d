"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from tallyline.plans.catalog import QUERIES
from tests.support import physical_plan

QUERIES_BY_SHUFFLE_COUNT = {
    0: "csv_records rejected_lines report_event_time tumbling_window spread_event_time tokenize",
    1: "windowed_mean report_mean report_key_value latest_by_event_time stock_as_of stale_items stock_trend"
    " word_count windowed_word_count text_profile approx_distinct_items sliding_mean",
    2: "top_items_per_window top_words_per_hour window_stock_summary",
}


@pytest.fixture
def plan_of(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: physical_plan(QUERIES[name].run(session, small_tables))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        (name, n)
        for n, names in QUERIES_BY_SHUFFLE_COUNT.items()
        for name in names.split()
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_python_or_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange ") == shuffles
    assert plan.count("FileScan") == (2 if name == "stale_items" else 1)
    assert not re.search("Python|Arrow|Join", plan)


@pytest.mark.parametrize(
    "name",
    ["report_mean", "rejected_lines", "report_file_audit", "word_count_by_language"],
)
def test_lines_are_tokenized_once(plan_of, name):
    assert plan_of(name).count("regexp_extract_all") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = plan_of("stock_as_of").partition("FileScan")[2]
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(qty\).*LessThanOrEqual\(event_time", scan
    )
    assert "description" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "top_items_per_window",
        "top_words_per_hour",
        "trending_words",
        "distinctive_words",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(name))


def test_line_metrics_do_not_tokenize(plan_of):
    assert "regexp_extract_all" not in plan_of("line_length_stats")
