"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyline.operators.sketches import frequent_values
from tallyline.plans import estimates, sql
from tallyline.plans.words import WORD_COUNT_SQL
from tallyline.sources.tables import read_table
from tallyline.text.hourly import estimate_vocabulary, vocabulary_sketches
from tests.support import rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


def assert_percentile(value, percentile, sorted_values):
    rank = percentile / 100 * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) <= rank + tolerance
        and bisect_right(sorted_values, value) >= rank - tolerance
    )


def assert_frequent(estimated, exact, share):
    total = sum(exact.values())
    assert {value for value, count in exact.items() if count >= share * total} <= {
        row[0] for row in estimated
    }
    for value, count, reported_total in estimated:
        assert reported_total == total
        assert exact[value] >= share * total / 2
        assert abs(count - exact[value]) <= share * total / 4


def test_distinct_items(spark, tables):
    statement = f"""
        WITH {sql.REPORTS_CTE}
        SELECT {sql.window_start("event_time")}, count(*), count(DISTINCT item_id) FROM readings GROUP BY ALL
    """
    assert_distinct_counts(
        rows(estimates.approx_distinct_items(spark, tables)),
        rows(run_sql(tables, statement)),
    )


def test_vocabulary(spark, tables):
    statement = f"""
        WITH {sql.windowed_word_counts_cte("1 HOUR")}, labelled AS (
            SELECT *, unnest([strftime(window_start, '%Y-%m-%d %H'), window_start::DATE::TEXT, 'all']) AS label
            FROM counts
        )
        SELECT label, sum(word_count)::BIGINT, count(DISTINCT word) FROM labelled GROUP BY ALL
    """
    exact = rows(run_sql(tables, statement))
    assert_distinct_counts(rows(estimates.approx_vocabulary(spark, tables)), exact)

    lines = read_table(spark, tables, "timed_lines")
    is_even = F.col("message_id") % 2 == 0
    combined_sketches = vocabulary_sketches(lines.filter(is_even)).union(
        vocabulary_sketches(lines.filter(~is_even))
    )
    assert_distinct_counts(rows(estimate_vocabulary(combined_sketches)), exact)


def test_line_length_percentiles(spark, tables):
    lengths = [
        length
        for (length,) in rows(run_sql(tables, "SELECT strlen(line) FROM prose_lines"))
    ]
    estimated = rows(estimates.approx_line_length_quantiles(spark, tables))
    assert [percentile for percentile, _ in estimated] == [5, 25, 50, 75, 95, 99]
    for percentile, length in estimated:
        assert_percentile(length, percentile, lengths)


def test_delay_percentiles(spark, tables):
    statement = f"""
        SELECT {sql.window_start("event_time")}, list(floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6))
        FROM stock_readings WHERE event_time IS NOT NULL GROUP BY ALL
    """
    delays = {
        start: sorted(values) for start, values in rows(run_sql(tables, statement))
    }
    estimated = rows(estimates.approx_delay_quantiles(spark, tables))
    assert [row[:3] for row in estimated] == [
        (start, p, len(values))
        for start, values in delays.items()
        for p in (50, 90, 95, 99)
    ]
    for start, percentile, _, delay in estimated:
        assert_percentile(delay, percentile, delays[start])


def test_frequent_words(spark, tables):
    exact = dict(rows(run_sql(tables, WORD_COUNT_SQL)))
    assert_frequent(
        rows(estimates.approx_frequent_words(spark, tables)), exact, share=0.001
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 2000, -1)
        .when(row_id % 100 == 0, -2)
        .when(row_id % 250 == 1, -3)
        .otherwise(row_id)
    )
    df = spark.range(200_000, numPartitions=16).select(
        F.when(row_id % 4 == 3, -4).otherwise(value).alias("value")
    )
    assert_frequent(
        rows(frequent_values(df, "value", 0.007)),
        dict(rows(df.groupBy("value").count())),
        share=0.007,
    )
