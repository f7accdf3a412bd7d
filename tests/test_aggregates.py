from collections import defaultdict
from datetime import datetime
from statistics import mean

import pytest
from pyspark.errors import PySparkException

from tallyline.functions.times import DAY, EPOCH
from tallyline.operators.aggregates import latest_per_key, sum_per_key, windowed_mean
from tests.made_up import MAX_INT64
from tests.support import assert_rows, make_df, rows


def test_sum_allows_intermediate_totals_beyond_int64(spark):
    df = make_df(
        spark,
        [("k", value) for value in (MAX_INT64, MAX_INT64, -MAX_INT64, -MAX_INT64, 5)],
        "k string, v long",
    )
    assert rows(sum_per_key(df.coalesce(1), ["k"], "v")) == [("k", 5)]


@pytest.mark.parametrize("ansi", [True, False])
def test_sum_raises_when_result_overflows_int64(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        sum_per_key(
            make_df(session, [("k", MAX_INT64), ("k", 1)], "k string, v long"),
            ["k"],
            "v",
        ).collect()


def test_latest_per_key_uses_given_ordering_columns(spark):
    data = [("k", 1, 9, "newest"), ("k", 2, 5, None), (None, 3, 1, "x")]
    df = make_df(spark, data, "k string, seq int, t int, v string")
    assert rows(latest_per_key(df, ["k"], ["seq"])) == [
        (None, 3, 1, "x"),
        ("k", 2, 5, None),
    ]
    assert rows(latest_per_key(df, ["k"], ["t"])) == [
        (None, 3, 1, "x"),
        ("k", 1, 9, "newest"),
    ]


def test_windowed_mean_is_independent_of_row_order_and_partitioning(spark):
    data = [
        ("k", datetime(2024, 1, 1, hour), value)
        for hour, value in enumerate([2**60, 1, -(2**60), 9])
    ]
    for input_rows, n_partitions in ((data, 1), (data[::-1], 1), (data, 4)):
        df = make_df(spark, input_rows, "k string, t timestamp_ntz, v long").coalesce(
            n_partitions
        )
        midnight = datetime(2024, 1, 1)
        assert rows(windowed_mean(df, ["k"], "t", "v", DAY)) == [
            ("k", midnight, 2.5, 4, midnight)
        ]


def test_windowed_mean_supports_duration_not_divisible_by_slide(spark):
    values_by_day = {day: day * day for day in range(-9, 12)}
    windows = defaultdict(list)
    for start in range(-18, 12, 3):
        for day in set(range(start, start + 7)) & set(values_by_day):
            windows[EPOCH + start * DAY].append(values_by_day[day])
    df = make_df(
        spark,
        [("k", EPOCH + day * DAY, value) for day, value in values_by_day.items()],
        "k string, t timestamp_ntz, v int",
    )
    expected = [
        ("k", start, float(mean(window_values)), len(window_values))
        for start, window_values in windows.items()
    ]
    assert_rows(
        windowed_mean(df, ["k"], "t", "v", 7 * DAY, 3 * DAY).drop("first_event_time"),
        expected,
    )
