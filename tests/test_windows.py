from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tallyline.functions.times import HOUR, MILLISECOND, THIRTY_DAYS
from tallyline.operators.windows import (
    merge_windows,
    assign_random_event_time,
    tumbling_window,
)
from tallyline.plans import windows as plans
from tallyline.sources.tables import read_table
from tests.support import make_df, rows

BASE = datetime(2024, 3, 10, 1, 30)


def test_windows_are_half_open_and_epoch_aligned(spark):
    window_starts = {
        datetime(1969, 12, 31, 23): datetime(1969, 12, 2),
        datetime(2024, 1, 17, 23, 59, 59, 999_999): datetime(2023, 12, 19),
        datetime(2024, 1, 18): datetime(2024, 1, 18),
    }
    events = make_df(spark, zip([*window_starts, None]), "event_time timestamp_ntz")
    windowed = tumbling_window(events, THIRTY_DAYS)
    assert rows(windowed) == [
        (time, start, start + THIRTY_DAYS, start + THIRTY_DAYS - MILLISECOND)
        for time, start in window_starts.items()
    ]
    assert rows(merge_windows(windowed)) == list(zip(window_starts))


def test_tumbling_window_supports_fractional_seconds_and_preserves_columns(spark):
    schema = "at timestamp_ntz, window string, tags map<string, int>"
    df = make_df(
        spark, [(datetime(1970, 1, 1, 0, 0, 2), "of a house", {"a": 1})], schema
    )
    row = tumbling_window(df, timedelta(seconds=1.5), "at").first()
    assert (row.window, row.tags, row.window_end) == (
        "of a house",
        {"a": 1},
        datetime(1970, 1, 1, 0, 0, 3),
    )


def test_tumbling_window_rejects_zero_duration(spark):
    with pytest.raises(ValueError, match="positive length"):
        tumbling_window(spark.range(1), timedelta(0))


def test_random_event_times_are_uniform_with_millisecond_precision(
    spark, medium_tables
):
    result = plans.spread_event_time(spark, medium_tables)
    assert rows(result.drop("event_time")) == rows(
        read_table(spark, medium_tables, "prose_lines")
    )
    offsets = [row[-1] - plans.SPREAD_BASE for row in rows(result)]
    assert all(offset % MILLISECOND == timedelta(0) for offset in offsets)
    normalized_offsets = np.array([offset / (2 * HOUR) for offset in offsets])
    tolerance = 3 / np.sqrt(len(normalized_offsets))
    assert 0 <= normalized_offsets.min() <= normalized_offsets.max() < 1
    assert (
        np.abs(
            np.sort(normalized_offsets) - np.linspace(0, 1, len(normalized_offsets))
        ).max()
        < tolerance
    )
    assert (
        abs(np.corrcoef(normalized_offsets[:-1], normalized_offsets[1:])[0, 1])
        < tolerance
    )


def test_random_event_times_are_deterministic_per_seed_and_key(spark):
    def generate_times(df, base=BASE, seed=1):
        return rows(assign_random_event_time(df, ["id"], base, HOUR, seed))

    ids = spark.range(500)
    tz_aware_base = (BASE + HOUR).replace(tzinfo=timezone(HOUR))
    assert (
        generate_times(ids)
        == generate_times(ids.repartition(7))
        == generate_times(ids, base=tz_aware_base)
    )
    assert not set(generate_times(ids)) & set(generate_times(ids, seed=2))
