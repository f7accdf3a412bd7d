"""Test that skew-handling operators match a sequential reference and split hot keys across partitions."""

import random
import re
from collections import Counter, defaultdict
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallyline.operators import joins
from tallyline.operators.as_of import as_of_join
from tallyline.operators.batches import (
    aggregate_ordered_chunks,
    deduplicate_within_batches,
)
from tallyline.operators.history import (
    last_before,
    max_before,
    previous,
    scan_history,
    sum_before,
    sum_over_key,
)
from tallyline.operators.joins import join_summary
from tallyline.operators.quantiles import lower_median
from tests.support import assert_rows, make_df, physical_plan, rows

SCHEMA = "key string, time int, id int, value int, sparse int"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None] * 2 + [f"cold {number}" for number in range(3)]
    return [
        (
            rng.choice(keys),
            rng.randrange(20),
            event_id,
            rng.randrange(99),
            event_id if event_id % 70 == 0 else None,
        )
        for event_id in range(600)
    ] + [("single", 0, 600, 1, None)]


@pytest.fixture
def unmerged_partitions(spark):
    """Return a session with AQE coalescing and auto-broadcast disabled, so skew is visible on small inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def events_with_history(events, backwards):
    """Return (event, preceding events for its key, all events for its key) for each event."""
    histories = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3], reverse=backwards):
        histories[event[0]].append(event)
    return [
        (event, history[:index], history)
        for history in histories.values()
        for index, event in enumerate(history)
    ]


def max_partition_share(df, column):
    """Return the fraction of rows in the largest partition. Selecting ``column`` stops Spark pruning its operator."""
    sizes = Counter(
        df.select(F.spark_partition_id().alias("task"), column)
        .toArrow()["task"]
        .to_pylist()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("sliced", [False, True])
def test_scan_history_matches_reference(spark, request, events, backwards, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
    scanned = scan_history(
        make_df(spark, events, SCHEMA),
        ["key"],
        ["time", "id"],
        backwards=backwards,
        last=last_before("sparse"),
        highest=max_before("value"),
        before=sum_before("value"),
        total=sum_over_key("value"),
    )
    expected = [
        (
            event[2],
            next(
                (other[4] for other in reversed(preceding) if other[4] is not None),
                None,
            ),
            max((other[3] for other in preceding), default=None),
            sum(other[3] for other in preceding),
            sum(other[3] for other in history),
        )
        for event, preceding, history in events_with_history(events, backwards)
    ]
    assert_rows(scanned.select("id", "last", "highest", "before", "total"), expected)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("backwards", [False, True])
def test_previous_row_is_found_across_slice_boundaries(spark, events, backwards):
    scanned = scan_history(
        make_df(spark, events, SCHEMA),
        ["key"],
        ["time", "id"],
        backwards=backwards,
        p=previous("id"),
    )
    expected = [
        (row[2], preceding[-1][2] if preceding else None)
        for row, preceding, _ in events_with_history(events, backwards)
    ]
    assert_rows(scanned.select("id", "p"), expected)


@pytest.mark.parametrize("sliced", [False, True])
def test_scan_history_collapses_duplicates_and_preaggregates_when_sliced(
    spark, request, sliced
):
    if sliced:
        request.getfixturevalue("tiny_slices")
    df = make_df(spark, [(1,), *[(2,)] * 300, (3,), (3,)], "id int")
    scanned = scan_history(df, [], ["id"], before=sum_before("id"))
    assert rows(scanned) == [(1, 1, 0), (2, 300, 1), (3, 2, 601)]
    assert ("partial_count" in physical_plan(scanned)) == sliced


def test_identical_rows_are_split_into_bounded_chunks(spark):
    duplicates = spark.range(80_000, numPartitions=16).select(
        F.lit("hot").alias("key"), (F.col("id") * 0).alias("value")
    )
    chunk_sizes = rows(
        aggregate_ordered_chunks(
            duplicates, ["key"], ["value"], "value", lambda *_: []
        ).select("n_values")
    )
    assert sum(size for (size,) in chunk_sizes) == 80_000
    assert max(chunk_sizes) <= (20_000,)


def test_deduplicates_within_batches_without_shuffle(spark):
    ids = spark.range(3000, numPartitions=2).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("id")
    )
    deduplicated = deduplicate_within_batches(ids, "id")
    assert rows(deduplicated) == [(None,)] * 2 + [
        (number,) for number in range(3000) if number % 3
    ]
    assert "Exchange" not in physical_plan(deduplicated)


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_with_single_timestamp_is_split_across_partitions(
    unmerged_partitions, keys
):
    is_hot = F.col("id") % 2 == 0
    df = unmerged_partitions.range(400_000).select(
        F.when(is_hot, -1).otherwise(F.col("id") % 5001).alias("key"),
        F.when(is_hot, 0).otherwise(F.col("id")).alias("time"),
        "id",
    )
    scanned = scan_history(df, keys, ["time", "id"], before=sum_before("id"))
    assert max_partition_share(scanned, "before") < 0.25
    assert "NestedLoop" not in physical_plan(scanned)


@pytest.mark.parametrize(("sliced", "n_copies"), [(False, 2), (True, 1), (True, 40)])
def test_as_of_join_matches_reference(spark, request, events, sliced, n_copies):
    if sliced:
        request.getfixturevalue("tiny_slices")
    left_rows = [event[:3] for event in events] + [("hot", None, 601)]
    # The right side is sparse, so most slices contain no right-side rows.
    right_rows = [
        ("hot", 3, 1),
        ("hot", 3, 2),
        ("hot", 3, None),
        ("hot", 11, 3),
        ("cold 0", 0, 4),
    ]
    unmatched_rows = [(None, 0, 5), ("hot", None, 6), ("other", 0, 7)]
    left = make_df(
        spark, left_rows[1:] + left_rows[:1] * n_copies, "key string, time int, id int"
    )
    right = make_df(
        spark,
        right_rows * n_copies + unmatched_rows,
        "key string, time int, version int",
    )
    joined = as_of_join(left, right, ["key"], "time", ["id"], ["version"], "found")

    def find_latest_match(key, time):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and time is not None and row[1] <= time
        ]
        return max(
            candidates, key=lambda row: (row[0], row[1] or 0), default=(None, None)
        )

    assert_rows(
        joined.select("id", "found.*"),
        [
            (event_id, *find_latest_match(key, time))
            for key, time, event_id in left_rows
        ],
    )


def test_as_of_join_scans_full_history_only_for_shuffle(spark, monkeypatch):
    ids = spark.range(20_000)
    df = ids.select(F.lit("hot").alias("key"), F.col("id").alias("time"), "id")
    original_count = type(ids).count
    original_sample = type(ids).sample
    inspected_dfs = []
    monkeypatch.setattr(
        type(ids),
        "count",
        lambda self: inspected_dfs.append(self) or original_count(self),
    )
    monkeypatch.setattr(
        type(ids),
        "sample",
        lambda self, **options: inspected_dfs.append(self)
        or original_sample(self, **options),
    )
    joined = as_of_join(df, df, ["key"], "time", ["id"], ["id"], "found")
    assert sum(map(original_count, inspected_dfs)) < 1000
    scan_filters = re.findall(
        r"FileScan .*DataFilters: \[(.*?)]", physical_plan(joined)
    )
    assert sorted("NOT _is_left" in filters for filters in scan_filters) == [
        False,
        True,
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sampling_materialized_history_splits_hot_key(unmerged_partitions, keys):
    df = unmerged_partitions.range(400_000).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )
    scanned = scan_history(df, keys, ["id"], store=True, before=sum_before("id"))
    assert scanned.columns == ["id", "key", "copies", "before"]
    assert max_partition_share(scanned, "before") < 0.25


@pytest.mark.usefixtures("tiny_slices")
def test_lower_median(spark, events):
    histogram = Counter((key, value) for key, _, _, value, _ in events) + Counter(
        [("two", 1), ("two", 8)]
    )
    df = make_df(
        spark,
        [(*entry, n) for entry, n in histogram.items()] + [("two", None, 5)],
        "k string, v int, n long",
    )
    values_by_key = defaultdict(list)
    for key, value in histogram.elements():
        values_by_key[key].append(value)
    assert_rows(
        lower_median(df, ["k"], "v", "n"),
        [
            (key, median_low(values), len(values))
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_join_summary_returns_each_row_once(
    spark, events, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = make_df(spark, events, SCHEMA)
    summary = (
        df.filter(~F.col("key").eqNullSafe("single"))
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"))
    )
    row_counts = Counter(event[0] for event in events if event[0] != "single")
    joined = join_summary(df, summary, ["key"])
    assert_rows(joined, [(*event, row_counts.get(event[0])) for event in events])


def test_join_summary_splits_hot_key_when_too_large_to_broadcast(
    unmerged_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**20)
    df = unmerged_partitions.range(100_000).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )
    summary = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined = join_summary(df, summary, ["key"])
    assert "SortMergeJoin" in physical_plan(joined)
    assert max_partition_share(joined, "n_rows") < 0.25


@pytest.mark.parametrize(("n_values", "is_broadcast"), [(1, True), (100, False)])
def test_nested_values_count_towards_broadcast_limit(
    unmerged_partitions, monkeypatch, n_values, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    ids = unmerged_partitions.range(2)
    right = joins.broadcast_if_small(
        ids.withColumn("nested", F.array_repeat(F.struct(F.lit("text")), n_values))
    )
    assert ("Broadcast" in physical_plan(ids.join(right, "id"))) == is_broadcast
