"""Test that each fold matches a sequential reduction of the values for each key."""

import random
from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.functions.times import DAY
from tallyline.operators import batches, folds
from tallyline.operators.windows import tumbling_window
from tests.support import make_df, sort_rows, physical_plan, rows

pytestmark = pytest.mark.usefixtures("tiny_blocks")


def make_histories(make_value):
    rng = random.Random(3)
    lengths = {"hot": 150, None: 30, "": 1} | {
        f"cold {number}": number for number in range(1, 7)
    }
    return {
        key: [make_value(rng) for _ in range(length)] for key, length in lengths.items()
    }


def make_shuffled_df(spark, values_by_key, value_type):
    data = [
        (key, position, value)
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    data += [("hot", -1, None), ("only null", 0, None)]
    random.Random(4).shuffle(data)
    return make_df(spark, data, f"key string, place int, value {value_type}")


@pytest.fixture
def relay_passes(monkeypatch):
    calls, original_relay = [], folds._relay
    monkeypatch.setattr(
        folds, "_relay", lambda *args: calls.append(args) or original_relay(*args)
    )
    return calls


def test_combine_per_key(spark):
    histories = make_histories(lambda rng: rng.randrange(2**62))
    combined = folds.combine_per_key(
        make_shuffled_df(spark, histories, "long"), ["key"], "value", lambda a, b: a ^ b
    )
    assert rows(combined) == sort_rows(
        (key, reduce(int.__xor__, values)) for key, values in histories.items()
    )


def test_combine_per_key_and_window(spark):
    data = [
        ("k", datetime(2024, 1, day, hour), text)
        for day, hour, text in ((1, 1, "b"), (1, 2, "c"), (2, 0, "a"))
    ]
    windowed = tumbling_window(
        make_df(spark, data, "key string, event_time timestamp_ntz, value string"), DAY
    )
    combined = folds.combine_per_key(windowed, ["key", "window_start"], "value", max)
    assert rows(combined) == [
        ("k", datetime(2024, 1, 1), "c"),
        ("k", datetime(2024, 1, 2), "a"),
    ]


def test_floating_point_keys_are_rejected(spark):
    with pytest.raises(TypeError, match="floating-point"):
        folds.combine_per_key(
            make_df(spark, [(0.5, 1)], "key double, value int"), ["key"], "value", max
        )


@pytest.mark.usefixtures("tiny_slices")
def test_fold_depending_on_full_history_takes_multiple_bounded_passes(
    spark, monkeypatch, relay_passes
):
    monkeypatch.setattr(folds, "PIECES_PER_PASS", 4)
    histories = make_histories(lambda rng: rng.choice("abcdef"))
    folded = folds.fold_in_order(
        make_shuffled_df(spark, histories, "string"),
        ["key"],
        ["place"],
        "value",
        lambda a, b: a + b,
    )
    assert rows(folded) == sort_rows(
        (key, "".join(values), len(values)) for key, values in histories.items()
    )
    assert len(relay_passes) > 2


@pytest.mark.usefixtures("tiny_slices")
def test_fold_depending_on_recent_values_takes_one_pass(spark, relay_passes):
    def keep_last_two_digits(acc, digit):
        return acc % 10 * 10 + digit

    histories = make_histories(lambda rng: rng.randrange(10))
    folded = folds.fold_in_order(
        make_shuffled_df(spark, histories, "int"),
        ["key"],
        ["place"],
        "value",
        keep_last_two_digits,
    )
    assert rows(folded) == sort_rows(
        (key, reduce(keep_last_two_digits, values), len(values))
        for key, values in histories.items()
    )
    assert len(relay_passes) == 1


def smooth(level, count):
    return 0.9 * level + 0.1 * count


@pytest.mark.usefixtures("tiny_slices")
def test_long_run_of_equal_values_takes_one_pass(spark, relay_passes):
    values = [5.0] + [0.0] * 200
    folded = folds.fold_in_order(
        make_shuffled_df(spark, {"hot": values}, "double"),
        ["key"],
        ["place"],
        "value",
        smooth,
    )
    assert rows(folded) == [("hot", reduce(smooth, values), 201)]
    assert len(relay_passes) == 1


@pytest.mark.usefixtures("tiny_slices")
def test_smoothing_matches_sequential_reduce_exactly(spark):
    histories = make_histories(lambda rng: rng.uniform(-1e6, 1e6))
    folded = folds.fold_in_order(
        make_shuffled_df(spark, histories, "double"),
        ["key"],
        ["place"],
        "value",
        smooth,
    )
    assert rows(folded) == sort_rows(
        (key, reduce(smooth, values), len(values)) for key, values in histories.items()
    )


@pytest.mark.usefixtures("tiny_slices")
def test_materialized_chunk_size_is_bounded(spark, monkeypatch):
    materialized = []
    original_materialize = folds.materialize
    monkeypatch.setattr(
        folds,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    folds.fold_in_order(
        make_shuffled_df(spark, {"hot": range(200)}, "long"),
        ["key"],
        ["place"],
        "value",
        max,
    )
    assert rows(materialized[0].agg(F.max(F.size("rest")))) == [(folds.CHUNK_VALUES,)]


def test_blocks_of_large_values_respect_byte_limit(monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 2000)
    record_batches = [pa.record_batch({"value": ["x" * 1000]})] * 5
    assert [block.num_rows for block in batches.iter_blocks(record_batches, 100)] == [
        2,
        2,
        1,
    ]


def test_pairwise_mean_shuffles_once_without_hot_keys(spark):
    plan = physical_plan(
        folds.pairwise_mean(
            make_shuffled_df(spark, {"a": [1, 2]}, "long"), ["key"], ["place"], "value"
        )
    )
    assert plan.count("Exchange") == 1 and "Window" not in plan


def reference_pairwise_mean(values):
    return float(reduce(lambda a, b: (a + b) / np.float32(2), map(np.float32, values)))


@pytest.fixture(params=[64, 2**16], ids=["some keys hot", "no key hot"])
def either_pairwise_plan(request, monkeypatch):
    monkeypatch.setattr(folds, "HOT_KEY_VALUES", request.param)


@pytest.mark.usefixtures("either_pairwise_plan")
def test_pairwise_mean_weights_later_values_more(spark, relay_passes):
    rng = random.Random(5)
    histories = {
        "up": [10, 20, 60],
        "down": [60, 20, 10],
        "hot": [2**62] + [rng.randrange(999) for _ in range(2000)],
    }
    means = folds.pairwise_mean(
        make_shuffled_df(spark, histories, "long"),
        ["key"],
        ["place"],
        "value",
        n=F.count("*"),
    )
    assert rows(means) == [
        ("down", 25, 3),
        ("hot", reference_pairwise_mean(histories["hot"]), 2001),
        ("up", 37.5, 3),
    ]
    assert not relay_passes


@pytest.mark.usefixtures("either_pairwise_plan")
def test_pairwise_mean_is_exact_when_rounding_depends_on_early_values(spark):
    odd = 2**23 + 1
    histories = {
        "from above": [0, 2**30] + [odd] * 400,
        "from below": [2**30] + [0] * 40 + [odd] * 400,
        "short": [1, 2],
    }
    expected = {
        key: reference_pairwise_mean(values) for key, values in histories.items()
    }
    assert expected["from above"] != expected["from below"]
    assert (
        dict(
            rows(
                folds.pairwise_mean(
                    make_shuffled_df(spark, histories, "long"),
                    ["key"],
                    ["place"],
                    "value",
                )
            )
        )
        == expected
    )
