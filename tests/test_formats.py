from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyline.functions import reports
from tallyline.functions.numbers import format_float
from tallyline.functions.times import HOUR, timestamp_literal


def format_floats(spark, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.float32())}))
    return df.select(format_float("value").alias("text")).toArrow()["text"].to_pylist()


def test_format_float_avoids_trailing_decimal_and_scientific_notation(spark):
    values = [45, 22.5, 0, -3, 1 / 3, 1e7, 4006381333931.0, -(2.0**-12), 1e-5, None]
    expected = [
        "45",
        "22.5",
        "0",
        "-3",
        "0.33333334",
        "10000000",
        "4006381400000",
        "-0.00024414062",
        "0.00001",
        None,
    ]
    assert format_floats(spark, values) == expected


def test_format_float_returns_shortest_round_trip_representation(spark):
    exponents = np.concatenate(
        [np.random.default_rng(0).uniform(-149, 63, 20_000), np.arange(-149, 64)]
    )
    values = np.exp2(exponents).astype(np.float32)
    for value, text in zip(values, format_floats(spark, values), strict=True):
        shortest = np.format_float_positional(value, trim="-")
        assert np.float32(text) == value
        assert len(Decimal(text).normalize().as_tuple().digits) == len(
            Decimal(shortest).normalize().as_tuple().digits
        )


def test_report_line_formats(spark):
    key = F.lit("K")
    fields = F.lit(["a|b", "", "c"])
    count = F.lit(-7)
    event_time = timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 999_900))
    window_start = timestamp_literal(datetime(2024, 3, 10, 2))
    pre_epoch = timestamp_literal(datetime(1969, 12, 31, 23))
    lines = spark.range(1).select(
        reports.format_record_line(key, fields),
        reports.format_timestamped_record_line(key, fields, event_time),
        reports.format_key_value_line(F.lit("a,b"), count),
        reports.format_mean_line(key, F.lit(17.0), event_time),
        reports.format_count_line(key, count),
        reports.format_windowed_count_line(key, count, event_time, window_start, HOUR),
        reports.format_windowed_count_line(key, count, pre_epoch, pre_epoch, HOUR),
    )
    assert list(lines.first()) == [
        "K: a|b||c",
        "K: a|b||c (2024-03-10 02:30:05 +0000 UTC)",
        "a,b,-7",
        "K: 17 (2024-03-10 02:30:05 +0000 UTC)",
        "K: -7",
        "02:30:05.999@[1710036000000:1710039600000) 02:59:59.999 K: -7",
        "23:00:00.000@[-3600000:0) 23:59:59.999 K: -7",
    ]
