"""Per-item stock trend fitting and next-window forecasting."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import exact_mean, safe_divide, widen_to_decimal
from tallyline.functions.times import (
    DAY,
    MICROSECOND,
    THIRTY_DAYS,
    elapsed,
    timestamp_literal,
    since_epoch,
)
from tallyline.inventory.feed import filter_valid_readings
from tallyline.sources.scratch import materialize

_SLOPE_TOLERANCE = 1e-9

# The forecast pre-aggregates each item's history into panes (sub-windows), six per window.
_PANES_PER_WINDOW = 6
_BACKTEST_WINDOWS = 4
_HALF_LIVES_IN_PANES = (0.5, 1, 2, 4, 8, 16, 32)
_MOMENTUM_FACTORS = (0.0, 0.25, 0.5, 1.0)


def fit_stock_trends(
    feed: DataFrame, max_delay: timedelta = timedelta(days=365)
) -> DataFrame:
    """Fit each item's least-squares ``slope_per_day``, which is null if all its readings share one timestamp.

    Readings received more than ``max_delay`` after their event time are excluded, because they
    come from reset clocks and would dominate the fit.
    """
    slope = F.regr_slope("qty", "micros") * (DAY // MICROSECOND)
    is_flat = (F.min("qty") == F.max("qty")) | (F.abs(slope) < _SLOPE_TOLERANCE)
    return (
        filter_valid_readings(feed)
        .filter(F.col("received_at") <= F.col("event_time") + F.lit(max_delay))
        .withColumn("micros", since_epoch("event_time"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_readings"),
            exact_mean("qty").alias("mean_qty"),
            F.when(
                F.min("micros") < F.max("micros"), F.when(is_flat, 0.0).otherwise(slope)
            ).alias("slope_per_day"),
        )
    )


def forecast_window_means(
    feed: DataFrame, start: datetime, window_size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Forecast each item's mean stock for the window beginning at ``start``, using only earlier readings.

    The forecast is an exponentially weighted moving average (EWMA) plus a trend term: a momentum
    factor times the difference between two slower EWMAs. The half-life and momentum factor are
    selected by backtesting every candidate on the windows just before ``start`` and choosing the
    one with the lowest total absolute error across all items.

    For evaluating ``forecast_qty``, the result also includes ``baseline_qty`` (the mean of all
    earlier readings) and ``actual_qty``, where known.
    """
    panes = materialize(
        filter_valid_readings(feed)
        .filter(F.col("event_time") < timestamp_literal(start + window_size))
        .groupBy(
            "item_id",
            elapsed(
                timestamp_literal(start), "event_time", window_size / _PANES_PER_WINDOW
            ).alias("pane"),
        )
        .agg(
            F.sum(widen_to_decimal("qty")).cast("double").alias("total"),
            F.count("*").alias("n"),
        )
    )
    candidates = _build_candidate_forecasts()
    backtest = _levels(
        panes, [-lag * _PANES_PER_WINDOW for lag in range(1, _BACKTEST_WINDOWS + 1)]
    )
    errors = backtest.agg(
        *(F.sum(F.abs(forecast - F.col("actual_qty"))) for forecast in candidates)
    ).first()
    # Round the errors so that floating-point summation order does not break ties between candidates.
    best_index = min(
        range(len(candidates)), key=lambda i: float(f"{errors[i] or 0:.6e}")
    )
    return _levels(panes, [0]).select(
        "item_id",
        "baseline_qty",
        "actual_qty",
        candidates[best_index].alias("forecast_qty"),
    )


def _build_candidate_forecasts() -> list[Column]:
    levels = [F.col(f"level_{i}") for i in range(len(_HALF_LIVES_IN_PANES))]
    return [
        level + momentum * (slower - slowest)
        for level, slower, slowest in zip(levels, levels[2:], levels[3:], strict=False)
        for momentum in _MOMENTUM_FACTORS
    ]


def _levels(panes: DataFrame, origins: list[int]) -> DataFrame:
    """Compute historical EWMAs and the next window's actual mean for each item and forecast origin pane."""
    is_past = F.col("pane") < F.col("origin")

    def compute_pane_age(origin: int) -> Column:
        """Measure age from the item's latest pane before ``origin``, so an inactive item's weights cannot all underflow."""
        latest_pane = F.max(F.when(F.col("pane") < origin, F.col("pane"))).over(
            Window.partitionBy("item_id")
        )
        return F.struct(
            F.lit(origin).alias("origin"), (latest_pane - F.col("pane")).alias("age")
        )

    def weighted_mean(weight: Column) -> Column:
        return safe_divide(F.sum(weight * F.col("total")), F.sum(weight * F.col("n")))

    levels = [
        weighted_mean(
            F.when(is_past, F.exp(F.col("age") * (math.log(0.5) / half_life)))
        ).alias(f"level_{i}")
        for i, half_life in enumerate(_HALF_LIVES_IN_PANES)
    ]
    return (
        panes.withColumn("views", F.array(*map(compute_pane_age, origins)))
        .select("*", F.inline_outer("views"))
        .filter(F.col("pane") < F.col("origin") + _PANES_PER_WINDOW)
        .groupBy("item_id", "origin")
        .agg(
            weighted_mean(F.when(is_past, 1)).alias("baseline_qty"),
            weighted_mean(F.when(~is_past, 1)).alias("actual_qty"),
            *levels,
        )
        .filter(F.col("baseline_qty").isNotNull())
    )
