"""Per-item selection of the exponential smoothing weight by one-step-ahead forecast error."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyline.inventory.feed import EVENT_ORDER, select_core_readings
from tallyline.operators.batches import aggregate_ordered_chunks

WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

_LOSS_TOLERANCE = 1e-9
# Below this decay factor, the contribution of a 64-bit quantity is negligible at double precision.
_NEGLIGIBLE_THRESHOLD = 1e-40


def fit_smoothing_weights(
    feed: DataFrame, weights: Sequence[float] = WEIGHTS
) -> DataFrame:
    """Select the weight with the lowest one-step-ahead error for each item with at least three readings.

    The level is initialized to the first quantity and updated at each later reading by ``weight``
    times the forecast error. The loss is the mean squared error, and near ties resolve to the smaller
    weight. The weight of the pairwise mean, 0.5, is always evaluated and its loss is ``half_loss``.

    Errors are linear in the initial level, so a long history is split into segments, each segment
    is reduced to three statistics per weight, and only those statistics are combined in order.
    """
    weights = sorted({*weights, 0.5})
    if not 0 < weights[0] <= weights[-1] <= 1:
        raise ValueError(f"weights must lie in (0, 1], not {weights}")
    segments = aggregate_ordered_chunks(
        select_core_readings(feed).distinct(),
        ["item_id"],
        EVENT_ORDER,
        "qty",
        partial(_compute_segment_error_stats, weights),
        first_qty=DoubleType(),
        squares=ArrayType(DoubleType()),
        overlap=ArrayType(DoubleType()),
        level=ArrayType(DoubleType()),
    )
    # An item has one segment per task or per million readings, so the collected list stays small.
    sorted_segments = F.sort_array(
        F.collect_list(F.struct(*segments.drop("item_id").columns))
    )
    losses = F.transform(
        F.lit(weights),
        lambda weight, index: _combine_squared_errors(weight, index)
        / (F.col("n_readings") - 1),
    )
    is_best = F.transform(
        "losses", lambda loss: loss <= F.array_min("losses") * (1 + _LOSS_TOLERANCE)
    )
    return (
        segments.groupBy("item_id")
        .agg(F.sum("n_values").alias("n_readings"), sorted_segments.alias("pieces"))
        .filter(F.col("n_readings") >= 3)
        .withColumn("losses", losses)
        .withColumn("best", F.array_position(is_best, True).cast("int") - 1)
        .select(
            "item_id",
            "n_readings",
            F.get(F.lit(weights), "best").alias("best_weight"),
            F.get("losses", "best").alias("best_loss"),
            F.get("losses", weights.index(0.5)).alias("half_loss"),
        )
    )


def _compute_segment_error_stats(
    weights: Sequence[float], values: pa.ChunkedArray, bounds: np.ndarray
) -> list:
    """Apply exponential smoothing to each segment in a block, initializing the level to its first quantity.

    Returns the first quantities and, per weight: the sum of squared errors, the cross term (the dot
    product of the errors and the decay factors of an initial error), and the final level.
    """
    quantities = values.to_numpy().astype(np.float64)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    offsets = np.arange(len(quantities)) - np.repeat(first_idx, np.diff(bounds))
    deltas = np.where(offsets > 0, np.diff(quantities, prepend=0), 0)
    max_offset = offsets.max()
    sse, cross_terms, levels = [], [], []
    for weight in weights:
        # Solve error[t] = delta[t] + decay * error[t - 1] for all segments at once by recursive doubling.
        decay = 1 - weight
        errors = deltas.copy()
        stride = 1
        while stride <= max_offset and decay**stride > _NEGLIGIBLE_THRESHOLD:
            errors[stride:] += (
                decay**stride * errors[:-stride] * (offsets[stride:] >= stride)
            )
            stride *= 2
        decay_factors = decay ** np.arange(max_offset + 1)
        sse.append(np.add.reduceat(errors * errors, first_idx))
        cross_terms.append(np.add.reduceat(errors * decay_factors[offsets], first_idx))
        levels.append(quantities[last_idx] - decay * errors[last_idx])
    return [
        quantities[first_idx],
        *(
            np.transpose(per_weight).tolist()
            for per_weight in (sse, cross_terms, levels)
        ),
    ]


def _combine_squared_errors(weight: Column, weight_index: Column) -> Column:
    """Combine an item's segments (``pieces``) into the sum of squared errors for the weight at ``weight_index``."""
    decay = 1 - weight

    def merge_segment(acc: Column, segment: Column) -> Column:
        initial_error = segment["first_qty"] - acc["level"]
        segment_decay = F.pow(decay, segment["n_values"])
        sse = (
            segment["squares"][weight_index]
            + 2 * initial_error * segment["overlap"][weight_index]
            + initial_error
            * initial_error
            * (1 - segment_decay * segment_decay)
            / (1 - decay * decay)
        )
        level = segment["level"][weight_index] - segment_decay * initial_error
        return F.struct(level.alias("level"), (acc["squares"] + sse).alias("squares"))

    initial_state = F.struct(
        F.col("pieces")[0]["first_qty"].alias("level"), F.lit(0.0).alias("squares")
    )
    return F.aggregate("pieces", initial_state, merge_segment)["squares"]
