"""Exact medians and approximate percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName
from tallyline.operators.history import scan_history, sum_before, sum_over_key


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each key's exact ``median`` (the lower of two middle values) and its ``n_rows``.

    ``count_col`` holds the frequency of the value in ``value_col``. Spark's built-in ``median``
    would hold all of a group's distinct values in one task's memory.
    """
    cumulative = scan_history(
        histogram.select(*keys, value_col, count_col).filter(
            F.col(value_col).isNotNull()
        ),
        keys,
        [value_col, count_col],
        n_before=sum_before(count_col),
        n_rows=sum_over_key(count_col),
    )
    median_rank = F.shiftright(F.col("n_rows") + 1, 1)
    is_median = median_rank.between(
        F.col("n_before") + 1, F.col("n_before") + F.col(count_col) * F.col("copies")
    )
    return cumulative.filter(is_median).select(
        *keys, F.col(value_col).alias("median"), "n_rows"
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per key and ``percentile``, with the exact ``n_values`` and the estimated ``value``.

    The estimate is a value from the group, with a rank error of at most ``n_values / accuracy``.
    """
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percentiles], accuracy
    )
    summary = df.groupBy(*keys).agg(
        F.count(value).alias("n_values"), estimates.alias("values")
    )
    return summary.select(
        *keys, "n_values", F.posexplode("values").alias("place", "value")
    ).select(
        *keys,
        F.get(F.lit(list(percentiles)), "place").alias("percentile"),
        "n_values",
        "value",
    )
