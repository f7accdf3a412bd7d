"""Approximate aggregations using bounded-size sketches to avoid shuffling every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName

# 2**14 buckets: at most 16 KB per sketch, and a standard error below 1%.
_LOG_BUCKETS = 14

# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), _LOG_BUCKETS)


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values with a relative frequency of at least ``share``, with ``approx_count`` and ``total``.

    The count error is at most a quarter of ``share * total``, so there are no false negatives,
    and no value with a frequency below ``share / 2`` is reported.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, not {share}")
    # A frequent-items sketch that tracks m values has an error below 3 * total / m.
    max_items_tracked = F.lit(math.ceil(12 / share))
    top_k = F.lit(math.ceil(2 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), max_items_tracked
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    candidates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        df.filter(F.col(column).isNotNull())
        .withColumn("merger", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Without a grouping key, empty input would produce an unreadable sketch instead of no rows.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(candidates).alias(column, "approx_count"), "total")
        .filter(F.col("approx_count") >= 0.75 * share * F.col("total"))
    )
