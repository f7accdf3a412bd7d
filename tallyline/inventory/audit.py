"""Data quality checks for raw report data that jobs silently drop or that would distort their results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import parse_date
from tallyline.functions.numbers import exact_mean, widen_to_decimal
from tallyline.functions.times import THIRTY_DAYS
from tallyline.inventory.parsing import WELL_FORMED_ID_PATTERN, classify_lines
from tallyline.operators.folds import pairwise_mean
from tallyline.operators.joins import join_summary
from tallyline.operators.windows import tumbling_window
from tallyline.sources.scratch import materialize

_DATE_LINE_PREFIX = "report date,"


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not valid readings, with their rejection ``reason``."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def audit_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize the report date, valid and dropped line counts, and event-time range per ``file_id``.

    Includes both listed files with no lines and files that have lines but are missing from ``files``.
    """
    is_date_line = F.col("line").startswith(_DATE_LINE_PREFIX)
    report_date = F.when(
        is_date_line, parse_date(F.split_part("line", F.lit(","), F.lit(2)))
    )
    is_reading = F.col("reason").isNull()
    reading_time = F.when(is_reading, F.col("event_time"))
    file_stats = (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            F.min_by(report_date, F.when(is_date_line, F.col("line_no"))).alias(
                "report_date"
            ),
            F.count("*").alias("n_lines"),
            F.count_if(is_reading).alias("n_readings"),
            F.count_if(~is_reading).alias("n_dropped"),
            F.min(reading_time).alias("first_event_time"),
            F.max(reading_time).alias("last_event_time"),
        )
    )
    audited = files.select("file_id", "file_name").join(file_stats, "file_id", "full")
    return audited.fillna(0, ["n_lines", "n_readings", "n_dropped"])


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find line-for-line duplicates of earlier files, which are double-counted in totals and means.

    Each file is fingerprinted by its line count and the sum of a 120-bit hash of each numbered line.
    The sum is order-independent, so a file's lines never need to be collected in one partition.
    """
    digest = F.md5(F.concat_ws(":", "line_no", "line"))
    hash_parts = [
        F.conv(F.substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)
    ]
    fingerprints = materialize(
        lines.select("file_id", hash_parts[0].alias("high"), hash_parts[1].alias("low"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.sum(widen_to_decimal(part)).alias(part) for part in ("high", "low"))
        )
    )
    fingerprint_cols = ["n_lines", "high", "low"]
    originals = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("file_id").alias("first_file_id"), F.count("*").alias("n_rows")
    )
    duplicates = join_summary(fingerprints, originals, fingerprint_cols).filter(
        F.col("file_id") != F.col("first_file_id")
    )
    return duplicates.select("file_id", "first_file_id", "n_lines")


def find_malformed_item_ids(records: DataFrame) -> DataFrame:
    """Find item ids that are not three uppercase letters and six digits. Reports still use them as keys."""
    return (
        records.filter(~F.col("item_id").rlike(WELL_FORMED_ID_PATTERN))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_id").alias("n_files"),
        )
    )


def find_latest_order_conflicts(
    readings: DataFrame, arrival: Sequence[str]
) -> DataFrame:
    """Find items whose latest quantity by arrival order differs from their latest by event time."""
    latest_readings = readings.groupBy("item_id").agg(
        F.max(F.struct(*arrival, "event_time", "qty")).alias("arrived"),
        F.max(F.struct("event_time", *arrival, "qty")).alias("newest"),
    )
    return latest_readings.filter(F.col("arrived.qty") != F.col("newest.qty")).select(
        "item_id",
        F.col("arrived.qty").alias("arrived_qty"),
        F.col("arrived.event_time").alias("arrived_event_time"),
        F.col("newest.qty").alias("newest_qty"),
        F.col("newest.event_time").alias("newest_event_time"),
    )


def compute_pairwise_mean_errors(
    readings: DataFrame, arrival: Sequence[str], window_size: timedelta = THIRTY_DAYS
) -> DataFrame:
    """Compute the difference between the pairwise mean and the true mean per item and window.

    They are equal for up to two readings. Beyond that, ``gap`` depends on arrival order.
    """
    keys = ["item_id", "window_start"]
    aggregates = {"n_readings": F.count("*"), "mean_qty": exact_mean("qty")}
    means = pairwise_mean(
        tumbling_window(readings, window_size),
        keys,
        arrival,
        "qty",
        unique_order=True,
        **aggregates
    )
    error = F.col("mean") - F.col("mean_qty")
    return means.select(
        *keys,
        "n_readings",
        "mean_qty",
        F.col("mean").alias("pairwise_qty"),
        error.alias("gap")
    )


def reconcile_with_register(reported: DataFrame, register: DataFrame) -> DataFrame:
    """Reconcile two tables with one ``qty`` per ``item_id``, recording each match status in ``finding``."""
    left = reported.select(
        "item_id", F.col("qty").alias("reported_qty"), F.lit(True).alias("is_reported")
    )
    right = register.select(
        "item_id",
        F.col("qty").alias("register_qty"),
        F.lit(True).alias("is_registered"),
    )
    finding = (
        F.when(F.col("is_registered").isNull(), "only_reported")
        .when(F.col("is_reported").isNull(), "only_registered")
        .when(F.col("reported_qty") == F.col("register_qty"), "same")
        .otherwise("differs")
    )
    joined = left.join(right, "item_id", "full")
    return joined.select(
        "item_id", "reported_qty", "register_qty", finding.alias("finding")
    )
