"""Ingestion of raw reports into a typed table with a quarantine, or into text files partitioned by window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numbers import exact_sum
from tallyline.functions.times import THIRTY_DAYS, timestamp_literal
from tallyline.inventory.parsing import classify_lines, parse_records, with_event_time
from tallyline.operators.windows import tumbling_window
from tallyline.session import temporary_defaults
from tallyline.sources.numbered import read_numbered_lines
from tallyline.sources.outputs import Output, validate_outputs
from tallyline.sources.paths import escape_glob
from tallyline.sources.text import (
    read_partitioned_lines,
    read_lines,
    write_partitioned_lines,
)

_LOADED, _QUARANTINED = "loaded", "quarantined"
_LINEAGE_COLUMNS = ("file_path", "line_no")
_READING_COLUMNS = ("event_time", "item_id", "description", "qty")
_STORED_SCHEMA = (
    "file_path string, line_no bigint, event_time timestamp_ntz, item_id string, description string,"
    " qty bigint, line string, reason string, status string"
)


def load_readings(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Load the reports at ``input_path``, overwriting any previous load.

    Every line is written exactly once, with its file path and line number: either to the typed
    ``status=loaded`` partition or, with its rejection reason, to ``status=quarantined``.
    """
    validate_outputs(
        spark, [Output(output_path, partition_column="status")], input_path
    )
    write_load(read_numbered_lines(spark, input_path), output_path)


def write_load(numbered_lines: DataFrame, output_path: str) -> None:
    """Parse each line once, and commit the loaded and quarantined rows in a single write."""
    is_valid = F.col("reason").isNull()
    output_df = classify_lines(numbered_lines).select(
        *_LINEAGE_COLUMNS,
        *(F.when(is_valid, F.col(name)).alias(name) for name in _READING_COLUMNS),
        F.when(~is_valid, F.col("line")).alias("line"),
        "reason",
        F.when(is_valid, _LOADED).otherwise(_QUARANTINED).alias("status"),
    )
    writer = (
        output_df.write.partitionBy("status")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    # With a concurrent writer for each status partition, tasks can skip the sort before writing.
    with temporary_defaults(
        output_df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        writer.parquet(output_path)


def read_loaded_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the successfully loaded readings as a typed table."""
    return (
        _read_load_output(spark, path)
        .filter(F.col("status") == _LOADED)
        .select(*_LINEAGE_COLUMNS, *_READING_COLUMNS)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines with their rejection reasons."""
    return (
        _read_load_output(spark, path)
        .filter(F.col("status") == _QUARANTINED)
        .select(*_LINEAGE_COLUMNS, "line", "reason")
    )


def read_load_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return the loaded and quarantined line counts and the total loaded quantity per ``file_path``."""
    return (
        _read_load_output(spark, path)
        .groupBy("file_path")
        .agg(
            F.count_if(F.col("status") == _LOADED).alias("n_loaded"),
            F.count_if(F.col("status") == _QUARANTINED).alias("n_quarantined"),
            F.coalesce(exact_sum("qty"), F.lit(0)).alias("total_qty"),
        )
    )


def partition_by_window(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    size: timedelta = THIRTY_DAYS,
    only_window_of: datetime | None = None,
) -> None:
    """Write each record that has a valid timestamp as unmodified text, partitioned by window.

    Only the partitions present in the input are overwritten, or with ``only_window_of`` just the one
    containing that timestamp. The input must therefore include all records for those windows.
    """
    validate_outputs(
        spark, [Output(output_path, partition_column="window_start")], input_path
    )
    records = tumbling_window(
        with_event_time(parse_records(read_lines(spark, input_path))), size
    )
    if only_window_of is not None:
        target_time = timestamp_literal(only_window_of)
        records = records.filter(
            (F.col("window_start") <= target_time) & (target_time < F.col("window_end"))
        )
    write_partitioned_lines(records, output_path, "window_start")


def read_window_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``partition_by_window``. Filtering on ``window_start`` enables partition pruning."""
    return read_partitioned_lines(spark, path, "window_start", "timestamp_ntz")


def _read_load_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(escape_glob(path))
