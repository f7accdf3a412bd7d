"""Parquet input tables for the named queries, stored as ``<data_dir>/<name>.parquet``.

A table may be a single file or a folder of files. Explicit schemas avoid schema inference and
allow the same table to be read as a stream.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.paths import escape_glob, join_path, has_matches
from tallyline.sources.readers import file_stream

SCHEMAS = {
    "report_lines": "file_id bigint, line_no bigint, line string",
    "report_files": "file_id bigint, file_name string, received_at timestamp_ntz",
    "landing_files": "file_path string, file_text string",
    "stock_readings": (
        "reading_id bigint, event_time timestamp_ntz, item_id string, description string,"
        " qty bigint, received_at timestamp_ntz"
    ),
    "stock_register": "item_id string, description string, qty bigint, counted_at timestamp_ntz",
    "prose_lines": "text_id bigint, line_no bigint, line string",
    "timed_lines": "message_id bigint, event_time timestamp_ntz, line string, received_at timestamp_ntz",
    "lineitem": "l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string",
}

# Sort columns that put ``report_lines`` in arrival order.
LINE_ORDER = ("file_id", "line_no")


def read_rows(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read a Parquet file, folder or glob using ``SCHEMAS[schema_name]``."""
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def stream_rows(
    spark: SparkSession,
    path: str,
    schema_name: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder or glob, processing each file once."""
    return (
        file_stream(spark, path, files_per_batch)
        .schema(SCHEMAS[schema_name])
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_rows(spark, join_path(escape_glob(data_dir), f"{name}.parquet"), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    # A streaming source accepts a folder or glob but not a single file, so wrap the name in a brace glob.
    table_glob = join_path(escape_glob(data_dir), f"{{{name}.parquet}}")
    if not has_matches(spark, table_glob):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    return stream_rows(spark, table_glob, name, files_per_batch=files_per_batch)
