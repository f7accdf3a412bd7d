"""Read text files as ``file_path``, ``line_no`` (1-based) and ``line``, without shuffling the lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import join_summary
from tallyline.session import is_local
from tallyline.sources.scratch import materialize
from tallyline.sources.text import read_folder_lines, read_lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder, glob or URI with ``read_lines`` and add line numbers. Raise if nothing matches."""
    return number_lines(_with_stable_splits(read_lines(spark, path)))


def scan_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read a folder with ``read_folder_lines`` and add line numbers. ``file_path`` is relative to the folder."""
    lines_df = number_lines(_with_stable_splits(read_folder_lines(spark, folder, glob)))
    return lines_df.withColumn(
        "file_path", F.substring_index("file_path", "/", -len(glob.split("/")))
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add line numbers to the result of ``read_lines``, for files of any size.

    The first scan counts the lines in each file split. The second offsets each line's position in its
    split by the line count of the preceding splits, so a large file's splits are numbered in parallel.
    """
    split_keys = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    splits_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_rows"), F.min("scan_id").alias("first_id"))
        .withColumn(
            "lines_before", F.sum("n_rows").over(cumulative_window) - F.col("n_rows")
        )
    )
    position = F.col("scan_id") - F.col("first_id") + 1
    line_no = F.when(
        position.between(1, F.col("n_rows")), F.col("lines_before") + position
    ).otherwise(
        F.raise_error(F.concat(F.lit("file changed while it was read: "), "file_path"))
    )
    joined_df = join_summary(lines_df, splits_df, split_keys)
    return joined_df.select("file_path", line_no.alias("line_no"), "line")


def _with_stable_splits(lines_df: DataFrame) -> DataFrame:
    """Materialize the lines if splits could differ between scans, as split size depends on the available cores."""
    spark = lines_df.sparkSession
    has_stable_splits = (
        is_local(spark)
        or spark.conf.get("spark.sql.files.minPartitionNum", None) is not None
    )
    return lines_df if has_stable_splits else materialize(lines_df)
