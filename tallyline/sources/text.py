"""Read and write text files as DataFrames with one row per line.

Lines are split on line feeds, and one trailing carriage return is stripped. All other bytes are
preserved regardless of encoding, except for a byte-order mark (BOM) at the start of a file. As usual
in Spark, compression is detected from the file extension and names that start with ``_`` or ``.``
are skipped. Folders are not read recursively; use a glob such as ``folder/*/*`` to read files in
subfolders.
"""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyline.session import small_file_settings, temporary_defaults
from tallyline.sources.outputs import Output, validate_outputs
from tallyline.sources.paths import (
    escape_glob,
    literal_prefix_depth,
    hadoop_class,
    join_path,
    locate,
    has_matches,
    require_folder,
)
from tallyline.sources.readers import ANY_FILE_NAME, file_stream
from tallyline.sources.scratch import store

# Sort columns that order ``read_lines`` output by file path, then by position within the file.
ARRIVAL_ORDER = ("file_path", "split_start", "scan_id")

BYTE_ORDER_MARK = "\ufeff"

_IDS_PER_TASK = 2**33
_COPY_BYTES = 2**20
_SCHEME_AND_HOST = r"[^/]*(?://[^/]*)?+"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder, glob or URI into ``line`` and the ``ARRIVAL_ORDER`` columns.

    Raises an error if the path matches nothing.
    """
    return with_scan_id(select_line_columns(_scan_text(spark, path)))


def read_folder_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Like ``read_lines``, but read the files in a landing folder whose full relative path matches ``glob``.

    The glob supports ``*``, ``?`` and ``[a-z]``, none of which matches ``/``. A missing folder raises
    an error; a folder with no matching files returns an empty DataFrame.
    """
    require_folder(spark, folder)
    root = re.escape(join_path(locate(spark, folder)[1].toUri().getPath(), ""))
    # Listing the folder once is much cheaper than having Spark look up every glob match.
    # The filter is pushed down to the file listing, so non-matching files are never opened.
    is_match = file_path().rlike(rf"\A{_SCHEME_AND_HOST}{root}{_glob_to_regex(glob)}\z")
    return with_scan_id(
        select_line_columns(
            _scan_text(spark, escape_glob(folder), recursive=True).filter(is_match)
        )
    )


def stream_lines(
    spark: SparkSession, path: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a folder or glob as rows with ``line`` and ``file_path``."""
    return select_line_columns(
        file_stream(spark, path, files_per_batch)
        .options(**ANY_FILE_NAME)
        .text(path, lineSep="\n")
    )


def with_scan_id(lines: DataFrame) -> DataFrame:
    """Add a ``scan_id`` that is consecutive within each file split. Call this before filtering any lines."""
    return lines.withColumn("scan_id", F.monotonically_increasing_id())


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "line",
    *,
    single_file: bool = False,
    order: Sequence[str] = (),
) -> int:
    """Write a string column as text to the folder ``path``, overwriting it, and return the line count.

    With ``single_file``, ``path`` is a single plain file, sorted by ``order`` or, by default, by the
    lines themselves. Tasks sort and write range partitions in parallel, and the driver only streams
    the part files into the output in order. The file is published atomically.
    """
    validate_outputs(df.sparkSession, [Output(path, is_file=single_file)])
    if single_file:
        return _write_single_file(df, path, column, order or [column])
    return _write_parts(df, path, column)


def write_partitioned_lines(
    df: DataFrame, path: str, folder_column: str, column: str = "line"
) -> None:
    """Write text partitioned by ``folder_column``, overwriting only the partitions present in ``df``.

    Rows are rebalanced so each partition has a few evenly sized files. Large partitions are split across files.
    """
    validate_outputs(df.sparkSession, [Output(path, partition_column=folder_column)])
    writer = (
        df.select(folder_column, column)
        .hint("rebalance", folder_column)
        .write.partitionBy(folder_column)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_lines``, preserving all carriage returns."""
    return (
        spark.read.options(**ANY_FILE_NAME)
        .schema("line string")
        .text(escape_glob(path), lineSep="\n")
    )


def read_partitioned_lines(
    spark: SparkSession, path: str, folder_column: str, folder_type: str
) -> DataFrame:
    """Read the output of ``write_partitioned_lines``. Filtering on ``folder_column`` prunes partitions."""
    require_folder(spark, path)
    schema = f"{folder_column} {folder_type}, line string"
    if not has_matches(spark, join_path(escape_glob(path), f"{folder_column}=*")):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .text(escape_glob(path), lineSep="\n")
        .select(folder_column, "line")
    )


def file_path() -> Column:
    """Return the percent-decoded path of the source file."""
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri).alias("file_path")


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return ``file_path`` relative to the base folder of ``path``, identifying each file even if that folder moves."""
    return F.regexp_replace(
        "file_path",
        rf"\A{_SCHEME_AND_HOST}(?:/[^/]*){{{literal_prefix_depth(spark, path)}}}/",
        "",
    )


def strip_trailing_cr(raw_line: Column) -> Column:
    """Strip one trailing carriage return at the byte level. Slicing by character would corrupt non-UTF-8 text."""
    stripped = F.substr(
        raw_line.cast("binary"), F.lit(1), F.octet_length(raw_line) - 1
    ).cast("string")
    return F.when(raw_line.endswith("\r"), stripped).otherwise(raw_line).alias("line")


def select_line_columns(text_df: DataFrame) -> DataFrame:
    """Select ``file_path``, ``split_start`` and ``line`` from a text file scan."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(file_path(), split_start, strip_trailing_cr(F.col("value")))


def _scan_text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    with temporary_defaults(spark, small_file_settings(spark)):
        return spark.read.options(**ANY_FILE_NAME).text(
            path, lineSep="\n", recursiveFileLookup=recursive
        )


def _glob_to_regex(glob: str) -> str:
    def translate_token(token: str) -> str:
        if len(token) > 1:
            return "(?!/)" + token.replace("[!", "[^", 1)
        return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token))

    return "".join(map(translate_token, re.findall(r"\[[^]]+]|.", glob, re.DOTALL)))


def _write_parts(df: DataFrame, folder: str, column: str, **options: str | int) -> int:
    # Readers strip a file's leading BOM, so prepend an extra one if the first line itself starts with a BOM.
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    bom = F.when(
        is_first_line & F.col(column).startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    observation = Observation()
    text_df = df.select(F.concat_ws("", bom, column)).observe(
        observation, F.count("*").alias("n_lines")
    )
    text_df.write.mode("overwrite").options(**options).text(folder)
    return observation.get["n_lines"]


def _write_single_file(
    df: DataFrame, path: str, column: str, order: Sequence[str]
) -> int:
    """Stage sorted part files in a hidden sibling folder, concatenate them, and rename the result to ``path``."""
    spark = df.sparkSession
    file_system, target = locate(spark, path)
    staging_dir = join_path(
        target.getParent().toString(), f".tallyline-draft-{uuid.uuid4().hex}"
    )
    parts_dir = join_path(staging_dir, "parts")
    merged_path = locate(spark, join_path(staging_dir, "whole"))[1]
    rename_enum = hadoop_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    try:
        # Materialize first: range partitioning adds a sampling pass, which would compute and observe the rows twice.
        staged_df = store(
            df.select(*dict.fromkeys([*order, column])), join_path(staging_dir, "rows")
        )
        n_lines = _write_parts(
            staged_df.orderBy(*order),
            parts_dir,
            column,
            maxRecordsPerFile=0,
            **ANY_FILE_NAME,
        )
        _join_parts(spark, parts_dir, merged_path)
        context = hadoop_class(spark, "FileContext").getFileContext(
            target.toUri(), spark._jsc.hadoopConfiguration()
        )
        context.rename(merged_path, target, rename_options)
        return n_lines
    finally:
        file_system.delete(locate(spark, staging_dir)[1], True)


def _join_parts(spark: SparkSession, folder: str, whole: JavaObject) -> None:
    """Concatenate part files into ``whole`` in numeric order. Only the first non-empty part keeps its extra BOM."""
    file_system, pattern = locate(spark, join_path(escape_glob(folder), "part-*"))
    if whole.toUri().getScheme() == "file":
        # Use the raw local file system to avoid writing a checksum file next to the report.
        file_system = file_system.getRawFileSystem()
    parts = [
        status.getPath()
        for status in file_system.globStatus(pattern)
        if status.getLen()
    ]
    bom = BYTE_ORDER_MARK.encode()
    with closing(file_system.create(whole)) as output:
        for index, part in enumerate(
            sorted(parts, key=lambda part: int(part.getName().split("-")[1]))
        ):
            with closing(file_system.open(part)) as stream:
                if index and bytes(stream.readNBytes(len(bom))) != bom:
                    stream.seek(0)
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    stream, output, _COPY_BYTES
                )
