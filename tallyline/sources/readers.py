"""Shared options and helpers for batch and streaming file readers."""

from itertools import islice
from statistics import fmean

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyline.session import shuffle_partitions
from tallyline.sources.paths import list_matches, locate

# Options for files with arbitrary names. Hadoop's default local file system uses a checksum sidecar
# for each file, which fails if the file name contains a colon.
ANY_FILE_NAME = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

BATCH_FILES = 50_000
BATCH_BYTES_PER_PARTITION = 2**30

_FILES_TO_MEASURE = 32


def file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that processes each file at ``path`` once, oldest first.

    Files must appear atomically, for example through a rename.

    A backlog is split into micro-batches so that a restart does not repeat completed work. Spark can
    limit a batch by file count or by bytes, but not both. Without ``files_per_batch``, a sample of the
    existing files determines which limit would be reached first, and that one is used: ``BATCH_FILES``,
    or 1 GiB per shuffle partition.

    ``maxFileAge`` is raised because by default Spark silently skips files more than a week older than
    the latest one. That is common for late reports that keep their original modification time.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    max_batch_bytes = BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)
    if (
        files_per_batch is None
        and _estimate_mean_file_size(spark, path) * BATCH_FILES > max_batch_bytes
    ):
        return reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.option("maxFilesPerTrigger", files_per_batch or BATCH_FILES)


def _estimate_mean_file_size(spark: SparkSession, path: str) -> float:
    file_system, _ = locate(spark, path)
    statuses = (
        status
        for match in list_matches(spark, path)
        for status in (
            file_system.listStatus(match.getPath()) if match.isDirectory() else [match]
        )
    )
    return fmean(
        [status.getLen() for status in islice(statuses, _FILES_TO_MEASURE)] or [0]
    )
