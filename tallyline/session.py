"""Helpers for creating a SparkSession, reading its configuration and applying defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

Settings = Mapping[str, str | int]


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder for non-interactive jobs that avoids the cost of capturing each column's Python call site."""
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def open_session(builder: SparkSession.Builder) -> SparkSession:
    """Get or create a session tuned for many small files, without overriding explicit settings.

    Spark's defaults pack small files by count rather than size, at most 32 per task, which causes
    task skew and tiny output files. They also launch one listing task per file matched by a glob.
    """
    spark = builder.getOrCreate()
    _apply_defaults(spark, small_file_settings(spark))
    return spark


def small_file_settings(spark: SparkSession) -> dict[str, int]:
    return {
        "spark.sql.files.openCostInBytes": 16 * 2**10,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 16
        ),
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use one per core, as 200 would be excessive."""
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_defaults(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Apply any settings that are not already set on the session, and unset them on exit."""
    applied_keys = _apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, settings: Settings) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
