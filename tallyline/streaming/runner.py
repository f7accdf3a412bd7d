"""Start streaming queries, storing each checkpoint next to its output so that the two stay in sync."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyline.functions.times import format_duration
from tallyline.session import (
    shuffle_partitions,
    small_file_settings,
    temporary_defaults,
)
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.paths import escape_glob, join_path, require_path

# Most of these queries never evict keys, so keep their state on disk in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def result_path(folder: str, name: str = "result") -> str:
    return join_path(require_path(folder), name)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: timedelta | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", join_path(folder, "checkpoint"))
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    # A query copies the session config at startup, so these defaults only need to be set temporarily.
    shuffle_conf = {"spark.sql.shuffle.partitions": shuffle_partitions(spark)}
    with temporary_defaults(
        spark, _STATE_DEFAULTS | small_file_settings(spark) | shuffle_conf
    ):
        return writer.trigger(**trigger).start()


def start_on_small_files(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: timedelta | None
) -> StreamingQuery:
    """Like ``start``, but list each micro-batch's files in a few tasks and pack them into partitions by size.

    A file source plans each batch with the config of ``spark`` itself, not the query's copy. The
    small-file settings therefore stay on the session until the query is stopped or awaited to termination.
    """
    with ExitStack() as settings:
        settings.enter_context(temporary_defaults(spark, small_file_settings(spark)))
        query = start(spark, writer, folder, every)
        return _QueryWithSettings(query, settings.pop_all())


def start_upserts(
    agg_df: DataFrame, table: KeyedTable, folder: str, every: timedelta | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each micro-batch's changed rows.

    Writes are idempotent: a batch replayed after a restart upserts the same values.
    """
    table.create(agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df)
    )
    return start(agg_df.sparkSession, writer, folder, every)


def start_appends(
    df: DataFrame, folder: str, every: timedelta | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's commit log hides the files of a failed batch."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", result_path(folder))
    )
    return start(df.sparkSession, writer, folder, every)


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(result_path(folder)))


class _QueryWithSettings(StreamingQuery):
    """A query wrapper that reverts its temporary session ``settings`` after termination."""

    def __init__(self, query: StreamingQuery, settings: ExitStack):
        super().__init__(query._jsq)
        self._settings = settings

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            if not self.isActive:
                self._settings.close()

    def stop(self) -> None:
        with self._settings:
            super().stop()
