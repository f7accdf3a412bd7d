"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyline.session import is_local, temporary_defaults
from tallyline.sources.paths import escape_glob, join_path, locate

# Write options for hashes, which benefit from neither dictionary encoding nor compression.
UNCOMPRESSED_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "none"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder on shared storage. It is deleted when its scope or the application exits."""
    name = f"tallyline-{purpose}-{uuid.uuid4().hex}"
    file_system, folder = locate(spark, join_path(shared_folder(spark), name))
    file_system.mkdirs(folder)
    if (scope := _scope.get()) is None:
        file_system.deleteOnExit(folder)
    else:
        scope.callback(file_system.delete, folder, True)
    return folder.toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running job.

    Results computed inside the block must be consumed before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Partitions lost by an executor are recomputed."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def store(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and return the written table.

    Shuffle files are cleaned up immediately. By default, Spark keeps them until a later garbage collection.
    """
    with temporary_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.mode("overwrite").partitionBy(*partition_by).options(
            **options
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Use this for results that are read several times."""
    return store(
        df,
        join_path(scratch_folder(df.sparkSession, "step"), "rows"),
        partition_by,
        **options,
    )


def materialize_with_metrics(
    df: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    observed_df, observation = _observe(df, metrics)
    return materialize(observed_df, partition_by), observation.get


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch folders."""
    path = join_path(scratch_folder(spark, "result"), "rows")
    with scratch_scope():
        return store(compute(), path)


class IterationStore:
    """Materializes each iteration of a loop and deletes it once the next has been written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "passes")
        self._n_stored = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The previous iteration is deleted and can no longer be read."""
        stored_df = store(df, self._path(self._n_stored))
        if self._n_stored:
            file_system, previous_path = locate(
                self._spark, self._path(self._n_stored - 1)
            )
            file_system.delete(previous_path, True)
        self._n_stored += 1
        return stored_df

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return aggregate metrics observed during the write."""
        observed_df, observation = _observe(df, metrics)
        return self.store(observed_df), observation.get

    def _path(self, iteration: int) -> str:
        return join_path(self._folder, str(iteration))


def _observe(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        observation,
    )
