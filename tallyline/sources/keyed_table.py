"""A Parquet table with atomic upserts, for incrementally updated results."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.sources.paths import escape_glob, join_path, locate, require_path

_LAYERS_PER_MERGE = 8
_RECENT_VERSION = "recent-version"


@dataclass
class _Commit:
    """The full table state at one version. Each layer is a (folder, compaction level) pair."""

    version: int = 0
    schema: dict | None = None
    layers: list[tuple[str, int]] = field(default_factory=list)
    batch_names: list[str] = field(default_factory=list)
    last_batch_number: int = -1
    batch_sizes: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: str | int | None) -> bool:
        return (
            batch <= self.last_batch_number
            if isinstance(batch, int)
            else batch in self.batch_names
        )


class KeyedTable:
    """A single-writer table with one row per key.

    An upsert writes only the changed rows, as a new Parquet layer, and then publishes a small
    commit file that lists the table's layers. A failure at any point leaves the last commit
    intact. Layers are merged by key on read. Every eight layers at the same level are compacted
    into one, which keeps reads cheap without rewriting the whole table for each batch.

    By default, the latest row for each key is kept. ``merge`` overrides this with one aggregate per value
    column, such as a sum for a table of counts. Aggregates must be associative and preserve the column type.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
    ):
        self._spark = spark
        self._path = require_path(path)
        self._keys = list(keys)
        self._merge = list(merge)
        self._written: list[str] = []
        self._retired: list[str] = []

    def exists(self) -> bool:
        return self._last_commit().version > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists. The first upsert also creates the table."""
        if not self.exists():
            self._publish(_Commit(version=1, schema=schema.jsonValue()))

    def batch_names(self) -> set[str]:
        """Return the names of the committed batches."""
        return set(self._last_commit().batch_names)

    def batch_sizes(self) -> dict[str, int]:
        """Return the ``size`` of each named batch that was committed with one."""
        return self._last_commit().batch_sizes

    def superseded_paths(self) -> list[str]:
        """List the layers and commit files not referenced by the latest commit, such as those from earlier runs.

        Each run cleans up only its own files. These paths are safe to delete when no reader or writer is active.
        """
        commit = self._last_commit()
        if commit.version == 0:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        file_system, pattern = locate(
            self._spark,
            join_path(escape_glob(self._path), "{commits,layers}", "[0-9a-f]*"),
        )
        paths = (
            status.getPath().toString() for status in file_system.globStatus(pattern)
        )
        return [
            path
            for path in paths
            if not path.endswith(tuple(_referenced_paths(commit)))
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts are not visible in the result."""
        commit = self._last_commit()
        if commit.version == 0:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        if not commit.layers:
            return self._spark.createDataFrame([], StructType.fromJson(commit.schema))
        return self._merged(commit.layers, commit.schema)

    def upsert(
        self,
        updates_df: DataFrame,
        batch: str | int | None = None,
        size: int | None = None,
    ) -> bool:
        """Upsert ``updates_df``, which must have one row per key, and return whether it was applied.

        An already committed ``batch`` is skipped. Batches are identified by name, in any order, or by
        increasing number, such as a streaming batch ID. A named batch's ``size`` is stored in the commit.
        """
        commit = self._last_commit()
        if commit.holds(batch):
            return False
        commit.schema = commit.schema or updates_df.schema.jsonValue()
        expected_schema = StructType.fromJson(commit.schema).simpleString()
        if updates_df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{self._path} holds {expected_schema}, not {updates_df.schema.simpleString()}"
            )

        commit.layers.append((self._write_layer(updates_df), 0))
        compacted = self._compact(commit)
        if isinstance(batch, int):
            commit.last_batch_number = batch
        elif batch is not None:
            commit.batch_names.append(batch)
            if size is not None:
                commit.batch_sizes[batch] = size
        commit.version += 1
        self._publish(commit)
        if compacted:
            self._retire_own_files(commit)
        return True

    def _merged(self, layers: list[tuple[str, int]], schema: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(schema))
        layer_dfs = [
            reader.parquet(join_path(escape_glob(self._path), folder))
            for folder, _ in layers
        ]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        columns = layer_dfs[0].columns
        indexed_dfs = (
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        )
        latest_aggs = [
            F.max_by(name, "_layer").alias(name)
            for name in columns
            if name not in self._keys
        ]
        grouped = reduce(DataFrame.union, indexed_dfs).groupBy(*self._keys)
        return grouped.agg(*(self._merge or latest_aggs)).select(*columns)

    def _compact(self, commit: _Commit) -> bool:
        level = 0
        while [
            layer_level for _, layer_level in commit.layers[-_LAYERS_PER_MERGE:]
        ] == [level] * _LAYERS_PER_MERGE:
            level += 1
            folder = self._write_layer(
                self._merged(commit.layers[-_LAYERS_PER_MERGE:], commit.schema)
            )
            commit.layers[-_LAYERS_PER_MERGE:] = [(folder, level)]
        return level > 0

    def _write_layer(self, rows: DataFrame) -> str:
        folder = f"layers/{uuid.uuid4().hex}"
        rows.write.parquet(join_path(self._path, folder))
        self._written.append(folder)
        return folder

    def _last_commit(self) -> _Commit:
        """Load the latest commit by scanning forward from the version hint. Without a valid hint, list all commits."""
        hint = self._read_file(_RECENT_VERSION) if self._exists(_RECENT_VERSION) else ""
        version = (
            int(hint)
            if hint.isdigit() and self._exists(_commit_file(int(hint)))
            else self._listed_version()
        )
        while self._exists(_commit_file(version + 1)):
            version += 1
        return (
            _Commit(**json.loads(self._read_file(_commit_file(version))))
            if version
            else _Commit()
        )

    def _listed_version(self) -> int:
        file_system, pattern = locate(
            self._spark, join_path(escape_glob(self._path), "commits", "*.json")
        )
        sorted_statuses = file_system.globStatus(pattern)
        return (
            int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))
            if sorted_statuses
            else 0
        )

    def _publish(self, commit: _Commit) -> None:
        name = _commit_file(commit.version)
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self._write_file(temp_name, json.dumps(asdict(commit)))
        file_system, target = self._locate(name)
        if file_system.exists(target) or not file_system.rename(
            self._locate(temp_name)[1], target
        ):
            raise RuntimeError(f"another writer has changed {self._path}")
        self._written.append(name)
        self._write_file(_RECENT_VERSION, str(commit.version))

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        """Resolve a table path, bypassing local checksum files, which can be out of sync with the version hint."""
        file_system, location = locate(self._spark, join_path(self._path, name))
        return (
            file_system.getRawFileSystem()
            if location.toUri().getScheme() == "file"
            else file_system
        ), location

    def _exists(self, name: str) -> bool:
        file_system, location = self._locate(name)
        return file_system.exists(location)

    def _read_file(self, name: str) -> str:
        file_system, location = self._locate(name)
        with closing(file_system.open(location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _write_file(self, name: str, text: str) -> None:
        file_system, location = self._locate(name)
        with closing(file_system.create(location)) as stream:
            stream.write(text.encode())

    def _retire_own_files(self, commit: _Commit) -> None:
        """Delete superseded files written by this instance, deferred by one compaction so readers can finish."""
        for name in self._retired:
            file_system, location = locate(self._spark, join_path(self._path, name))
            file_system.delete(location, True)
        referenced = _referenced_paths(commit)
        self._retired = [name for name in self._written if name not in referenced]
        self._written = [name for name in self._written if name in referenced]


def _commit_file(version: int) -> str:
    return f"commits/{version:012d}.json"


def _referenced_paths(commit: _Commit) -> set[str]:
    return {folder for folder, _ in commit.layers} | {_commit_file(commit.version)}
