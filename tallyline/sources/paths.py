"""Path and glob utilities for Hadoop-compatible file systems."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_LITERAL_PREFIX = re.compile(r"(?:\\.|[^\\*?\[{])*", re.DOTALL)


def join_path(folder: str, *parts: str) -> str:
    """Join path components with slashes, preserving any URI scheme."""
    return "/".join([folder.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    location = hadoop_class(spark, "Path")(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(location)


def list_matches(spark: SparkSession, glob: str) -> Sequence[JavaObject]:
    """Return each match's ``FileStatus``. Literal paths are looked up directly, as Hadoop globs fail on colons."""
    file_system, pattern = locate(spark, glob)
    if escape_glob(glob) == glob:
        return (
            [file_system.getFileStatus(pattern)] if file_system.exists(pattern) else []
        )
    return file_system.globStatus(pattern) or []


def has_matches(spark: SparkSession, glob: str) -> bool:
    return len(list_matches(spark, glob)) > 0


def literal_prefix_depth(spark: SparkSession, glob: str) -> int:
    """Return the depth from the root of the wildcard-free base folder of a file path, folder or glob."""
    location = locate(spark, glob)[1]
    path = location.toUri().getPath()
    literal_prefix = _LITERAL_PREFIX.match(path)[0]
    if literal_prefix == path and any(
        status.isDirectory() for status in list_matches(spark, glob)
    ):
        return location.depth()
    return literal_prefix.count("/") - 1


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, location = locate(spark, path)
    file_system.mkdirs(location)


def require_folder(spark: SparkSession, path: str) -> None:
    file_system, location = locate(spark, path)
    if not file_system.isDirectory(location):
        raise FileNotFoundError(f"no such folder: {path}")


def require_path(path: str) -> str:
    """Reject an empty path, which would resolve to the root or working directory when joined."""
    if not path.strip():
        raise ValueError("the output path is empty")
    return path
