"""Output path validation that prevents a job from overwriting anything but its own previous output."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import SparkSession

from tallyline.sources.paths import (
    escape_glob,
    hadoop_class,
    join_path,
    list_matches,
    locate,
    require_path,
)

# Matches the files and folders left by a completed or interrupted Spark write.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,__magic*,part-[0-9][0-9][0-9][0-9][0-9]*,.spark-staging-*,.*.crc}"


@dataclass(frozen=True)
class Output:
    """A folder of part files, optionally partitioned by ``partition_column``, or a single file if ``is_file``."""

    path: str
    is_file: bool = False
    partition_column: str | None = None


def validate_outputs(
    spark: SparkSession,
    outputs: Iterable[Output | str | None],
    input_path: str | None = None,
) -> None:
    """Raise a ``ValueError`` unless every output can safely be written, now and on a rerun.

    An output must not contain another output, overlap the input, or contain anything the job
    would not have written itself. String paths are treated as folders, and ``None`` is ignored.
    """
    outputs = [
        Output(output) if isinstance(output, str) else output
        for output in outputs
        if output is not None
    ]
    full_paths = [
        join_path(locate(spark, require_path(output.path))[1].toString(), "")
        for output in outputs
    ]
    for parent, child in permutations(full_paths, 2):
        if child.startswith(parent):
            raise ValueError(
                f"the output path {parent} holds {child}, which the job also uses"
            )
    for output in outputs:
        if input_path is not None and _overlaps_input(spark, output, input_path):
            raise ValueError(
                f"the output path {output.path} overlaps {input_path}, which the job also uses"
            )
        if not _is_replaceable(spark, output):
            reason = (
                "is a folder"
                if output.is_file
                else "holds something other than Spark output"
            )
            raise ValueError(f"the output path {output.path} {reason}")


def _overlaps_input(spark: SparkSession, output: Output, glob: str) -> bool:
    """Return whether the glob can match the output, a path under it, or a folder whose scan would include it."""
    output_uri = locate(spark, output.path)[1].toUri()
    input_uri = locate(spark, glob)[1].toUri()
    if (output_uri.getScheme(), output_uri.getAuthority()) != (
        input_uri.getScheme(),
        input_uri.getAuthority(),
    ):
        return False
    output_parts = _split_path(output_uri.getPath())
    for expanded_glob in hadoop_class(spark, "GlobExpander").expand(
        input_uri.getPath()
    ):
        glob_parts = _split_path(expanded_glob)
        relative_depth = len(output_parts) - len(glob_parts)
        may_overlap = (
            relative_depth in (0, 1)
            if output.is_file
            else relative_depth <= 0 or output.partition_column
        )
        matchers = map(hadoop_class(spark, "GlobPattern"), glob_parts)
        if may_overlap and all(
            matcher.matches(part)
            for matcher, part in zip(matchers, output_parts, strict=False)
        ):
            return True
    return False


def _split_path(path: str) -> list[str]:
    return [part for part in path.split("/") if part]


def _is_replaceable(spark: SparkSession, output: Output) -> bool:
    file_system, location = locate(spark, output.path)
    if not file_system.exists(location):
        return True
    if output.is_file or not file_system.isDirectory(location):
        return output.is_file and not file_system.isDirectory(location)

    def count_matches(*glob_parts: str) -> int:
        return len(
            list_matches(spark, join_path(escape_glob(output.path), *glob_parts))
        )

    n_unexpected = len(file_system.listStatus(location)) - count_matches(
        _SPARK_OUTPUT_GLOB
    )
    if output.partition_column is not None:
        glob = f"{output.partition_column}=*"
        n_unexpected += (
            count_matches(glob, "*")
            - count_matches(glob, _SPARK_OUTPUT_GLOB)
            - count_matches(glob)
        )
    return n_unexpected == 0
