"""Test helpers for creating a SparkSession and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.session import session_builder


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local SparkSession that retries a failed task once. Results must not depend on its time zone."""
    spark = (
        session_builder("tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Float columns are compared last, since correct results may differ by rounding."""
    records = [tuple(row) for row in records]
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(records[0]) if records else 0), key=float_indices.__contains__
    )
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with floats equal to nine digits."""
    actual = rows(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the statement returns in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, rows(expected))


def write_files(directory: Path, files: Mapping[str, str | Sequence[str]]) -> str:
    """Write each file from a string or a sequence of lines, and return the directory path."""
    for name, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        )
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_output_lines(output_path: Path) -> list[str]:
    """Read the lines of a text file or a directory of part files without using Spark."""
    part_files = (
        [output_path] if output_path.is_file() else sorted(output_path.glob("part-*"))
    )
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def make_df(spark: SparkSession, data: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from an Arrow table, which, unlike a list of rows, needs no Python worker."""
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def make_arrow_table(data: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in data], arrow_schema
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
