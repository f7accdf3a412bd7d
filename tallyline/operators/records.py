"""Parse lines into typed records. These transformations need no shuffle and support streaming.

Each preserves the input columns, adds its own, and drops rows that fail to parse. With
``keep_all``, those rows are retained with a null in the new column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import csv_fields, parse_integer, parse_time


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    reparse a line for every predicate on its fields. It does not push a filter into a generator.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(row))
    )


def filter_matching_lines(
    lines: DataFrame, pattern: str, column: str = "line"
) -> DataFrame:
    """Keep the lines that contain a match for the regex ``pattern``."""
    return lines.filter(F.col(column).rlike(pattern))


def parse_csv(
    lines: DataFrame, column: str = "line", *, keep_all: bool = False
) -> DataFrame:
    """Add ``fields`` by parsing each line as one strict CSV record with any number of fields."""
    return _with_parsed_field(lines, "fields", csv_fields(column), keep_all)


def key_by_field(
    records: DataFrame, position: int, name: str = "key", *, keep_all: bool = False
) -> DataFrame:
    """Add the field at zero-based ``position`` as a key. It is used verbatim, even if empty."""
    keyed = records.withColumn(name, F.get("fields", position))
    return keyed if keep_all else keyed.filter(F.col(name).isNotNull())


def int_measure(
    records: DataFrame, position: int, name: str = "value", *, keep_all: bool = False
) -> DataFrame:
    """Add the field at ``position`` as a 64-bit integer."""
    return _with_parsed_field(
        records, name, parse_integer(F.get("fields", position)), keep_all
    )


def float_measure(records: DataFrame, position: int, name: str = "value") -> DataFrame:
    """Add the integer field at ``position`` as a 32-bit float. Non-integers such as ``2.5`` are still rejected."""
    return int_measure(records, position, name).withColumn(
        name, F.col(name).cast("float")
    )


def assign_event_time(
    records: DataFrame,
    position: int,
    name: str = "event_time",
    *,
    keep_all: bool = False
) -> DataFrame:
    """Add the field at ``position`` as the record's event time, with millisecond precision."""
    return _with_parsed_field(
        records, name, parse_time(F.get("fields", position)), keep_all
    )


def _with_parsed_field(
    df: DataFrame, name: str, value: Column, keep_all: bool
) -> DataFrame:
    parsed = with_parsed(df, **{name: value})
    return parsed if keep_all else parsed.filter(F.col(name).isNotNull())
