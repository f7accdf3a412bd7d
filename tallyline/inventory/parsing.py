"""The inventory report format and the stages that parse its lines into readings.

- A *data line* contains a match for the item id pattern. Titles and headers do not.
- A *record* is a data line that is strict CSV and has an item field.
- A *reading* is a record with a valid timestamp and a valid quantity.

Every function takes a batch or streaming DataFrame with a ``line`` column and preserves its other columns.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import csv_fields, parse_integer, parse_time
from tallyline.operators.records import (
    assign_event_time,
    int_measure,
    filter_matching_lines,
    key_by_field,
    parse_csv,
    with_parsed,
)

# Identifies data lines. Deliberately permissive: it is unanchored, so nine digits also match.
ID_PATTERN = r"\w{3}\d{6}"
WELL_FORMED_ID_PATTERN = r"\A[A-Z]{3}[0-9]{6}\z"

TIME_FIELD, ITEM_FIELD, DESCRIPTION_FIELD, QUANTITY_FIELD = range(4)

_PARSED_TIME = "_parsed_event_time"
_PARSED_QUANTITY = "_parsed_qty"


def data_lines(lines: DataFrame) -> DataFrame:
    return filter_matching_lines(lines, ID_PATTERN)


def parse_records(lines: DataFrame, *, keep_all: bool = False) -> DataFrame:
    """Parse lines into records with their ``fields`` and raw ``item_id``.

    With ``keep_all``, non-record lines are retained with a null ``item_id``.
    """
    keyed = key_by_field(
        parse_csv(lines, keep_all=keep_all), ITEM_FIELD, "item_id", keep_all=keep_all
    )
    if keep_all:
        return keyed.withColumn("item_id", F.when(_is_data_line(), F.col("item_id")))
    return keyed.filter(_is_data_line())


def preparse_columns(records: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse ``event_time`` and ``qty``, if listed in ``columns``, before the records are cached.

    No rows are dropped here. ``with_event_time`` and ``with_quantity`` filter them later without reparsing.
    """
    if "event_time" in columns:
        records = assign_event_time(records, TIME_FIELD, _PARSED_TIME, keep_all=True)
    if "qty" in columns:
        records = int_measure(records, QUANTITY_FIELD, _PARSED_QUANTITY, keep_all=True)
    return records


def with_quantity(records: DataFrame) -> DataFrame:
    """Add ``qty`` and drop records without a valid quantity."""
    if _PARSED_QUANTITY in records.columns:
        return records.withColumn("qty", F.col(_PARSED_QUANTITY)).filter(
            F.isnotnull("qty")
        )
    return int_measure(records, QUANTITY_FIELD, "qty")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop records without a valid timestamp."""
    if _PARSED_TIME in records.columns:
        return records.withColumn("event_time", F.col(_PARSED_TIME)).filter(
            F.isnotnull("event_time")
        )
    return assign_event_time(records, TIME_FIELD)


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse lines into readings with ``item_id``, ``event_time`` and ``qty``."""
    return with_quantity(with_event_time(parse_records(lines)))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_readings``, but skip the id pattern check so rows with truncated ids are kept."""
    return with_quantity(
        with_event_time(key_by_field(parse_csv(lines), ITEM_FIELD, "item_id"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its parseable fields as typed columns and its first failed validation check.

    ``reason`` is null for a valid reading.
    """
    parsed = with_parsed(
        with_parsed(lines, fields=csv_fields("line")),
        event_time=parse_time(F.get("fields", TIME_FIELD)),
        item_id=F.get("fields", ITEM_FIELD),
        description=F.get("fields", DESCRIPTION_FIELD),
        qty=parse_integer(F.get("fields", QUANTITY_FIELD)),
    )
    reason = (
        F.when(F.col("line").isNull() | ~_is_data_line(), "no_id_pattern")
        .when(F.col("fields").isNull(), "bad_csv")
        .when(F.col("item_id").isNull(), "no_item_field")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("qty").isNull(), "bad_quantity")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def _is_data_line() -> Column:
    """Match ``ID_PATTERN`` against the item field first, which is much faster and implies a match in the line."""
    return F.when(F.col("item_id").rlike(ID_PATTERN), True).otherwise(
        F.col("line").rlike(ID_PATTERN)
    )
