"""Strict parsers for CSV report lines and their fields. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

# A field with escaped (doubled) quotes matches as consecutive quoted segments. Possessive
# quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'(?:(?:"[^"\n]*")++|[^",\n]*)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_AFTER_COMMA_PATTERN = r',"?+((?<=")[^"]*(?:""[^"]*)*+|[^,]*)'

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\dT\d\d?:\d\d:\d\d(?:\z|\.\d{1,9}\z)"


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of columns into unquoted, untrimmed fields.

    A field must either contain no commas or double quotes, or be fully enclosed in double quotes
    with inner quotes doubled. Invalid quoting and empty lines return null. Spark's ``from_csv``
    is unsuitable because it requires a fixed schema and tolerates stray quotes.
    """
    line = as_column(line)
    escaped = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    # Lines never contain a newline, so it is a safe field delimiter while unescaping quotes.
    # Unlike ``transform``, this keeps the step inside whole-stage code generation.
    unescaped = F.split(
        F.replace(F.concat_ws("\n", escaped), F.lit('""'), F.lit('"')), "\n"
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), unescaped)
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. Whitespace and decimals are rejected."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("long")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text).try_cast("date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp with no time zone.

    The hour may be a single digit. Optional fractional seconds of one to nine digits are
    truncated to milliseconds.
    """
    text = as_column(text)
    truncated = F.when(
        text.contains("."), F.left(text, F.instr(text, ".") + 3)
    ).otherwise(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), truncated).try_cast("timestamp_ntz")
