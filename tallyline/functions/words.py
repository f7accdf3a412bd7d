"""Expressions for word tokenization and blank-line detection."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

# ASCII letters, optionally followed by an apostrophe and one lowercase letter.
WORD_PATTERN = r"[a-zA-Z]+('[a-z])?"


def extract_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Extract words in order, preserving case. ``we'll`` splits into ``we'l`` and ``l``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only. ``lower`` would also map characters such as the Kelvin sign to ASCII letters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or all Unicode whitespace. ``trim`` only handles ASCII spaces."""
    return as_column(line).rlike(r"\A\p{IsWhite_Space}*+\z")
