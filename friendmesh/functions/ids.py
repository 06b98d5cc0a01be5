"""Parsing expressions for the raw export formats.

The exports were produced (and historically consumed) by JVM code that splits
with ``String.split``: trailing empty fields vanish, interior empty fields are
kept.  Spark's ``split`` keeps trailing empties, so every split here first
strips trailing delimiters.  All expressions stay JVM-side and codegen'd.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign; leading zeros are allowed.  \z, not $:
# in Java regex $ also matches before a final line terminator such as \r.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def parse_long_id(token: Column) -> Column:
    """Trim spaces and read a decimal 64-bit integer; null when unusable.

    ``007`` reads as 7.  Empty, non-numeric (``x``, ``12a``, ``1e5``) and
    out-of-range tokens give null, never an error.
    """
    t = F.trim(token)
    return F.when(t.rlike(DECIMAL_INTEGER), t.try_cast("bigint"))


def strip_one_trailing_cr(text: Column) -> Column:
    """Remove a single carriage return at the very end (Windows line end)."""
    return F.when(text.endswith("\r"), F.substring(text, 1, F.length(text) - 1)).otherwise(text)


def strip_trailing(text: Column, delimiter: str) -> Column:
    """Remove every trailing occurrence of a single-character delimiter."""
    return F.rtrim(text, F.lit(delimiter))


def split_dropping_trailing(text: Column, delimiter: str) -> Column:
    """Split on a single-character delimiter, dropping trailing empty fields.

    Matches ``String.split``: ``"1,2,"`` gives two tokens, ``"1,,2"`` keeps its
    interior empty token.  Text that is empty, or only delimiters, gives an
    empty array (not ``[""]``).
    """
    escaped = "\\" + delimiter if delimiter in r"\.[]{}()*+-?^$|" else delimiter
    stripped = strip_trailing(text, delimiter)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, escaped, -1)
    )
