"""Strict integer parsing of count text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.functions.text import ASCII_WS_CLASS

# Optional sign and ASCII digits, with ASCII white space around them.
INT_TEXT_PATTERN = rf"^{ASCII_WS_CLASS}*([+-]?[0-9]+){ASCII_WS_CLASS}*\z"


def parse_int32(s: Column | str) -> Column:
    """The signed 32-bit value of ``s``, or NULL when it is not one.

    Accepts an optional ``+``/``-`` and ASCII digits after trimming ASCII white
    space; decimals, exponents, full-width digits, empty text and values outside
    the INT range give NULL.  The digits are extracted first and then ``try_cast``,
    so no session setting changes the outcome.
    """
    col = F.col(s) if isinstance(s, str) else s
    return F.regexp_extract(col, INT_TEXT_PATTERN, 1).try_cast("int")


def count_or_zero(s: Column | str) -> Column:
    """``parse_int32`` with NULL and unreadable text counting as 0."""
    return F.coalesce(parse_int32(s), F.lit(0))
