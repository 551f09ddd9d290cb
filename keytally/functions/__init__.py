"""Column expressions with the JVM string and calendar rules of the source systems."""

from keytally.functions.dates import DateRange, parse_date_text, previous_year
from keytally.functions.numbers import count_or_zero, parse_int32
from keytally.functions.text import (
    hash_bucket,
    java_string_hash,
    longer_than,
    split_tokens,
    utf16_length,
)

__all__ = [
    "DateRange",
    "count_or_zero",
    "hash_bucket",
    "java_string_hash",
    "parse_date_text",
    "parse_int32",
    "previous_year",
    "utf16_length",
]
