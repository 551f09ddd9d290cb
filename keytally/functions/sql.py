"""The column functions, registered by name for SQL text and filter strings.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN <expression>``), so
Catalyst inlines their bodies: a query calling them gets the same native plan as the
DataFrame API, with no Python in it.  Names avoid the built-ins (``len`` and
``length`` stay Spark's).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from keytally.functions.dates import SALE_DATE_PATTERN
from keytally.functions.numbers import INT_TEXT_PATTERN
from keytally.functions.text import ASCII_WS_CLASS


def _raw(pattern: str) -> str:
    """A Spark SQL raw string literal holding a regular expression."""
    if "'" in pattern:
        raise ValueError("pattern must not contain a quote")
    return f"r'{pattern}'"


def _definitions() -> dict[str, str]:
    ws_tail = _raw(ASCII_WS_CLASS + r"+\z")
    ws = _raw(ASCII_WS_CLASS)
    return {
        "text_len": (
            "(s STRING) RETURNS INT "
            "RETURN CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)"
        ),
        "longer_than": (
            "(s STRING, n INT) RETURNS BOOLEAN "
            "RETURN CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT) > n"
        ),
        "addr_tokens": (
            "(s STRING) RETURNS ARRAY<STRING> RETURN CASE "
            "WHEN lower(s) = '' THEN array('') "
            f"WHEN regexp_replace(lower(s), {ws_tail}, '') = '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split(regexp_replace(lower(s), {ws_tail}, ''), {ws}, -1) END"
        ),
        "parse_count": (
            "(s STRING) RETURNS INT "
            f"RETURN try_cast(regexp_extract(s, {_raw(INT_TEXT_PATTERN)}, 1) AS INT)"
        ),
        "count_or_zero": (
            "(s STRING) RETURNS INT "
            f"RETURN coalesce(try_cast(regexp_extract(s, {_raw(INT_TEXT_PATTERN)}, 1) AS INT), 0)"
        ),
        "java_hash": (
            # Fold over code points; a supplementary one adds its two surrogate units.
            # The empty string splits into [''], whose single step adds 0.
            "(s STRING) RETURNS INT RETURN aggregate(split(s, '', -1), 0L, (h, c) -> "
            "CASE WHEN ascii(c) > 65535 "
            "THEN (h * 961 + (55296 + shiftright(ascii(c) - 65536, 10)) * 31 "
            "+ (56320 + ((ascii(c) - 65536) & 1023))) % 4294967296 "
            "ELSE (h * 31 + ascii(c)) % 4294967296 END, "
            "h -> CAST((h + 2147483648) % 4294967296 - 2147483648 AS INT))"
        ),
        "parse_sale_date": (
            "(s STRING) RETURNS DATE "
            f"RETURN try_cast(regexp_extract(s, {_raw(SALE_DATE_PATTERN)}, 1) AS DATE)"
        ),
        "previous_year": (
            "(d DATE) RETURNS DATE "
            "RETURN date_add(add_months(trunc(d, 'MM'), -12), day(d) - 1)"
        ),
    }


FUNCTION_NAMES = tuple(_definitions())


def register_functions(spark: SparkSession) -> tuple[str, ...]:
    """Register the column functions as temporary SQL functions; returns their names."""
    for name, body in _definitions().items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return FUNCTION_NAMES
