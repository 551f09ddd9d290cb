"""Row transforms: the constant expansion and the date range filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.dates import DateRange


def expand_with_constant(df: DataFrame, key: str, value: str, constant: int = 70) -> DataFrame:
    """Two rows per input row: ``(key, constant)`` and ``(key, value)``.

    Both stay when the value equals the constant.  Narrow: no shuffle.
    """
    pair = F.array(F.lit(constant).cast("bigint"), F.col(value).cast("bigint"))
    return df.select(F.col(key), F.explode(pair).alias(value))


def filter_date_range(df: DataFrame, date: str, rng: DateRange) -> DataFrame:
    """Rows whose ``date`` lies strictly inside ``rng``; NULL dates are dropped."""
    return df.filter(rng.contains(F.col(date)))
