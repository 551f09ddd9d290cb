"""Keyed aggregates: latest value per key, plain and salted sums, period sums.

All of them are native aggregates with a partial (map-side) phase, so a hot group is
collapsed inside each task before the shuffle and skewed keys cost little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.dates import DateRange


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], value: str,
                   order: str, *, keep_order: bool = True) -> DataFrame:
    """One row per key with ``value`` from the row with the largest ``order``.

    ``order`` must be unique and non-NULL (a load or line id); a single BIGINT order
    keeps this a hash aggregate.  NULL keys form groups of their own.  With
    ``keep_order`` the winning ``order`` comes out too.
    """
    aggs = [F.max_by(F.col(value), F.col(order)).alias(value)]
    if keep_order:
        aggs.insert(0, F.max(order).alias(order))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def latest_per_key_sum(df: DataFrame, group: str | Sequence[str], key: str | Sequence[str],
                       value: str, order: str, *, out: str | None = None) -> DataFrame:
    """Per ``group``, the BIGINT sum over keys of each key's latest ``value``.

    Two hash aggregates: by group and key (latest value), then by group (sum).  A key
    that appears again replaces its earlier value instead of adding to it.
    """
    groups = _cols(group)
    latest = latest_per_key(df, groups + _cols(key), value, order, keep_order=False)
    return latest.groupBy(*groups).agg(F.sum(value).cast("bigint").alias(out or value))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str,
               *, out: str | None = None) -> DataFrame:
    """Plain BIGINT sum of ``value`` per key, partial then final."""
    return df.groupBy(*_cols(key)).agg(F.sum(value).cast("bigint").alias(out or value))


def salted_sum(df: DataFrame, key: str | Sequence[str], value: str, row_id: str | Sequence[str],
               *, salts: int = 10, out: str | None = None) -> DataFrame:
    """Sum per key through ``salts`` partial groups per key, then a final sum.

    The salt is a hash of the row's own id, not a random number, so a retried task
    puts every row into the same partial group again.  Keys are never altered.
    """
    keys = _cols(key)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in _cols(row_id)]), F.lit(salts))
    partial = (
        df.withColumn("_salt", salt)
        .groupBy(*keys, "_salt")
        .agg(F.sum(value).cast("bigint").alias("_part"))
    )
    return partial.groupBy(*keys).agg(F.sum("_part").cast("bigint").alias(out or value))


def period_sum_columns(date: Column, amount: Column, current: DateRange
                       ) -> tuple[Column, Column]:
    """Aggregate columns summing ``amount`` inside ``current`` and the year before.

    Both are 0.0 when no row falls inside.  A row inside both ranges (ranges longer
    than a year) counts in both.
    """
    previous = current.previous_year()
    cur = F.coalesce(F.sum(F.when(current.contains(date), amount)), F.lit(0.0))
    prev = F.coalesce(F.sum(F.when(previous.contains(date), amount)), F.lit(0.0))
    return cur.cast("double"), prev.cast("double")


def growth_percent(cur: Column, prev: Column) -> Column:
    """``(cur - prev) / prev * 100``, or 0.0 when ``prev`` is 0."""
    return F.when(prev == 0, F.lit(0.0)).otherwise((cur - prev) / prev * 100).cast("double")


def period_sums(df: DataFrame, date: str, amount: str, current: DateRange,
                group: str | Sequence[str] = ()) -> DataFrame:
    """``cur`` and ``prev`` period totals, per group or over the whole table in one pass."""
    cur, prev = period_sum_columns(F.col(date), F.col(amount), current)
    groups = _cols(group) if group else []
    return df.groupBy(*groups).agg(cur.alias("cur"), prev.alias("prev"))


def year_on_year(df: DataFrame, date: str, amount: str, current: DateRange,
                 group: str | Sequence[str] = (), *, out: str = "growth") -> DataFrame:
    """Growth in percent of ``current`` over the same range a year earlier.

    Without groups the result is one row, also for empty input.
    """
    sums = period_sums(df, date, amount, current, group)
    groups = _cols(group) if group else []
    return sums.select(*groups, growth_percent(F.col("cur"), F.col("prev")).alias(out))
