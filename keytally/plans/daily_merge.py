"""Each user's latest count per city and the city totals, kept in stored tables as days land.

Lines are merged by the day on which they landed.  A step merges some of the days not yet
merged and writes, below ``root``:

* ``changes``: the (city, user) pairs whose count the step replaced, with the old count;
* ``totals``: the city totals after the step, corrected by those differences alone;
* ``base``, now and then: all pairs so far, so that reading needs only the changes since;
* ``steps``, last of all: which days the step merged.

Readers only look at steps that are listed there, so a stopped run leaves no trace, and the
next one goes on with the first day not yet merged.  A day that is merged already is left out
unless it now holds other lines; those are then merged by their ``line_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.numbers import count_or_zero
from keytally.session import job_folder
from keytally.sources import collector
from keytally.sources.sinks import read_parquet_or_none
from keytally.sources.tables import ACTIVITY_LINES, read_table

PAIR = ["city_id", "user_id"]
LATEST_SCHEMA = "city_id string, user_id string, line_id bigint, cnt int"
TOTALS_SCHEMA = "city_id string, total bigint, changed_on date"
STEP_SCHEMA = "day date, lines bigint, content bigint, base int"
#: Landing days in one step.  A stopped run repeats at most one step.
DAYS_AT_ONCE = 150
#: Steps after which all pairs are written anew as the base.
STEPS_PER_BASE = 8


def _table(root: str, name: str, step: int) -> str:
    return os.path.join(root, name, f"step={step}")


def last_step(spark: SparkSession, root: str) -> tuple[int, int]:
    """The newest finished step and its base, -1 where there is none."""
    steps = read_parquet_or_none(spark, os.path.join(root, "steps"))
    newest = steps.agg(F.max("step"), F.max("base")).first() if steps is not None else (-1, -1)
    return newest[0], newest[1]


def merge_latest(rows: DataFrame, *more_keys: str) -> DataFrame:
    """Per city, user and ``more_keys`` the row with the largest ``line_id``."""
    return rows.groupBy(*PAIR, *more_keys).agg(
        F.max("line_id").alias("line_id"), F.max_by("cnt", "line_id").alias("cnt"))


def read_latest_table(spark: SparkSession, root: str) -> DataFrame:
    """Every (city, user) with its latest line and count as of the last finished step."""
    step, base = last_step(spark, root)
    if step < 0:
        return spark.createDataFrame([], LATEST_SCHEMA)
    changes = spark.read.parquet(os.path.join(root, "changes")).where(
        F.col("step").between(base + 1, step)).select(*PAIR, "line_id", "cnt")
    if base >= 0:
        changes = changes.unionByName(spark.read.parquet(_table(root, "base", base)))
    return merge_latest(changes)


def read_city_totals(spark: SparkSession, root: str) -> DataFrame:
    """City totals as of the last finished step, with the day that last changed each."""
    step, _ = last_step(spark, root)
    return spark.read.parquet(_table(root, "totals", step)) if step >= 0 else spark.createDataFrame([], TOTALS_SCHEMA)


def days_to_merge(df: DataFrame, root: str) -> list[tuple]:
    """(day, lines, content) of each landing day whose lines no step has merged, in order."""
    days = df.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_id")).alias("content"))
    merged = read_parquet_or_none(df.sparkSession, os.path.join(root, "steps"))
    if merged is not None:
        days = days.join(merged, ["day", "lines", "content"], "left_anti")
    return [tuple(r) for r in days.orderBy("day").collect()]  # one row for each calendar day


def changed_pairs(daily: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``daily`` (city, user, day, line_id, cnt) that replace an older line, or are
    the first of their pair, with the count they replace as ``old``."""
    line = F.struct("line_id", "cnt")
    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max(line).over(earlier), F.col("known"))
    return (daily.join(known.select(*PAIR, line.alias("known")), PAIR, "left").withColumn("before", before)
            .where("before IS NULL OR line_id > before.line_id")
            .select(*PAIR, "day", "line_id", "cnt", F.col("before.cnt").alias("old")))


def corrected_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` with the differences that ``changes`` make to the cities they touch."""
    daily = changes.groupBy("city_id", "day").agg(F.sum(F.col("cnt").cast("long") - F.coalesce("old", F.lit(0))).alias("total"))
    new = daily.groupBy("city_id").agg(F.sum("total").alias("total"), F.min("day").alias("first_day"),
                                       F.max(F.when(F.col("total") != 0, F.col("day"))).alias("changed_on"))
    return totals.unionByName(new, allowMissingColumns=True).groupBy("city_id").agg(
        F.sum("total").alias("total"), F.coalesce(F.max("changed_on"), F.min("first_day")).alias("changed_on"))


def merge_days(df: DataFrame, root: str, days_at_once: int = DAYS_AT_ONCE) -> None:
    """Merge the lines of ``df`` into the tables below ``root``, ``days_at_once`` landing days in a step."""
    spark = df.sparkSession
    pending = days_to_merge(df, root)
    for first in range(0, len(pending), days_at_once):
        days = pending[first:first + days_at_once]
        step, base = last_step(spark, root)
        step += 1
        some = df.where(F.to_date("landed_at").isin([d[0] for d in days])).select("line_id", "landed_at", "line")
        daily = merge_latest(collector.well_formed(some).select(
            *PAIR, "line_id", count_or_zero("cnt_text").alias("cnt"), F.to_date("landed_at").alias("day")), "day")
        changed_pairs(daily, read_latest_table(spark, root)).write.mode("overwrite").parquet(_table(root, "changes", step))
        changes = spark.read.parquet(_table(root, "changes", step))
        corrected_totals(read_city_totals(spark, root), changes).write.mode("overwrite").parquet(_table(root, "totals", step))
        if step - base >= STEPS_PER_BASE:
            merge_latest(read_latest_table(spark, root).unionByName(changes.select(*PAIR, "line_id", "cnt"))).write.mode(
                "overwrite").parquet(_table(root, "base", step))
            base = step
        spark.createDataFrame([(*day, base) for day in days], STEP_SCHEMA).coalesce(1).write.mode(
            "overwrite").parquet(_table(root, "steps", step))


def upsert_latest_by_day(df: DataFrame, root: str, days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Merge collector lines into the latest-count table at ``root`` and return it.

    Lines may come in any order and more than once, also for days merged before.
    """
    merge_days(df, root, days_at_once)
    return read_latest_table(df.sparkSession, root)


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def latest_count_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    source = read_table(spark, data_dir, ACTIVITY_LINES)
    return upsert_latest_by_day(source, root or job_folder(spark, "latest_count_upsert", data_dir))


def city_rollup_incremental_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """City totals, corrected as each day's lines land for the users that changed."""
    root = root or job_folder(spark, "city_rollup_incremental", data_dir)
    merge_days(read_table(spark, data_dir, ACTIVITY_LINES), root)
    return read_city_totals(spark, root)
