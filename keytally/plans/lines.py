"""Jobs over collector lines (``activity_lines``): raw tab-separated text.

Columns: ``line_id`` (collection order, unique), ``file_name``, ``landed_at``,
``line``.  Lines are parsed by ``keytally.sources.collector``; malformed lines (fewer
than four fields) never reach the rollups, and the quarantine jobs list them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.numbers import count_or_zero
from keytally.operators.aggregates import latest_per_key, latest_per_key_sum, salted_sum
from keytally.operators.layout import (
    SortKey,
    code_unit_key,
    hash_order,
    number_rows,
    place_in_buckets,
)
from keytally.operators.transforms import expand_with_constant
from keytally.session import job_folder, remove_at_exit, work_folder
from keytally.sources import collector
from keytally.sources.tables import ACTIVITY_LINES, read_table

#: The part of a text file that holds a line; places in it are plain numbers.
BLOCK = ("line_order.file", "line_order.block")
FILE_DATE = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LINES)


def activity_from_lines(df: DataFrame, order: str = "line_id") -> DataFrame:
    """Well-formed lines as ``city_id``, ``school_id``, ``user_id``, ``cnt_text``,
    the count (0 when unreadable) as ``n`` and the ordering column."""
    parsed = collector.well_formed(df.select(order, "line"))
    return parsed.select(
        order, "city_id", "school_id", "user_id", "cnt_text",
        count_or_zero("cnt_text").alias("n"),
    )


def scanned_fields(df: DataFrame) -> DataFrame:
    """The four text fields of every well-formed line, with its ``line_id``."""
    parsed = collector.well_formed(df.select("line_id", "line"))
    return parsed.select(
        "line_id", "city_id", "school_id", "user_id", F.col("cnt_text").alias("cnt")
    )


def malformed_lines(df: DataFrame) -> DataFrame:
    """Every line that cannot give four fields, with its field count."""
    bad = collector.malformed(df.select("line_id", "file_name", "line"))
    return bad.select("line_id", "file_name", "field_count", "line")


def write_quarantine(bad: DataFrame, quarantine_dir: str) -> int:
    """Write malformed lines to ``quarantine_dir`` (replacing what it held); log and return
    how many there are, which the written files know without being read."""
    bad.write.mode("overwrite").parquet(quarantine_dir)
    count = bad.sparkSession.read.schema(bad.schema).parquet(quarantine_dir).count()
    logging.getLogger("keytally").info("%d malformed lines set aside in %s", count, quarantine_dir)
    return count


def set_aside_malformed(df: DataFrame, quarantine_dir: str) -> int:
    """Keep the malformed lines of ``df`` in ``quarantine_dir``, so that none is lost
    silently, and return their number."""
    return write_quarantine(malformed_lines(df), quarantine_dir)


def latest_and_malformed(df: DataFrame, place: Column, bad: Column, quarantine_dir: str,
                         *within: str) -> DataFrame:
    """The last count of each city and user (by ``place``, in each ``within``), setting the
    malformed lines aside in the same pass over the text.

    One aggregation reduces the well-formed lines and hands on each malformed one, described by
    the struct ``bad``, as a group of its own.  Returns city_id, user_id, place, n and ``within``.
    """
    parsed = collector.parse_lines(df)
    reduced = parsed.groupBy("city_id", "user_id", *within, F.when(F.col("malformed"), bad).alias("bad")).agg(
        F.max(place).alias("place"), F.max_by(count_or_zero("cnt_text"), place).alias("n"))
    path = work_folder(df.sparkSession, "reduced-lines")
    reduced.write.parquet(path)
    remove_at_exit(df.sparkSession, path)
    stored = df.sparkSession.read.schema(reduced.schema).parquet(path)
    write_quarantine(stored.where("bad IS NOT NULL").select("bad.*"), quarantine_dir)
    return stored.where("bad IS NULL").drop("bad")


def latest_counts(df: DataFrame, order: str = "line_id") -> DataFrame:
    """Per (city, user): the latest line's ``order`` value and its count."""
    latest = latest_per_key(activity_from_lines(df, order), ["city_id", "user_id"], "n", order)
    return latest.select("city_id", "user_id", order, F.col("n").cast("int").alias("cnt"))


def city_totals(df: DataFrame, order: str = "line_id") -> DataFrame:
    """Per city, the BIGINT sum of each user's count on their latest line."""
    return latest_per_key_sum(
        activity_from_lines(df, order), "city_id", "user_id", "n", order, out="cnt"
    )


def city_rollup(df: DataFrame, constant: int = 70, order: str = "line_id",
                sort: Callable[[str, str], list[SortKey]] = hash_order,
                quarantine_dir: str | None = None) -> DataFrame:
    """Collector lines to two ordered rows per city: the latest-count total and the
    constant, numbered by ``sort`` (default: Java hash of the city, then value
    descending, then city).  ``order`` is the column giving file order.  With
    ``quarantine_dir`` the malformed lines are written there, in the same pass over the text.

    Plan: scan (pruned to ``line_id``, ``line``) -> parse -> hash aggregate by city
    and user -> hash aggregate by city -> expand -> range-partitioned sort.
    """
    if quarantine_dir is None:
        totals = city_totals(df, order)
    else:
        bad = F.struct("line_id", "file_name", "field_count", "line")
        latest = latest_and_malformed(df.select("line_id", "file_name", "line"), F.col("line_id"), bad, quarantine_dir)
        totals = latest.groupBy("city_id").agg(F.sum("n").cast("bigint").alias("cnt"))
    expanded = expand_with_constant(totals, "city_id", "cnt", constant)
    return number_rows(expanded, sort("city_id", "cnt"))


def city_rollup_from_text(spark: SparkSession, path: str, constant: int = 70,
                          quarantine_dir: str | None = None) -> DataFrame:
    """The ordered city rollup straight from collector text files under ``path``.

    Lines keep file order (file name, then position in the file), which decides the
    latest count of a user; malformed lines go to ``quarantine_dir`` when given.
    """
    files = collector.read_collector_files(spark, path)
    if quarantine_dir is None:
        latest = latest_in_each_block(activity_from_lines(files, "line_order"))
    else:
        bad = F.struct("file_name", "line_order", "field_count", "line")
        latest = latest_and_malformed(files, F.col("line_order.pos"), bad, quarantine_dir, *BLOCK).select(
            "city_id", "user_id", "n", F.struct("file", "block", F.col("place").alias("pos")).alias("line_order"))
    totals = latest_per_key_sum(latest, "city_id", "user_id", "n", "line_order", out="cnt")
    return number_rows(expand_with_constant(totals, "city_id", "cnt", constant), hash_order("city_id", "cnt"))


def latest_in_each_block(activity: DataFrame) -> DataFrame:
    """The last count of each city and user in every block of a text file.

    Places within a block are plain numbers, which a hash aggregate compares; only the rows
    left over need their whole ``line_order``, which takes a sort.
    """
    place = F.col("line_order.pos")
    last = activity.groupBy("city_id", "user_id", *BLOCK).agg(F.max(place).alias("pos"), F.max_by("n", place).alias("n"))
    return last.select("city_id", "user_id", "n", F.struct("file", "block", "pos").alias("line_order"))


def city_rollup_with_buckets(df: DataFrame, constant: int = 70, salts: int = 10,
                             buckets: int = 2) -> DataFrame:
    """The rollup as a chain of distribution steps: latest counts per user, a
    salted two-level sum per city, city totals placed in hash buckets, then the
    expansion and the ordered numbering.  ``bucket`` is the partition each city
    total sat in."""
    latest = latest_per_key(
        activity_from_lines(df), ["city_id", "user_id"], "n", "line_id", keep_order=True
    )
    totals = salted_sum(latest, "city_id", "n", ["city_id", "user_id"], salts=salts, out="cnt")
    placed = place_in_buckets(totals, "city_id", buckets)
    pair = F.array(F.lit(constant).cast("bigint"), F.col("cnt"))
    expanded = placed.select("city_id", F.explode(pair).alias("cnt"), "bucket")
    return number_rows(expanded, hash_order("city_id", "cnt"))


def top_cities(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the largest latest-count totals, ranked 1..k.

    ``orderBy().limit()`` runs as a per-task top-k, so only ``k`` rows per task move.
    """
    totals = city_totals(df)
    top = totals.orderBy(F.col("cnt").desc(), code_unit_key("city_id").asc()).limit(k)
    w = Window.orderBy(F.col("cnt").desc(), code_unit_key("city_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rnk"), "city_id",
        F.col("cnt").alias("total"),
    )


def city_user_counts(df: DataFrame) -> DataFrame:
    """Per city: distinct users and well-formed lines."""
    act = activity_from_lines(df)
    return act.groupBy("city_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("lines")
    )


def user_city_spread(df: DataFrame) -> DataFrame:
    """Per user id: distinct cities and well-formed lines."""
    act = activity_from_lines(df)
    return act.groupBy("user_id").agg(
        F.count_distinct("city_id").alias("cities"), F.count(F.lit(1)).alias("lines")
    )


def approx_users_per_city(df: DataFrame, bits: int = 14) -> DataFrame:
    """Per city, an estimate of distinct users within a few percent for every city.

    One HyperLogLog sketch per city, merged partially, so a hot city costs no more than
    others.  The sketch passes over empty strings, so each user id gets a letter in front.
    """
    user = F.concat(F.lit("u"), F.col("user_id"))
    return activity_from_lines(df).groupBy("city_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, bits)).cast("double").alias("users_est"))


def user_first_seen(df: DataFrame) -> DataFrame:
    """Per (city, user): the first well-formed line, the day it landed, and all lines.

    One hash aggregate with partial phase (``min`` and ``min_by`` over the unique
    ``line_id``), so a hot city or user is collapsed inside each task.
    """
    parsed = collector.well_formed(df.select("line_id", "landed_at", "line"))
    return parsed.groupBy("city_id", "user_id").agg(
        F.min("line_id").alias("first_line_id"),
        F.to_date(F.min_by("landed_at", "line_id")).alias("first_landed"),
        F.count(F.lit(1)).alias("lines"),
    )


def city_totals_by_landing_day(df: DataFrame) -> DataFrame:
    """Per city and landing day: the latest-count total as of the end of that day and
    the change from the city's previous landing day.

    As of a day, a user's count is the count on the largest ``line_id`` among lines
    landed up to that day, so a late file with small ids changes nothing.  Lines are
    first reduced to one row per (city, user, landing day), so the windows over a
    user's days see at most one row per calendar day however hot the user is; the
    per-city running sum then runs over one row per (city, day).
    """
    act = collector.well_formed(df.select("line_id", "landed_at", "line")).select(
        "city_id", "user_id", "line_id", F.to_date("landed_at").alias("day"),
        count_or_zero("cnt_text").alias("n"),
    )
    daily = act.groupBy("city_id", "user_id", "day").agg(
        F.max("line_id").alias("line_id"), F.max_by("n", "line_id").alias("n")
    )
    upto = (Window.partitionBy("city_id", "user_id").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    as_of = daily.withColumn("value", F.max_by("n", "line_id").over(upto))
    prev = Window.partitionBy("city_id", "user_id").orderBy("day")
    deltas = as_of.withColumn(
        "delta", F.col("value") - F.coalesce(F.lag("value").over(prev), F.lit(0))
    )
    changes = deltas.groupBy("city_id", "day").agg(F.sum("delta").cast("bigint").alias("change"))
    running = (Window.partitionBy("city_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return changes.select(
        "city_id", "day", F.sum("change").over(running).cast("bigint").alias("total"), "change"
    )


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Line texts that occur more than once, with copies and first and last ids."""
    return (
        df.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(F.col("copies") >= 2)
    )


def file_load_audit(df: DataFrame) -> DataFrame:
    """Per file and landing time: lines, malformed lines, first and last line id."""
    parsed = collector.parse_lines(df.select("line_id", "file_name", "landed_at", "line"))
    return parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def count_history(df: DataFrame) -> DataFrame:
    """Every period in which a line gave a user's current count in a city, so that past
    reports can be reproduced.

    The current line is the one with the largest ``line_id`` landed so far.  Lines are
    first reduced to one for each (city, user, landing time).
    """
    landed = collector.well_formed(df.select("line_id", "landed_at", "line")).groupBy(
        "city_id", "user_id", "landed_at").agg(
        F.max("line_id").alias("line_id"), F.max_by(count_or_zero("cnt_text"), "line_id").alias("cnt"))
    by_landing = Window.partitionBy("city_id", "user_id").orderBy("landed_at")
    before = F.max("line_id").over(by_landing.rowsBetween(Window.unboundedPreceding, -1))
    current = landed.withColumn("before", before).where("before IS NULL OR line_id > before")
    return current.select("city_id", "user_id", F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(by_landing).alias("valid_to"), "line_id", "cnt")


def learner_retention(df: DataFrame) -> DataFrame:
    """Of the users who start in a month, how many are active again in each later month.

    A line's month comes from the first date in its file name; lines of files without one
    are left out.  Repeated and late lines change nothing.
    """
    month = F.trunc(F.regexp_extract("file_name", FILE_DATE, 0).try_cast("date"), "MM")
    active = (collector.well_formed(df.select("file_name", "line")).select("user_id", month.alias("month"))
              .where("month IS NOT NULL").distinct())
    started = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort").cast("int")
    users = started.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("users"))
    first = F.first("users").over(Window.partitionBy("cohort").orderBy("months_later"))
    return users.select("cohort", "months_later", "users", (F.col("users") / first).alias("share"))


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def tsv_scan_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    # The quarantine is a filter and a write, cheapest on the table as stored.
    raw = read_table(spark, data_dir, ACTIVITY_LINES)
    set_aside_malformed(raw, root or job_folder(spark, "tsv_scan_malformed", data_dir))
    return scanned_fields(lines(spark, data_dir))


def malformed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_lines(lines(spark, data_dir))


def latest_count_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_counts(lines(spark, data_dir))


def city_rollup_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return city_rollup(lines(spark, data_dir), 70,
                       quarantine_dir=root or job_folder(spark, "city_rollup_malformed", data_dir))


def city_rollup_with_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_rollup_with_buckets(lines(spark, data_dir))


def top_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities(lines(spark, data_dir), 10)


def city_user_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_user_counts(lines(spark, data_dir))


def user_city_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_city_spread(lines(spark, data_dir))


def approx_users_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_users_per_city(lines(spark, data_dir))


def user_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_first_seen(lines(spark, data_dir))


def city_totals_by_landing_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_totals_by_landing_day(lines(spark, data_dir))


def duplicate_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lines(lines(spark, data_dir))


def file_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_load_audit(lines(spark, data_dir))


def count_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_history(lines(spark, data_dir))


def learner_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learner_retention(lines(spark, data_dir))
