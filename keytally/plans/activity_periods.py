"""Questions about time that collector lines answer: which count held when, who was where on
the same days, how many users a span of days had, and when a city's collector was silent."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.numbers import count_or_zero
from keytally.operators.layout import tasks_for
from keytally.plans.lines import FILE_DATE
from keytally.session import job_folder
from keytally.sources import collector
from keytally.sources.tables import ACTIVITY_LINES, ACTIVITY_RECORDS, read_table

PAIR = ["city_id", "user_id"]
#: Days in one bucket of the search for stays that overlap.
DAYS_IN_BUCKET = 32

Span = tuple[dt.date, dt.date]
SPANS: list[Span] = [
    (dt.date(2016, 1, 1), dt.date(2016, 12, 31)), (dt.date(2016, 2, 29), dt.date(2016, 3, 6)),
    (dt.date(2016, 3, 20), dt.date(2016, 7, 10)), (dt.date(2016, 9, 1), dt.date(2016, 12, 31))]


def dated_lines(df: DataFrame) -> DataFrame:
    """city_id, user_id and day of well-formed lines whose file name holds a date."""
    day = F.regexp_extract("file_name", FILE_DATE, 0).try_cast("date")
    return collector.well_formed(df.select("file_name", "line")).select(*PAIR, day.alias("day")).where("day IS NOT NULL")


def counts_as_of(records: DataFrame, lines: DataFrame) -> DataFrame:
    """For each record, the line of its user and city that was current when it was loaded, and
    whether the record's count is below it.

    Lines and records of a (city, user) pair are read once in order of time, lines first where
    times are equal; the largest ``line_id`` so far is the current line.  Lines are first reduced
    to one for each pair and landing time.
    """
    landed = collector.well_formed(lines.select("line_id", "landed_at", "line")).groupBy(
        *PAIR, F.col("landed_at").alias("at")).agg(
        F.max("line_id").alias("line_id"), F.max_by(count_or_zero("cnt_text"), "line_id").alias("line_cnt"))
    loaded = records.select(*PAIR, F.col("loaded_at").alias("at"), "rec_id", count_or_zero("cnt").alias("cnt"))
    unknown = F.col("city_id").isNull() | F.col("user_id").isNull()
    so_far = Window.partitionBy(*PAIR).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = landed.unionByName(loaded.where(~unknown), allowMissingColumns=True).select(
        "rec_id", "cnt", F.max("line_id").over(so_far).alias("line_id"),
        F.max_by("line_cnt", "line_id").over(so_far).alias("line_cnt"))
    # Records without a city or user have no line; apart from the rest, they make no large group.
    every = both.where("rec_id IS NOT NULL").unionByName(loaded.where(unknown).select("rec_id", "cnt"), allowMissingColumns=True)
    return every.select("rec_id", "line_id", "cnt", "line_cnt", (F.col("cnt") < F.col("line_cnt")).alias("stale"))


def stays(df: DataFrame, most_days_apart: int = 7) -> DataFrame:
    """Runs of days of each user in each city (user_id, city_id, from_day, to_day); a day more than
    ``most_days_apart`` after the one before it starts a new stay."""
    by_day = Window.partitionBy("user_id", "city_id").orderBy("day")
    days = dated_lines(df).where("user_id <> ''").distinct().repartition(tasks_for(df), "user_id", "city_id")
    starts = (F.datediff("day", F.lag("day").over(by_day)) > most_days_apart).cast("int")
    return (days.withColumn("starts", starts).withColumn("stay", F.coalesce(F.sum("starts").over(by_day), F.lit(0)))
            .groupBy("user_id", "city_id", "stay").agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"))
            .drop("stay"))


def users_in_two_cities(df: DataFrame) -> DataFrame:
    """Two stays of one user in different cities with days in common, and those days.

    Stays meet in the buckets of days that they cover; a pair counts in the bucket of its first
    common day alone.
    """
    number = lambda day: F.floor(F.unix_date(day) / DAYS_IN_BUCKET)
    cut = stays(df).withColumn("bucket", F.explode(F.sequence(number("from_day"), number("to_day"))))
    side = lambda s: cut.select("user_id", "bucket", *[F.col(c).alias(c + s) for c in ("city_id", "from_day", "to_day")])
    pairs = side("_a").join(side("_b"), ["user_id", "bucket"]).where(
        "city_id_a < city_id_b AND from_day_a <= to_day_b AND from_day_b <= to_day_a")
    first, last = F.greatest("from_day_a", "from_day_b"), F.least("to_day_a", "to_day_b")
    return pairs.where(F.col("bucket") == number(first)).select(
        "user_id", F.col("city_id_a").alias("city_a"), F.col("city_id_b").alias("city_b"),
        first.alias("from_day"), last.alias("to_day"))


def store_daily_users(df: DataFrame, folder: str, bits: int = 14) -> None:
    """Write a sketch of the users of each city and day, replacing what ``folder`` held.

    The sketch passes over empty strings, so each user id gets a letter in front.
    """
    users = dated_lines(df).groupBy("city_id", "day").agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), F.col("user_id")), F.lit(bits)).alias("users"))
    users.write.mode("overwrite").parquet(folder)


def users_in_spans(spark: SparkSession, folder: str, spans: Sequence[Span] = tuple(SPANS)) -> DataFrame:
    """Estimated distinct users of each city in each span, both days included, from the stored
    sketches alone; a user active on several days counts once."""
    daily = spark.read.parquet(folder)
    wanted = F.broadcast(spark.createDataFrame(list(spans), "from_day date, to_day date"))
    return daily.join(wanted, F.col("day").between(F.col("from_day"), F.col("to_day"))).groupBy(
        "city_id", "from_day", "to_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_est"))


def delivery_sessions(df: DataFrame, silence: str = "12 hours") -> DataFrame:
    """Runs of file deliveries for each city and the hours of silence before each.

    A delivery landing more than ``silence`` after the city's previous one starts a new run.
    """
    files = collector.well_formed(df.select("file_name", "landed_at", "line")).groupBy(
        "city_id", "file_name", "landed_at").agg(F.count("*").alias("n"))
    runs = files.groupBy("city_id", F.session_window("landed_at", silence)).agg(
        F.min("landed_at").alias("started_at"), F.max("landed_at").alias("ended_at"),
        F.count("*").alias("deliveries"), F.sum("n").alias("lines"))
    before = F.lag("ended_at").over(Window.partitionBy("city_id").orderBy("started_at"))
    gap = F.timestamp_diff("MICROSECOND", before, F.col("started_at")) / 3_600_000_000
    return runs.select("city_id", "started_at", "ended_at", "deliveries", "lines", gap.alias("gap_hours"))


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def counts_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_as_of(read_table(spark, data_dir, ACTIVITY_RECORDS), read_table(spark, data_dir, ACTIVITY_LINES))


def users_in_two_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_in_two_cities(read_table(spark, data_dir, ACTIVITY_LINES))


def users_any_period_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    folder = os.path.join(root or job_folder(spark, "users_any_period", data_dir), "daily")
    store_daily_users(read_table(spark, data_dir, ACTIVITY_LINES), folder)
    return users_in_spans(spark, folder)


def delivery_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_sessions(read_table(spark, data_dir, ACTIVITY_LINES))
