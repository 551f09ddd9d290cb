"""Jobs over ``activity_records``: activity already loaded as named text columns.

Columns: ``rec_id`` (load order, unique), ``city_id``, ``school_id``, ``user_id``,
``cnt`` (text) and ``loaded_at``.  Counts are read strictly (see
``keytally.functions.numbers``); NULL and unreadable counts count as 0 unless a job
says otherwise.  Every ``*_job(spark, data_dir)`` reads the table from ``data_dir``
and returns a lazy DataFrame, except where a step must write (positions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.numbers import count_or_zero, parse_int32
from keytally.functions.text import hash_bucket as bucket_of
from keytally.functions.text import java_string_hash, split_tokens
from keytally.operators.aggregates import (
    latest_per_key,
    latest_per_key_sum,
    salted_sum,
    sum_by_key,
)
from keytally.operators.layout import code_unit_key, hash_order, number_rows, place_in_buckets
from keytally.operators.layout import rebalance as rebalance_rows
from keytally.operators.transforms import expand_with_constant as expand
from keytally.session import remove_at_exit, work_folder
from keytally.sources.tables import ACTIVITY_RECORDS, LEARNERS, read_table

RECORD_COLUMNS = ["rec_id", "city_id", "school_id", "user_id", "cnt", "loaded_at"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_RECORDS)


def with_count(df: DataFrame, out: str = "n") -> DataFrame:
    """Add the count read from ``cnt`` text, 0 when NULL or unreadable."""
    return df.withColumn(out, count_or_zero("cnt"))


# --- typed columns -----------------------------------------------------------------

def coerce_counts(df: DataFrame) -> DataFrame:
    """``rec_id`` and ``cnt`` as a 32-bit integer, NULL when the text is not one."""
    return df.select("rec_id", parse_int32("cnt").alias("cnt"))


# --- per-city sums -----------------------------------------------------------------

def city_latest_totals(df: DataFrame) -> DataFrame:
    """Per city, the BIGINT sum of each user's count on their latest record."""
    return latest_per_key_sum(with_count(df), "city_id", "user_id", "n", "rec_id", out="cnt")


def city_sums(df: DataFrame) -> DataFrame:
    """Per city, the plain BIGINT sum of every record's count."""
    return sum_by_key(with_count(df), "city_id", "n", out="cnt")


def city_salted_sums(df: DataFrame, salts: int = 10) -> DataFrame:
    """``city_sums`` through ``salts`` partial groups per city (for hot cities)."""
    return salted_sum(with_count(df), "city_id", "n", "rec_id", salts=salts, out="cnt")


def city_school_totals(df: DataFrame) -> DataFrame:
    """Per city and school, the sum of each user's latest count there."""
    return latest_per_key_sum(
        with_count(df), ["city_id", "school_id"], "user_id", "n", "rec_id", out="cnt"
    )


def expanded_city_totals(df: DataFrame, constant: int = 70) -> DataFrame:
    """Two rows per city: the constant and the latest-count total."""
    return expand(city_latest_totals(df), "city_id", "cnt", constant)


# --- order and placement -----------------------------------------------------------

def hash_sorted_sums(df: DataFrame) -> DataFrame:
    """Plain per-city sums numbered by Java hash of the city, then sum descending."""
    return number_rows(city_sums(df), hash_order("city_id", "cnt"))


def city_rollup_from_records(df: DataFrame, constant: int = 70) -> DataFrame:
    """The ordered city rollup (total and constant rows) from loaded records."""
    return number_rows(expanded_city_totals(df, constant), hash_order("city_id", "cnt"))


def sorted_records(df: DataFrame, most_cities: int = 1_000_000) -> DataFrame:
    """Whole records numbered by hash of city, count descending, city, ``rec_id``.

    Each distinct city is hashed once.  Up to ``most_cities`` of them are broadcast to the
    records; more are joined by a shuffle.  The sort is a range-partitioned global sort, so a
    hot city spreads over several tasks.
    """
    cities = df.select(F.col("city_id").alias("_city")).where("_city IS NOT NULL").distinct().withColumn(
        "_hash", java_string_hash("_city"))
    path = work_folder(df.sparkSession, "city-hashes")
    cities.write.parquet(path)
    remove_at_exit(df.sparkSession, path)
    hashed = df.sparkSession.read.parquet(path)
    if hashed.count() <= most_cities:
        hashed = F.broadcast(hashed)
    keyed = with_count(df.select(*RECORD_COLUMNS), "_n").join(hashed, F.col("city_id") == F.col("_city"), "left")
    order = [(F.col("_hash"), False), *hash_order("city_id", "_n", "rec_id")[1:]]
    return number_rows(keyed, order, pos_type="bigint").drop("_n", "_city", "_hash")


def city_buckets(df: DataFrame, n: int = 2) -> DataFrame:
    """Each distinct city with its bucket, the rows placed in partition = bucket."""
    cities = df.select("city_id").distinct()
    return place_in_buckets(cities, "city_id", n).select("city_id", "bucket")


def rebalanced(df: DataFrame, counts: tuple[int, ...] = (5, 2)) -> DataFrame:
    """The records redistributed over 5 and then 2 partitions, those of a school sent together."""
    return rebalance_rows(df.select(*RECORD_COLUMNS), *counts, near=["city_id", "school_id"])


def bucket_sizes(df: DataFrame, n: int = 2) -> DataFrame:
    """Records and distinct cities per hash bucket, every bucket listed.

    Records are counted per city first, so the hash runs once per city.
    """
    per_city = df.groupBy("city_id").agg(F.count(F.lit(1)).alias("records"))
    per_bucket = (
        per_city.withColumn("bucket", bucket_of("city_id", n))
        .groupBy("bucket")
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("cities"))
    )
    domain = df.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"))
    return domain.join(F.broadcast(per_bucket), "bucket", "left").select(
        "bucket",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
    )


def city_hashes(df: DataFrame) -> DataFrame:
    """Java string hash of each distinct non-NULL city id."""
    cities = df.select("city_id").filter(F.col("city_id").isNotNull()).distinct()
    return cities.select("city_id", java_string_hash("city_id").alias("h"))


def hash_collisions(df: DataFrame) -> DataFrame:
    """Hash values shared by two or more distinct city ids, with the ids listed.

    Groups are counted first; only hashes with a collision collect their ids.
    """
    hashes = city_hashes(df)
    shared = hashes.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    members = hashes.join(shared, "h", "left_semi")
    listed = members.groupBy("h").agg(
        F.sort_array(F.collect_list(F.struct(code_unit_key("city_id").alias("k"),
                                             F.col("city_id").alias("v")))).alias("_c")
    )
    return listed.select(
        "h",
        F.transform("_c", lambda c: c["v"]).alias("cities"),
        F.size("_c").cast("int").alias("n"),
    )


# --- cleaning and audits -----------------------------------------------------------

def first_loads(df: DataFrame) -> DataFrame:
    """Records without their repeated loads: per equal (city, school, user, cnt),
    NULLs equal, the record with the smallest ``rec_id``."""
    keys = ["city_id", "school_id", "user_id", "cnt"]
    firsts = df.groupBy(*keys).agg(
        F.min("rec_id").alias("rec_id"),
        F.min_by("loaded_at", "rec_id").alias("loaded_at"),
    )
    return firsts.select(*RECORD_COLUMNS)


def count_audit(df: DataFrame) -> DataFrame:
    """Per city: all records, NULL counts and counts that are not 32-bit integers."""
    parsed = parse_int32("cnt")
    return df.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("cnt").isNull()).alias("null_cnt"),
        F.count_if(F.col("cnt").isNotNull() & parsed.isNull()).alias("bad_cnt"),
    )


# --- rankings and estimates --------------------------------------------------------

def top_users(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the largest latest count per city.

    Ties go to the smaller user id by code units.  ``row_number() <= k`` lets Spark
    keep only ``k`` rows per city in each task before the shuffle, so a hot city
    does not move all its users to one task.
    """
    latest = latest_per_key(
        with_count(df.filter(F.col("user_id").isNotNull()), "cnt_n"),
        ["city_id", "user_id"], "cnt_n", "rec_id", keep_order=False,
    )
    w = Window.partitionBy("city_id").orderBy(F.col("cnt_n").desc(), F.col("_uk").asc())
    keyed = latest.withColumn("_uk", code_unit_key("user_id"))
    ranked = keyed.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= k)
    return ranked.select(
        "city_id", F.col("rnk").cast("int"), "user_id", F.col("cnt_n").cast("int").alias("cnt")
    )


def count_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city, the number of readable counts and their approximate p50 and p90.

    ``percentile_approx`` keeps a bounded sketch per group with partial merges; its
    rank error is at most ``n / accuracy``.
    """
    counts = df.select("city_id", parse_int32("cnt").alias("c")).filter(F.col("c").isNotNull())
    q = F.percentile_approx("c", [0.5, 0.9], accuracy)
    return counts.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city_id", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


# --- learners joined with activity ---------------------------------------------------

def user_totals(activity: DataFrame) -> DataFrame:
    """Per learner id found in the activity: the sum of latest counts and the cities.

    A user id matches when it is a learner id in plain decimal.  Activity is reduced
    to one row per (city, user) and then one per user before anything is joined.
    """
    latest = latest_per_key(
        with_count(activity, "cnt_n"), ["city_id", "user_id"], "cnt_n", "rec_id",
        keep_order=False,
    )
    plain = latest.filter(F.col("user_id").rlike(r"^(0|[1-9][0-9]*)\z"))
    return plain.groupBy(F.col("user_id").try_cast("bigint").alias("id")).agg(
        F.sum("cnt_n").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("cities"),
    ).filter(F.col("id").isNotNull())


def learner_totals(learners: DataFrame, activity: DataFrame) -> DataFrame:
    """Per learner: name, the sum of their latest counts over cities, and cities.

    The per-user totals are joined to the register on the numeric id; Spark plans
    a shuffle join (or a broadcast when its size estimate is small).
    """
    joined = learners.select("id", "name").join(user_totals(activity), "id", "left")
    return joined.select(
        "id", "name",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
    )


def activity_by_province(learners: DataFrame, activity: DataFrame) -> DataFrame:
    """Per province (first lower-cased address token, NULL when the address has
    none): learners, learners with any matched activity, and the sum of their latest
    counts.

    One join of the register with per-user totals, then a grouping that aggregates
    partially, so a large province is collapsed inside each task.
    """
    places = learners.select(
        "id", F.try_element_at(split_tokens("addr"), F.lit(1)).alias("province")
    )
    joined = places.join(user_totals(activity), "id", "left")
    return joined.groupBy("province").agg(
        F.count(F.lit(1)).alias("learners"),
        F.count_if(F.coalesce(F.col("cities"), F.lit(0)) > 0).alias("active"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def unregistered_users(learners: DataFrame, activity: DataFrame) -> DataFrame:
    """User ids of activity that no learner has, with the learner that a damaged id
    probably means: the one whose number its digits form.

    Activity is counted per user id first, so a common id is one row in both joins.
    """
    ids = learners.select(F.col("id").alias("learner_id"), F.col("id").cast("string").alias("number")).distinct()
    used = activity.groupBy("user_id").agg(F.count("*").alias("records"))
    unknown = used.join(ids, used["user_id"] == ids["number"], "left_anti")
    digits = F.regexp_replace(F.regexp_replace("user_id", "[^0-9]", ""), "^0+(?=[0-9])", "")
    return unknown.withColumn("number", digits).join(ids, "number", "left").select("user_id", "records", "learner_id")


def one_character_left_out(text: str) -> Column:
    """(place, rest) for every character that can be left out of ``text``."""
    places = F.slice(F.sequence(F.lit(1), F.length(text) + 1), F.lit(1), F.length(text))
    return F.transform(places, lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("rest")))


def learner_id_typos(learners: DataFrame, activity: DataFrame) -> DataFrame:
    """User ids that no learner has, with the learners whose id differs by one wrong, missing or
    extra character, how many there are, and the records of the user id.

    Two texts that differ in one character are equal without it, and a text with one character
    more equals the other once that is left out.  So both sides list what leaving out each
    character gives, and are joined on it; ids are never compared pair by pair.
    """
    ids = learners.select(F.col("id").alias("learner_id"), F.col("id").cast("string").alias("number")).distinct()
    used = activity.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("records"))
    unknown = used.join(ids, used["user_id"] == ids["number"], "left_anti")

    def keys(df: DataFrame, text: str, whole: int, shorter: int) -> DataFrame:
        """(kind, place, rest): 0 for one other character, 1 and 2 for one more on either side."""
        left_out = one_character_left_out(text)
        found = F.concat(
            F.transform(left_out, lambda s: F.struct(F.lit(0).alias("kind"), s["place"].alias("place"), s["rest"].alias("rest"))),
            F.transform(left_out, lambda s: F.struct(F.lit(shorter).alias("kind"), F.lit(0).alias("place"), s["rest"].alias("rest"))),
            F.array(F.struct(F.lit(whole).alias("kind"), F.lit(0).alias("place"), F.col(text).alias("rest"))))
        return df.select("*", F.inline(F.array_distinct(found)))

    # No learner id has more than 20 characters, so longer texts have no candidate.
    damaged = keys(unknown.where(F.length("user_id") <= 21), "user_id", whole=1, shorter=2)
    pairs = damaged.join(keys(ids, "number", whole=2, shorter=1), ["kind", "place", "rest"]).select(
        "user_id", "learner_id", "records").distinct()
    candidates = F.count("*").over(Window.partitionBy("user_id"))
    return pairs.select("user_id", "learner_id", candidates.alias("candidates"), "records")


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def coerce_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_counts(records(spark, data_dir))


def latest_per_key_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_latest_totals(records(spark, data_dir))


def sum_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_sums(records(spark, data_dir))


def salted_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_salted_sums(records(spark, data_dir), salts=10)


def expand_with_constant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expanded_city_totals(records(spark, data_dir), 70)


def hash_value_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_sorted_sums(records(spark, data_dir))


def record_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_records(records(spark, data_dir))


def hash_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_buckets(records(spark, data_dir), 2)


def rebalance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalanced(records(spark, data_dir), (5, 2))


def string_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_hashes(records(spark, data_dir))


def city_school_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_school_totals(records(spark, data_dir))


def bucket_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_sizes(records(spark, data_dir), 2)


def city_rollup_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_rollup_from_records(records(spark, data_dir), 70)


def activity_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_loads(records(spark, data_dir))


def count_parse_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_audit(records(spark, data_dir))


def hash_collision_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_collisions(records(spark, data_dir))


def top_users_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(records(spark, data_dir), 3)


def approx_count_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_quantiles(records(spark, data_dir))


def learner_activity_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learner_totals(read_table(spark, data_dir, LEARNERS), records(spark, data_dir))


def activity_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_province(read_table(spark, data_dir, LEARNERS), records(spark, data_dir))


def unregistered_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unregistered_users(read_table(spark, data_dir, LEARNERS), records(spark, data_dir))


def learner_id_typos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learner_id_typos(read_table(spark, data_dir, LEARNERS), records(spark, data_dir))
