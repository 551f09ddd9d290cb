"""The same jobs through SQL: named views, registered functions and aggregates.

Scalar functions come from ``keytally.functions.sql`` and inline into native plans.
The two named aggregates are pandas aggregates registered by name; each query feeds
them rows that Spark has already reduced natively, so no Python worker ever receives
a whole hot group:

* ``latest_count_sum(user_id, cnt, rec_id)``: the sum over users of each user's
  count on its largest ``rec_id``; SQL first keeps one row per (city, user), then
  calls it per city and hash part of the user id and adds the parts.
* a year-on-year aggregate built for one date range, ``(amount, day) -> growth``;
  SQL first sums sales per day, so it sees at most one row per calendar day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keytally.functions.dates import DateRange
from keytally.functions.sql import register_functions
from keytally.operators.udfs import register_aggregate
from keytally.sources.tables import ACTIVITY_RECORDS, LEARNERS, SALE_RECORDS, read_table

DEFAULT_RANGE = DateRange.of("2015-01-01", "2015-12-31")


def register_views(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple[str, ...]:
    """Register each table of ``data_dir`` as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


# --- scalar functions by name ---------------------------------------------------------

def text_profile_sql(spark: SparkSession, view: str = LEARNERS, threshold: int = 2) -> DataFrame:
    """Name and UTF-16 name length of learners with names longer than ``threshold``."""
    register_functions(spark)
    return spark.sql(
        f"SELECT name, text_len(name) AS name_len FROM {view} "
        f"WHERE longer_than(name, {int(threshold)})"
    )


def text_profile_from_sql(spark: SparkSession, view: str = LEARNERS, threshold: int = 2
                          ) -> DataFrame:
    """The full text profile (tokens and name length, long names) written in SQL."""
    register_functions(spark)
    return spark.sql(
        f"SELECT id, name, addr, age, addr_tokens(addr) AS addr_ex, text_len(name) AS name_len "
        f"FROM {view} WHERE longer_than(name, {int(threshold)})"
    )


def long_name_filter(spark: SparkSession, learners: DataFrame, threshold: int = 2) -> DataFrame:
    """Learners filtered by an expression string calling the registered predicate."""
    register_functions(spark)
    kept = learners.filter(f"longer_than(name, {int(threshold)})")
    return kept.select("id", "name", "addr", "age")


# --- named aggregates -----------------------------------------------------------------

def _latest_count_sum(user_id: pd.Series, cnt: pd.Series, rec_id: pd.Series) -> int:
    rows = pd.DataFrame({"user": user_id, "cnt": cnt, "rec": rec_id})
    latest = rows.sort_values("rec").drop_duplicates("user", keep="last")
    return int(latest["cnt"].fillna(0).sum())


def register_latest_count_sum(spark: SparkSession, name: str = "latest_count_sum"):
    """Register the latest-count-per-user sum as a SQL aggregate."""
    return register_aggregate(spark, name, _latest_count_sum, "bigint")


def year_on_year_aggregate(rng: DateRange):
    """A ``(amount, day) -> growth`` aggregate bound to one date range.

    Sums amounts strictly inside the range and inside the range a year earlier and
    returns ``(cur - prev) / prev * 100``, or 0.0 when ``prev`` is 0.
    """
    prev_rng = rng.previous_year()
    bounds = [pd.Timestamp(d) for d in (rng.start, rng.end, prev_rng.start, prev_rng.end)]

    def growth(amount: pd.Series, day: pd.Series) -> float:
        d = pd.to_datetime(day)
        a = amount.fillna(0.0)
        cur = float(a[(d > bounds[0]) & (d < bounds[1])].sum())
        prev = float(a[(d > bounds[2]) & (d < bounds[3])].sum())
        return 0.0 if prev == 0 else (cur - prev) / prev * 100

    return growth


def register_year_on_year(spark: SparkSession, name: str, rng: DateRange):
    """Register the year-on-year aggregate for ``rng`` under ``name``."""
    return register_aggregate(spark, name, year_on_year_aggregate(rng), "double")


def city_rollup_sql(spark: SparkSession, view: str = ACTIVITY_RECORDS,
                    users_in_call: int = 50_000) -> DataFrame:
    """Per city the sum of users' latest counts through the named aggregate.

    Native aggregation first keeps one row per (city, user).  A hash then splits the users of
    each city into calls of about ``users_in_call``, whose sums Spark adds up, so no Python
    worker has to hold a whole large city.
    """
    register_functions(spark)
    register_latest_count_sum(spark)
    return spark.sql(f"""
        WITH latest AS (
          SELECT city_id, user_id, max_by(count_or_zero(cnt), rec_id) AS cnt,
                 max(rec_id) AS rec_id
          FROM {view} GROUP BY city_id, user_id),
        sizes AS (
          SELECT city_id AS city, 1 + count(*) DIV {int(users_in_call)} AS calls
          FROM latest GROUP BY city_id),
        parts AS (
          SELECT city_id, latest_count_sum(user_id, cnt, rec_id) AS cnt
          FROM latest JOIN sizes ON city_id <=> city
          GROUP BY city_id, pmod(xxhash64(user_id), calls))
        SELECT city_id, CAST(sum(cnt) AS BIGINT) AS cnt FROM parts GROUP BY city_id
    """)


def year_on_year_sql(spark: SparkSession, view: str = SALE_RECORDS,
                     rng: DateRange = DEFAULT_RANGE, name: str = "year_on_year_growth"
                     ) -> DataFrame:
    """One row ``yoy``: the growth figure through an aggregate registered for ``rng``."""
    register_functions(spark)
    register_year_on_year(spark, name, rng)
    return spark.sql(f"""
        WITH days AS (
          SELECT parse_sale_date(sale_date) AS day, sum(sales) AS amount
          FROM {view} GROUP BY parse_sale_date(sale_date)),
        growth AS (SELECT {name}(amount, day) AS yoy FROM days)
        SELECT CAST(coalesce(max(yoy), 0.0) AS DOUBLE) AS yoy FROM growth
    """)


ALL_TABLES = (ACTIVITY_RECORDS, LEARNERS, SALE_RECORDS)


def query_views(spark: SparkSession, data_dir: str, sql: str,
                tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Answer ad hoc SQL over the tables of ``data_dir``, each registered as a view
    under its own name, with the column functions registered too."""
    register_views(spark, data_dir, tables)
    register_functions(spark)
    return spark.sql(sql)


def view_row_counts(spark: SparkSession, views: tuple[str, ...]) -> DataFrame:
    """Ad hoc SQL over registered views: the number of rows in each."""
    parts = [f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in views]
    return spark.sql(" UNION ALL ".join(parts))


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def text_profile_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir, (LEARNERS,))
    return text_profile_sql(spark, LEARNERS, 2)


def long_name_filter_expr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_name_filter(spark, read_table(spark, data_dir, LEARNERS), 2)


def city_rollup_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir, (ACTIVITY_RECORDS,))
    return city_rollup_sql(spark, ACTIVITY_RECORDS)


def year_on_year_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir, (SALE_RECORDS,))
    return year_on_year_sql(spark, SALE_RECORDS, DEFAULT_RANGE)


def sql_over_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    views = register_views(spark, data_dir, (ACTIVITY_RECORDS, LEARNERS, SALE_RECORDS))
    return view_row_counts(spark, views)
