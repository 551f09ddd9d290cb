"""Users' own Python functions applied to the platform's tables.

These jobs show the three ways a user brings their own logic: a column function of
one or two arguments (columns or literals) or one returning a list, a function
registered by name for SQL text and filter strings, and an aggregate (optionally
built from parameters) called grouped or over a whole table.  The example
functions follow the JVM rules of the data: lengths in UTF-16 code units and splits
at ASCII white space.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.dates import DateRange
from keytally.operators.udfs import register_scalar, scalar_function
from keytally.plans.sql_jobs import (
    DEFAULT_RANGE,
    city_rollup_sql,
    register_views,
    year_on_year_sql,
)
from keytally.sources.tables import ACTIVITY_RECORDS, LEARNERS, SALE_RECORDS, read_table

_ASCII_WS = re.compile(r"[ \t\n\x0b\f\r]")


def utf16_len(s: str | None) -> int | None:
    """Length of ``s`` in UTF-16 code units."""
    return None if s is None else len(s.encode("utf-16-le")) // 2


def is_longer(s: str | None, n: int) -> bool | None:
    """Whether ``s`` has more than ``n`` UTF-16 code units."""
    length = utf16_len(s)
    return None if length is None else length > n


def address_parts(s: str | None) -> list[str] | None:
    """Lower-cased tokens split at each ASCII white-space character, trailing empties dropped."""
    if s is None:
        return None
    lowered = s.lower()
    if lowered == "":
        return [""]
    parts = _ASCII_WS.split(lowered)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def user_scalar_columns(df: DataFrame) -> DataFrame:
    """Apply one-argument, two-argument (column and literal) and list-valued functions."""
    name_len = scalar_function(utf16_len, "int")
    longer = scalar_function(is_longer, "boolean")
    parts = scalar_function(address_parts, "array<string>")
    return df.select(
        "id",
        name_len("name").alias("name_len"),
        longer("name", F.lit(2)).alias("is_long"),
        parts("addr").alias("addr_parts"),
    )


def user_registered_sql(spark: SparkSession, view: str = LEARNERS) -> DataFrame:
    """Register the functions by name and call them from SQL text."""
    register_scalar(spark, "user_text_len", utf16_len, "int")
    register_scalar(spark, "user_longer_than", is_longer, "boolean")
    return spark.sql(
        f"SELECT id, name, user_text_len(name) AS name_len FROM {view} "
        "WHERE user_longer_than(name, 2)"
    )


def user_registered_filter(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The same selection through a filter string calling the registered predicate."""
    register_scalar(spark, "user_text_len", utf16_len, "int")
    register_scalar(spark, "user_longer_than", is_longer, "boolean")
    kept = df.filter("user_longer_than(name, 2)")
    return kept.selectExpr("id", "name", "user_text_len(name) AS name_len")


def user_aggregates(spark: SparkSession, records_view: str = ACTIVITY_RECORDS,
                    sales_view: str = SALE_RECORDS, rng: DateRange = DEFAULT_RANGE
                    ) -> DataFrame:
    """A registered aggregate per city, and one built from a date range over a table.

    Rows: ``('latest_count_sum', city_id, total)`` per city and one
    ``('year_on_year_growth', NULL, growth)``.
    """
    per_city = city_rollup_sql(spark, records_view).select(
        F.lit("latest_count_sum").alias("aggregate"),
        F.col("city_id").alias("group_key"),
        F.col("cnt").cast("double").alias("value"),
    )
    whole = year_on_year_sql(spark, sales_view, rng).select(
        F.lit("year_on_year_growth").alias("aggregate"),
        F.lit(None).cast("string").alias("group_key"),
        F.col("yoy").alias("value"),
    )
    return per_city.unionByName(whole)


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def user_scalar_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_scalar_columns(read_table(spark, data_dir, LEARNERS))


def user_registered_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir, (LEARNERS,))
    return user_registered_sql(spark, LEARNERS)


def user_aggregate_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir, (ACTIVITY_RECORDS, SALE_RECORDS))
    return user_aggregates(spark, ACTIVITY_RECORDS, SALE_RECORDS)
