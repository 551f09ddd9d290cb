"""SQL views, registered functions and user functions against plain SQL."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keytally.functions import java_string_hash, split_tokens, utf16_length
from keytally.functions.sql import register_functions
from keytally.plans import sql_jobs, user_functions
from keytally.sources.tables import LEARNERS, read_table

CASES = [
    (sql_jobs.text_profile_sql_job, "text_profile_sql"),
    (sql_jobs.long_name_filter_expr_job, "long_name_filter"),
    (sql_jobs.city_rollup_sql_job, "latest_per_key_sum"),
    (sql_jobs.year_on_year_sql_job, "year_on_year_sql"),
    (sql_jobs.sql_over_views_job, "view_row_counts"),
    (user_functions.user_scalar_functions_job, "user_scalar_columns"),
    (user_functions.user_registered_functions_job, "user_registered_sql"),
    (user_functions.user_aggregate_functions_job, "user_aggregates"),
]


def test_sql_functions_equal_column_functions(spark, odd_dir):
    register_functions(spark)
    df = read_table(spark, odd_dir, LEARNERS).select("name", "addr")
    df.createOrReplaceTempView("people_check")
    via_sql = spark.sql(
        "SELECT name, addr, text_len(name) AS a, addr_tokens(addr) AS b, java_hash(name) AS c "
        "FROM people_check"
    )
    via_api = df.select(
        "name", "addr", utf16_length("name").alias("a"), split_tokens("addr").alias("b"),
        java_string_hash("name").alias("c"),
    )
    assert via_sql.exceptAll(via_api).count() == 0
    assert via_api.exceptAll(via_sql).count() == 0


def test_registered_function_in_filter_string(spark, odd_dir):
    df = read_table(spark, odd_dir, LEARNERS)
    sql_jobs.register_views(spark, odd_dir, (LEARNERS,))
    by_filter = user_functions.user_registered_filter(spark, df)
    by_sql = user_functions.user_registered_sql(spark, LEARNERS)
    assert by_filter.exceptAll(by_sql).count() == 0
    assert by_sql.exceptAll(by_filter).count() == 0


def test_year_on_year_sql_on_empty_table_is_one_zero_row(spark, small_dir):
    empty = read_table(spark, small_dir, "sale_records").limit(0)
    empty.createOrReplaceTempView("no_sales")
    rows = sql_jobs.year_on_year_sql(spark, "no_sales").collect()
    assert [r.yoy for r in rows] == [0.0]


def test_native_plans_have_no_python(spark, small_dir):
    sql_jobs.register_views(spark, small_dir, (LEARNERS,))
    plan = sql_jobs.text_profile_sql(spark, LEARNERS)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_vectorized_user_function_equals_native(spark, odd_dir):
    from keytally.operators.udfs import scalar_function

    def name_len(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else len(v.encode("utf-16-le")) // 2,
                     na_action="ignore").astype("Int32")

    vectorized = scalar_function(name_len, "int", vectorized=True)
    df = read_table(spark, odd_dir, LEARNERS).select("id", "name")
    via_udf = df.select("id", vectorized("name").alias("n"))
    native = df.select("id", utf16_length("name").alias("n"))
    assert via_udf.exceptAll(native).count() == 0 and native.exceptAll(via_udf).count() == 0
