"""Approximate jobs against exact counts, and the shape of the physical plans."""

from __future__ import annotations

import math

import pytest

from keytally.plans import lines, records, sales, sql_jobs
from keytally.sources.tables import LEARNERS
from tests.compare import duck

USERS_SQL = r"""
WITH parsed AS (
  SELECT CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b FROM activity_lines))
SELECT f[1] AS city_id, count(DISTINCT f[3]) AS users FROM parsed WHERE len(f) >= 4 GROUP BY 1
"""

COUNTS_SQL = r"""
SELECT city_id, list_sort(list(c)) AS vals FROM (
  SELECT city_id, TRY_CAST(regexp_extract(cnt, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS c
  FROM activity_records) WHERE c IS NOT NULL GROUP BY city_id
"""

SALES_SQL = """
SELECT state, list_sort(list(sales)) AS vals FROM sale_records WHERE sales IS NOT NULL GROUP BY state
"""


def rank_ok(values: list, estimate, q: float) -> bool:
    """The estimate is a present value whose rank is within max(1, 0.01 n) of q n."""
    n = len(values)
    slack = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and any(abs(r - q * n) <= slack for r in range(min(ranks), max(ranks) + 1))


@pytest.mark.parametrize("which", ["small", "mid"])
def test_users_per_city_within_five_percent(spark, small_dir, mid_dir, which):
    data_dir = small_dir if which == "small" else mid_dir
    exact = dict(duck(data_dir, USERS_SQL)[1])
    est = {r.city_id: r.users_est for r in lines.approx_users_per_city_job(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n, (city, n, est[city])


@pytest.mark.parametrize("which", ["small", "odd", "mid"])
def test_count_quantile_ranks(spark, small_dir, odd_dir, mid_dir, which):
    data_dir = {"small": small_dir, "odd": odd_dir, "mid": mid_dir}[which]
    exact = {k: v for k, v in duck(data_dir, COUNTS_SQL)[1]}
    got = records.approx_count_quantiles_job(spark, data_dir).collect()
    assert {r.city_id for r in got} == set(exact)
    for r in got:
        vals = exact[r.city_id]
        assert r.n == len(vals)
        assert rank_ok(vals, r.p50, 0.5) and rank_ok(vals, r.p90, 0.9), r


@pytest.mark.parametrize("which", ["small", "odd", "mid"])
def test_sales_quartile_ranks(spark, small_dir, odd_dir, mid_dir, which):
    data_dir = {"small": small_dir, "odd": odd_dir, "mid": mid_dir}[which]
    exact = {k: v for k, v in duck(data_dir, SALES_SQL)[1]}
    got = sales.approx_sales_quantiles_by_state_job(spark, data_dir).collect()
    assert {r.state for r in got} == set(exact)
    for r in got:
        vals = exact[r.state]
        assert r.n == len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert rank_ok(vals, v, q), (r, q)
        assert not math.isnan(r.q2)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scan_reads_only_two_columns(spark, small_dir):
    plan = plan_of(lines.city_rollup_job(spark, small_dir))
    assert "Python" not in plan
    totals_plan = plan_of(lines.city_totals(lines.lines(spark, small_dir)))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in totals_plan
    assert "partial_max_by" in totals_plan and "partial_sum" in totals_plan


def test_sql_route_inlines_to_native(spark, small_dir):
    sql_jobs.register_views(spark, small_dir, (LEARNERS,))
    plan = plan_of(sql_jobs.text_profile_sql(spark, LEARNERS))
    assert "Python" not in plan


def test_top_users_limits_before_the_shuffle(spark, small_dir):
    df = records.top_users_per_city_job(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_year_on_year_aggregates_partially(spark, small_dir):
    plan = plan_of(sales.year_on_year_job(spark, small_dir))
    assert "partial_sum" in plan
