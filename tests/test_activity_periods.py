"""Activity over time and seller levels against plain Python, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from keytally.plans import activity_periods as periods
from keytally.plans.records import learner_id_typos
from keytally.sources.tables import ACTIVITY_LINES, read_table

LINES = "line_id long, file_name string, landed_at timestamp, line string"


def made_lines(spark, *rows):
    """Collector lines from (file name, landing time, city, user)."""
    return spark.createDataFrame([(n, f, at, f"{c}\ts\t{u}\t1") for n, (f, at, c, u) in enumerate(rows)], LINES)


def test_twelve_hours_of_silence_are_still_one_run(spark):
    start = dt.datetime(2016, 3, 1, 6)
    half_day, moment = dt.timedelta(hours=12), dt.timedelta(microseconds=1)
    df = made_lines(spark, ("a", start, "c", "u"), ("a", start, "c", "v"), ("b", start + half_day, "c", "u"),
                    ("c", start + 2 * half_day + moment, "c", "u"), ("d", start + 2 * half_day, "other", "u"))
    got = sorted(map(tuple, periods.delivery_sessions(df).collect()))
    assert got == [("c", start, start + half_day, 2, 3, None),
                   ("c", start + 2 * half_day + moment, start + 2 * half_day + moment, 1, 1, pytest.approx(12.0)),
                   ("other", start + 2 * half_day, start + 2 * half_day, 1, 1, None)]


def test_stays_meet_across_buckets_once(spark):
    at = dt.datetime(2016, 3, 1)
    days = [dt.date(2016, 1, 5) + dt.timedelta(days=7 * n) for n in range(12)]
    rows = [(f"log-{d}", at, city, "u") for d in days for city in ("a", "b")]
    rows += [(f"log-{days[-1] + dt.timedelta(days=8)}", at, "a", "u"), (f"log-{days[0]}", at, "b", "v"), ("undated", at, "a", "v")]
    got = [tuple(r) for r in periods.users_in_two_cities(made_lines(spark, *rows)).collect()]
    assert got == [("u", "a", "b", days[0], days[-1])]


def test_stored_sketches_answer_any_span(spark, mid_dir, tmp_path):
    df = read_table(spark, mid_dir, ACTIVITY_LINES)
    periods.store_daily_users(df, str(tmp_path / "daily"))
    spans = [*periods.SPANS, (dt.date(2016, 5, 5), dt.date(2016, 5, 5))]
    exact = defaultdict(set)
    for city, user, day in periods.dated_lines(df).distinct().collect():
        for span in spans:
            if span[0] <= day <= span[1]:
                exact[(city, *span)].add(user)
    found = {tuple(r)[:3]: r.users_est for r in periods.users_in_spans(spark, str(tmp_path / "daily"), spans).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(users)) <= 0.05 * len(users) for k, users in exact.items())


def test_typos_of_every_kind(spark):
    learners = spark.createDataFrame([(120,), (1200,), (2120,), (77,), (9,)], "id long")
    used = ["120", "12", "0120", "12O", "1200 ", "210", "77'", "", None, "9" * 30]
    activity = spark.createDataFrame([(u,) for u in used] + [("12",)], "user_id string")
    got = sorted(map(tuple, learner_id_typos(learners, activity).collect()))
    assert got == [("", 9, 1, 1), ("0120", 120, 2, 1), ("0120", 2120, 2, 1), ("12", 120, 1, 2), ("1200 ", 1200, 1, 1),
                   ("12O", 120, 1, 1), ("210", 2120, 1, 1), ("77'", 77, 1, 1)]
