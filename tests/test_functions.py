"""Edge cases of the column functions and the small jobs, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keytally.functions import (
    DateRange,
    count_or_zero,
    hash_bucket,
    java_string_hash,
    longer_than,
    parse_date_text,
    parse_int32,
    previous_year,
    split_tokens,
    utf16_length,
)
from keytally.functions.dates import previous_year_of
from keytally.operators.aggregates import salted_sum, sum_by_key
from keytally.plans import lines as line_jobs
from keytally.plans import records as record_jobs
from keytally.plans import sales as sale_jobs
from keytally.sources import collector


def java_hash(s: str) -> int:
    """String.hashCode computed in plain Python over UTF-16 code units."""
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def one(spark, values, expr, schema="s string"):
    rows = [(v,) for v in values]
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_split_tokens_edges(spark):
    got = one(spark, ["A  b ", " A b", "", "   ", "a　b", None, "x\ty\x0bz\x0cw\rv\nu\t\t"],
              split_tokens("s"))
    assert got == [["a", "", "b"], ["", "a", "b"], [""], [], ["a　b"], None,
                   ["x", "y", "z", "w", "v", "u"]]


def test_utf16_length_edges(spark):
    got = one(spark, ["", "张三峰", "a😀", "  x ", None], utf16_length("s"))
    assert got == [0, 3, 3, 4, None]


def test_longer_than(spark):
    got = one(spark, ["ab", "abc", "a😀", "😀", None], longer_than("s", 2))
    assert got == [False, True, True, False, None]


def test_java_hash_known_values(spark):
    values = ["", "Aa", "BB", "张三峰", "a😀", "polygenelubricants", "signup", "view", "click",
              "error", "purchase", None]
    got = one(spark, values, java_string_hash("s"))
    assert got[:11] == [0, 2112, 2112, 24045351, 1866116, -2147483648, -902467304, 3619493,
                        94750088, 96784904, 1743324417]
    assert got[11] is None


def test_java_hash_random_strings(spark):
    rnd = random.Random(7)
    alphabet = "abcXYZ019 \t-张三😀\U0001F600￿"
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40)))
              for _ in range(300)]
    got = one(spark, values, java_string_hash("s"))
    assert got == [java_hash(v) for v in values]


def test_hash_bucket_null_and_negative(spark):
    got = one(spark, [None, "signup", "view"], hash_bucket("s", 2))
    assert got == [0, java_hash("signup") % 2, java_hash("view") % 2]


def test_parse_int32(spark):
    values = [" 7", "12.5", "1e3", "x", "", "+4", "-0", "2147483647", "2147483648",
              "-2147483648", "１２", None, "7\r", "0007", "12\u0085", "\t-3 "]
    got = one(spark, values, parse_int32("s"))
    assert got == [7, None, None, None, None, 4, 0, 2147483647, None, -2147483648, None, None,
                   7, 7, None, -3]
    assert one(spark, ["x", None, "5"], count_or_zero("s")) == [0, 0, 5]


def test_parse_date_text(spark):
    values = ["2015-03-01 14:15:07", "  2015-03-01  ", "2015/03/01", "2015-02-29", "2016-02-29",
              "2015-13-01", "2015-00-10", "31/12/2015", "20150311", "2015-6-1", "", "N/A", None,
              "2015-03-01T10:00", "2015-03-01X", "2015-03-01\tfoo", "2015-03-01 \nfoo"]
    got = one(spark, values, parse_date_text("s"))
    d = dt.date
    assert got == [d(2015, 3, 1), d(2015, 3, 1), None, None, d(2016, 2, 29), None, None, None,
                   None, d(2015, 6, 1), None, None, None, d(2015, 3, 1), None, None,
                   d(2015, 3, 1)]


def test_previous_year(spark):
    days = [dt.date(2016, 2, 29), dt.date(2017, 2, 28), dt.date(2015, 12, 31), None]
    got = one(spark, days, previous_year("s"), "s date")
    assert got == [dt.date(2015, 3, 1), dt.date(2016, 2, 28), dt.date(2014, 12, 31), None]
    assert previous_year_of(dt.date(2016, 2, 29)) == dt.date(2015, 3, 1)
    rng = DateRange.of("2016-02-29", "2017-03-01").previous_year()
    assert rng == DateRange(dt.date(2015, 3, 1), dt.date(2016, 3, 1))


# Collector lines made up for these tests, in file order.
ACTIVITY = [
    "c1\ts1\tu1\t5",
    "c1\ts1\tu2\t7",
    "c1\ts2\tu1\t9",
    "c2\ts1\tu1\t100",
    "c2\ts1\tu3\t4",
    "c2\ts1\tu3\tx",
    "c3\ts3\tu4\t70\textra",
]


def lines_df(spark, texts):
    rows = [(i + 1, "made-up.tsv", dt.datetime(2016, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, landed_at timestamp, line string")


def test_latest_count_rollup_golden(spark):
    totals = {r.city_id: r.cnt for r in line_jobs.city_totals(lines_df(spark, ACTIVITY)).collect()}
    assert totals == {"c1": 16, "c2": 100, "c3": 70}


def test_plain_and_salted_sums_golden(spark):
    act = line_jobs.activity_from_lines(lines_df(spark, ACTIVITY))
    plain = {r.city_id: r.n for r in sum_by_key(act, "city_id", "n").collect()}
    salted = {r.city_id: r.n for r in salted_sum(act, "city_id", "n", "line_id", salts=10).collect()}
    assert plain == salted == {"c1": 21, "c2": 104, "c3": 70}
    for salts in (1, 3, 64):
        again = salted_sum(act.repartition(5), "city_id", "n", "line_id", salts=salts)
        assert {r.city_id: r.n for r in again.collect()} == plain


def test_city_rollup_golden_order(spark):
    out = line_jobs.city_rollup(lines_df(spark, ACTIVITY)).orderBy("pos").collect()
    assert [(r.city_id, r.cnt) for r in out] == [
        ("c1", 70), ("c1", 16), ("c2", 100), ("c2", 70), ("c3", 70), ("c3", 70)]
    assert [r.pos for r in out] == [1, 2, 3, 4, 5, 6]


def test_line_parsing_cases(spark):
    texts = ["c1\ts1\t\"u2\t7", "c2\ts1\t\t3", "c5\ts1\tu1\t\tx", "c3\ts1\tu1\t", "c4\ts1", "",
             "a b c d", "\t\t\t", "c6\ts\tu\t8\r", "c7\ts\tu\t9\t\r", "h\ts\tu\t1\r\r"]
    parsed = collector.parse_lines(lines_df(spark, texts)).orderBy("line_id").collect()
    assert [r.field_count for r in parsed] == [4, 4, 5, 3, 2, 0, 1, 0, 4, 4, 4]
    assert parsed[0].user_id == '"u2' and parsed[0].cnt_text == "7"
    assert parsed[1].user_id == "" and parsed[1].cnt_text == "3"
    assert parsed[2].cnt_text == ""
    assert parsed[3].malformed and parsed[3].city_id is None
    assert parsed[8].cnt_text == "8" and parsed[9].cnt_text == "9"
    assert parsed[10].cnt_text == "1\r"


# Sales made up for these tests: within the year, refunded, on the bounds, and without an amount or date.
SALES = [(n, f"seller {n % 3}", amount, None, state, day) for n, (amount, state, day) in enumerate([
    (30.5, "north", "2015-01-02"), (-10.0, "north", "2015-07-19 08:30:00"), (19.5, "south", "2015-12-30"),
    (20.0, "north", "2014-01-02"), (30.0, "south", "2014-12-30"),
    (7.0, "north", "2015-01-01"), (7.0, "south", "2015-12-31"), (7.0, "north", "2014-01-01"), (7.0, "north", "2014-12-31"),
    (None, "south", "2015-05-05"), (1000.0, "south", "19/07/2015"), (1000.0, "south", None)])]
SALES_SCHEMA = "id bigint, name string, sales double, discount double, state string, sale_date string"


def growth_of(spark, rows, partitions=1):
    df = spark.createDataFrame(rows, SALES_SCHEMA).repartition(partitions)
    return [r.growth for r in sale_jobs.growth(df).collect()]


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_growth_leaves_out_bounds_and_unreadable_rows(spark, partitions):
    assert growth_of(spark, SALES, partitions) == [pytest.approx(-20.0)]


def test_growth_without_one_of_the_years(spark):
    this_year = [r for r in SALES if (r[5] or "").startswith("2015")]
    last_year = [r for r in SALES if (r[5] or "").startswith("2014")]
    assert growth_of(spark, this_year) == growth_of(spark, []) == [0.0]
    assert growth_of(spark, last_year) == [pytest.approx(-100.0)]


def test_period_sums_by_group_keep_groups_without_rows(spark):
    df = spark.createDataFrame(SALES + [(99, "x", 1.0, None, "west", "2012-05-05")], SALES_SCHEMA)
    got = {r.state: (r.cur, r.prev) for r in sale_jobs.period_totals(df, group="state").collect()}
    assert got == {"north": (20.5, 20.0), "south": (19.5, 30.0), "west": (0.0, 0.0)}


def test_rebalanced_records_of_one_school_are_sent_together(spark):
    schema = ("rec_id bigint, city_id string, school_id string, user_id string, cnt string, "
              "loaded_at timestamp")
    rows = [(i, f"c{i * 7919 % 20}" if i % 50 else None, f"s{i % 3}", f"u{i % 7}", None,
             dt.datetime(2016, 1, 1)) for i in range(4000)]
    rows += rows[:100]
    placed = [record_jobs.rebalanced(spark.createDataFrame(given, schema).coalesce(1)).select(
        "rec_id", "city_id", "school_id", F.spark_partition_id().alias("part")).collect()
        for given in (rows, rows[::-1])]
    got = placed[0]
    assert sorted(r.rec_id for r in got) == sorted(r[0] for r in rows)
    assert abs(sum(1 if r.part else -1 for r in got)) <= 5
    # Each of the 2 partitions gets the schools one by one from each of the 5 before.
    schools = [(r.city_id, r.school_id) for r in got]
    assert sum(a != b for a, b in zip(schools, schools[1:])) < 2 * 5 * len(set(schools))
    # The order in which rows arrive doesn't change where they go.
    assert sorted((r.rec_id, r.part) for r in got) == sorted((r.rec_id, r.part) for r in placed[1])


def test_latest_per_key_independent_of_partitioning(spark):
    rows = [(i, f"c{i % 3}", f"s{i % 5}", f"u{i % 7}", str(i % 11), dt.datetime(2016, 1, 1))
            for i in range(1, 400)]
    rows.append((400, None, None, None, None, dt.datetime(2016, 1, 2)))
    df = spark.createDataFrame(
        rows, "rec_id bigint, city_id string, school_id string, user_id string, cnt string, "
              "loaded_at timestamp")
    base = {r.city_id: r.cnt for r in record_jobs.city_latest_totals(df).collect()}
    assert None in base
    for n in (1, 3, 8):
        again = record_jobs.city_latest_totals(df.repartition(n)).collect()
        assert {r.city_id: r.cnt for r in again} == base


# Learner rows made up for these tests.
PEOPLE = [
    (1, "欧阳小燕", "四川 成都 武侯", 31),
    (2, "陈晨", "湖南 长沙 岳麓", 45),
    (3, "林海", "福建 厦门 思明", 27),
]
PEOPLE_SCHEMA = "id bigint, name string, addr string, age int"


def test_placement_jobs_partition_counts(spark, small_dir):
    rebalanced = record_jobs.rebalance_job(spark, small_dir)
    assert rebalanced.rdd.getNumPartitions() == 2
    buckets = record_jobs.hash_bucket_job(spark, small_dir)
    assert buckets.rdd.getNumPartitions() == 2
    placed = buckets.select("bucket", F.spark_partition_id().alias("p")).collect()
    assert all(r.bucket == r.p for r in placed)


def test_totals_by_landing_day_end_at_the_rollup(spark, small_dir):
    src = line_jobs.lines(spark, small_dir)
    by_day = line_jobs.city_totals_by_landing_day(src)
    last = by_day.groupBy("city_id").agg(F.max_by("total", "day").alias("cnt"))
    final = line_jobs.city_totals(src)
    assert last.exceptAll(final).count() == 0 and final.exceptAll(last).count() == 0
    changes = by_day.groupBy("city_id").agg(F.sum("change").alias("cnt"))
    assert changes.exceptAll(final).count() == 0


def test_hash_collisions_are_listed(spark):
    # City ids made up for this test: "Aa" and "BB" share Java hash 2112.
    rows = [(i + 1, c, "s", "u", "1", dt.datetime(2016, 1, 1))
            for i, c in enumerate(["Aa", "BB", "x", "Aa", None, "AaAa", "BBBB", "AaBB"])]
    df = spark.createDataFrame(
        rows, "rec_id bigint, city_id string, school_id string, user_id string, cnt string, "
              "loaded_at timestamp")
    got = {r.h: (r.cities, r.n) for r in record_jobs.hash_collisions(df).collect()}
    assert got[2112] == (["Aa", "BB"], 2)
    assert got[java_hash("AaAa")] == (["AaAa", "AaBB", "BBBB"], 3)
    assert len(got) == 2


def test_fail_on_malformed(spark):
    ok = collector.fail_on_malformed(lines_df(spark, ACTIVITY)).select("city_id")
    assert ok.count() == len(ACTIVITY)
    bad = collector.fail_on_malformed(lines_df(spark, ACTIVITY + ["c9\ts1"])).select("city_id")
    with pytest.raises(Exception, match="malformed collector line 8"):
        bad.collect()


@pytest.mark.parametrize("start, end, first, last", [
    ("2015-01-01", "2015-12-31", "2015-01-02", "2015-12-30"),
    ("2015-01-01 12:00", "2015-12-31 12:00", "2015-01-02", "2015-12-31"),
    ("2016-02-28 23:59", "2016-02-29 00:01", "2016-02-29", "2016-02-29"),
])
def test_range_bounds_with_a_time_of_day(spark, start, end, first, last):
    rng = DateRange.of(start, end)
    days = spark.sql("SELECT explode(sequence(DATE'2014-01-01', DATE'2016-12-31')) AS d")
    found = days.filter(rng.contains("d")).selectExpr("min(d)", "max(d)").first()
    assert tuple(map(str, found)) == (first, last)


def test_previous_year_shifts_before_it_rounds(spark):
    rng = DateRange.of("2016-02-01", "2016-02-29 12:00").previous_year()
    days = spark.sql("SELECT explode(sequence(DATE'2015-01-01', DATE'2015-12-31')) AS d")
    assert str(days.filter(rng.contains("d")).selectExpr("max(d)").first()[0]) == "2015-03-01"
