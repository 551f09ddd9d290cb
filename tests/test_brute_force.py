"""Column functions against plain-Python versions on random strings, and the named
aggregate against the native rollup on raw rows."""

from __future__ import annotations

import random
import re

from keytally.functions import parse_int32, split_tokens, utf16_length
from keytally.functions.sql import register_functions
from keytally.plans import records, sql_jobs
from keytally.sources.tables import ACTIVITY_RECORDS, read_table

def py_int32(s):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)[ \t\n\x0b\x0c\r]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def py_tokens(s):
    if s is None:
        return None
    low = s.lower()
    if low == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_texts(seed: int, alphabet: str, n: int = 400, longest: int = 14) -> list:
    rnd = random.Random(seed)
    out = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, longest))) for _ in range(n)]
    return out + [None]


def column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr).collect()]


def test_parse_int32_matches_python(spark):
    values = random_texts(1, "0123456789+- \t\r\nx.e１", longest=12)
    values += ["2147483647", "2147483648", "-2147483648", "-2147483649", "00000000000000000042"]
    assert column(spark, values, parse_int32("s")) == [py_int32(v) for v in values]


def test_tokens_match_python(spark):
    values = random_texts(2, "aBz省市 \t\x0b\x0c\r\n　É", longest=16)
    assert column(spark, values, split_tokens("s")) == [py_tokens(v) for v in values]


def test_utf16_length_matches_python(spark):
    values = random_texts(3, "ab 张😀\U00010400é　", longest=20)
    expected = [None if v is None else len(v.encode("utf-16-le")) // 2 for v in values]
    assert column(spark, values, utf16_length("s")) == expected


def test_named_aggregate_on_raw_rows_equals_native(spark, odd_dir):
    register_functions(spark)
    sql_jobs.register_latest_count_sum(spark)
    read_table(spark, odd_dir, ACTIVITY_RECORDS).createOrReplaceTempView("raw_records")
    via_udaf = spark.sql(
        "SELECT city_id, latest_count_sum(user_id, count_or_zero(cnt), rec_id) AS cnt "
        "FROM raw_records GROUP BY city_id"
    )
    native = records.city_latest_totals(read_table(spark, odd_dir, ACTIVITY_RECORDS))
    assert via_udaf.exceptAll(native).count() == 0 and native.exceptAll(via_udaf).count() == 0


def test_city_rollup_sql_split_into_parts(spark, odd_dir):
    sql_jobs.register_views(spark, odd_dir, (ACTIVITY_RECORDS,))
    split = sql_jobs.city_rollup_sql(spark, ACTIVITY_RECORDS, users_in_call=3)
    native = records.city_latest_totals(read_table(spark, odd_dir, ACTIVITY_RECORDS))
    assert split.exceptAll(native).count() == 0 and native.exceptAll(split).count() == 0


def py_fields(line: str) -> list[str]:
    body = line[:-1] if line.endswith("\r") else line
    parts = body.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_line_parsing_matches_python(spark):
    import datetime as dt

    from keytally.sources import collector

    rnd = random.Random(11)
    texts = ["".join(rnd.choice("ab\t\r x1") for _ in range(rnd.randint(0, 18)))
             for _ in range(500)]
    rows = [(i, "made-up.tsv", dt.datetime(2016, 1, 1), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, landed_at timestamp, "
                                     "line string")
    got = {r.line_id: r for r in collector.parse_lines(df).collect()}
    for i, text in enumerate(texts):
        fields = py_fields(text)
        r = got[i]
        assert r.malformed == (len(fields) < 4), repr(text)
        if len(fields) < 4:
            assert r.field_count == len(fields), repr(text)
        else:
            assert [r.city_id, r.school_id, r.user_id, r.cnt_text] == fields[:4], repr(text)
