"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("activity_lines", "activity_records", "learners", "sale_records")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("v", v)


def _key(row):
    # Order rows by everything except floats first, so float noise cannot misalign.
    exact = tuple(repr(x) for x in row if x[0] != "f")
    floats = tuple(x[1] if x[1] is not None else -math.inf for x in row if x[0] == "f")
    return exact + tuple(repr(round(f, 6)) for f in floats)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same_rows(df, data_dir: str, sql: str) -> int:
    """Assert equal column names and equal rows (as multisets); returns row count."""
    names, expected = duck(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), (g, e)
    return len(got)
