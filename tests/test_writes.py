"""Jobs that write: ingest with quarantine, rollup export, day-by-day upsert."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from keytally.plans import daily_merge, ingest, lines, sql_text
from keytally.sources.tables import ACTIVITY_LINES, read_table
from tests.compare import assert_same_rows

TYPED_SQL = r"""
WITH parsed AS (
  SELECT line_id, file_name, landed_at,
         CASE WHEN b = '' THEN []::VARCHAR[] ELSE string_split(b, chr(9)) END AS f
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', '') AS b
        FROM activity_lines))
SELECT line_id, file_name, landed_at, f[1] AS city_id, f[2] AS school_id, f[3] AS user_id,
       f[4] AS cnt_text,
       TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS cnt
FROM parsed WHERE len(f) >= 4
"""


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"keytally-{name}-"), "out")


def test_ingest_typed_and_quarantine(spark, odd_dir):
    table = fresh("ingest")
    src = read_table(spark, odd_dir, ACTIVITY_LINES)
    typed, quarantine = ingest.ingest_lines(src, table)
    n_typed = assert_same_rows(typed, odd_dir, sql_text("activity_ingest"))
    bad = quarantine.select("line_id", "file_name", "field_count", "line")
    n_bad = assert_same_rows(bad, odd_dir, sql_text("malformed_lines"))
    # A rerun over the same lines rewrites the same partitions: no duplicates, no gaps.
    typed2, quarantine2 = ingest.ingest_lines(src, table)
    assert typed2.count() == n_typed
    assert quarantine2.count() == n_bad
    assert typed2.select("line_id").distinct().count() == n_typed


def test_ingest_writes_a_day_in_one_piece(spark):
    # Lines made up for the test; every input partition holds lines of each day.
    days = [dt.datetime(2016, 3, d, 6) for d in (1, 2, 3)]
    rows = [(n, "log", days[n % 3], f"c\ts\tu{n}\t1") for n in range(240)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, landed_at timestamp, line string").repartition(4, "line_id")
    typed, _ = ingest.ingest_lines(df, fresh("days"))
    assert len(typed.inputFiles()) == 3
    assert sorted(r.line_id for r in typed.collect()) == list(range(240))


def test_rollup_from_ingested_table(spark, odd_dir):
    typed, _ = ingest.ingest_lines(read_table(spark, odd_dir, ACTIVITY_LINES), fresh("typed"))
    assert_same_rows(ingest.city_rollup_from_ingested(typed), odd_dir, sql_text("city_rollup"))


def test_ingest_sql_matches_inline(small_dir):
    from tests.compare import duck

    assert duck(small_dir, TYPED_SQL)[1] == duck(small_dir, sql_text("activity_ingest"))[1]


LINE_SCHEMA = "line_id long, file_name string, landed_at timestamp, line string"


def made_lines(spark, *rows):
    """Collector lines made up for a test, from (line_id, day of January, city, user, count)."""
    return spark.createDataFrame(
        [(i, f"f{d}", dt.datetime(2016, 1, d), f"{c}\ts\t{u}\t{n}") for i, d, c, u, n in rows], LINE_SCHEMA)


def test_second_load_of_a_day_keeps_the_first(spark):
    table = fresh("loads")
    ingest.ingest_lines(made_lines(spark, (1, 1, "c", "u", 5)), table, load="morning")
    typed, _ = ingest.ingest_lines(made_lines(spark, (2, 1, "c", "v", 6)), table, load="evening")
    assert sorted(r.line_id for r in typed.collect()) == [1, 2]
    typed, _ = ingest.ingest_lines(made_lines(spark, (3, 2, "c", "v", 6)), table, load="evening")
    assert sorted(r.line_id for r in typed.collect()) == [1, 3]


def test_upsert_equals_latest_counts(spark, small_dir):
    root = fresh("upsert")
    table = daily_merge.latest_count_upsert_job(spark, small_dir, root)
    assert_same_rows(table, small_dir, sql_text("latest_count_per_user"))
    stored = spark.read.parquet(os.path.join(root, "changes")).count()
    # Another session finds the same table, and merging the same lines again adds nothing.
    again = daily_merge.latest_count_upsert_job(spark.newSession(), small_dir, root)
    assert spark.read.parquet(os.path.join(root, "changes")).count() == stored
    assert_same_rows(again, small_dir, sql_text("latest_count_per_user"))


def test_upsert_merges_late_lines_and_writes_only_changes(spark):
    root = fresh("late")
    daily_merge.upsert_latest_by_day(made_lines(spark, (5, 2, "c", "u", 1), (6, 3, "c", "w", 1)), root)
    late = made_lines(spark, (5, 2, "c", "u", 1), (7, 2, "c", "v", 2), (4, 3, "c", "u", 9), (8, 1, "c", "w", 3))
    table = daily_merge.upsert_latest_by_day(late, root)
    assert {(r.user_id, r.line_id, r.cnt) for r in table.collect()} == {("u", 5, 1), ("v", 7, 2), ("w", 8, 3)}
    assert spark.read.parquet(os.path.join(root, "changes")).count() == 4


def test_a_stopped_merge_goes_on_with_the_next_day(spark, monkeypatch):
    monkeypatch.setattr(daily_merge, "STEPS_PER_BASE", 2)
    root = fresh("stopped")
    df = made_lines(spark, (1, 1, "c", "u", 5), (2, 2, "c", "v", 1), (3, 2, "d", "u", 0), (6, 3, "c", "u", 2),
                    (5, 4, "c", "u", 9), (7, 4, "c", "v", 1), (8, 5, "c", "w", 4))
    merged = []

    def stop_on_third(daily, known, real=daily_merge.changed_pairs):
        merged.append(sorted(str(r.day) for r in daily.select("day").distinct().collect()))
        if len(merged) == 3:
            raise KeyboardInterrupt
        return real(daily, known)

    monkeypatch.setattr(daily_merge, "changed_pairs", stop_on_third)
    with pytest.raises(KeyboardInterrupt):
        daily_merge.merge_days(df, root, days_at_once=1)
    totals = lambda: {r.city_id: (r.total, r.changed_on.day) for r in daily_merge.read_city_totals(spark, root).collect()}
    assert totals() == {"c": (6, 1 + 1), "d": (0, 2)}
    table = daily_merge.upsert_latest_by_day(df, root, days_at_once=1)
    assert merged == [[f"2016-01-0{d}"] for d in (1, 2, 3, 3, 4, 5)]
    assert {tuple(r) for r in table.collect()} == {("c", "u", 6, 2), ("c", "v", 7, 1), ("d", "u", 3, 0), ("c", "w", 8, 4)}
    assert totals() == {"c": (7, 5), "d": (0, 2)}
    assert daily_merge.last_step(spark, root) == (4, 3)  # old changes are folded into a base


def test_text_folder_to_text_lines(spark, tmp_path):
    from keytally import cli

    # Activity files made up for this test.
    source, root = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "a.tsv").write_text("110000\ts\tu1\t5\n110000\ts\tu2\t1\nbad line\n", encoding="utf-8")
    (source / "b.tsv").write_text("110000\ts\tu1\t7\n", encoding="utf-8")
    cli.main(["rollup_text_folder", str(source), "--root", str(root)])
    assert [r.value for r in spark.read.text(str(root / "lines")).collect()] == ["(110000,70)", "(110000,8)"]
    assert [r.line for r in spark.read.parquet(str(root / "malformed")).collect()] == ["bad line"]


def test_rollup_sets_malformed_lines_aside(spark, odd_dir):
    quarantine = fresh("quarantine")
    src = read_table(spark, odd_dir, ACTIVITY_LINES)
    rollup = lines.city_rollup(src, quarantine_dir=quarantine)
    assert_same_rows(rollup, odd_dir, sql_text("city_rollup"))
    count = assert_same_rows(spark.read.parquet(quarantine), odd_dir, sql_text("malformed_lines"))
    assert lines.set_aside_malformed(src, fresh("quarantine")) == count > 0


def test_rollup_from_text_files_equals_table(spark, small_dir, tmp_path):
    """Collector lines written as real text files read back to the same rollup."""
    from keytally.sources.collector import read_collector_files

    src = read_table(spark, small_dir, ACTIVITY_LINES)
    folder = tmp_path / "collector"
    folder.mkdir()
    groups = {}
    for r in src.orderBy("line_id").collect():
        groups.setdefault((r.file_name, r.landed_at), []).append(r)
    for i, (_, rows) in enumerate(sorted(groups.items(), key=lambda kv: kv[1][0].line_id)):
        with open(folder / f"batch-{i:06d}.tsv", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(r.line + "\n" for r in rows))
    files = read_collector_files(spark, str(folder))
    reduced = lines.latest_in_each_block(lines.activity_from_lines(files, "line_order"))
    assert "SortAggregate" not in reduced._jdf.queryExecution().executedPlan().toString()
    from_files = lines.city_totals(files, order="line_order")
    from_table = lines.city_totals(src)
    assert from_files.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_files).count() == 0


def test_rollup_straight_from_text_files(spark, small_dir, tmp_path):
    src = read_table(spark, small_dir, ACTIVITY_LINES)
    folder = tmp_path / "collector"
    folder.mkdir()
    groups = {}
    for r in src.orderBy("line_id").collect():
        groups.setdefault((r.file_name, r.landed_at), []).append(r)
    for i, (_, rows) in enumerate(sorted(groups.items(), key=lambda kv: kv[1][0].line_id)):
        with open(folder / f"batch-{i:06d}.tsv", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(r.line + "\n" for r in rows))
    quarantine = str(tmp_path / "malformed")
    rollup = lines.city_rollup_from_text(spark, str(folder), quarantine_dir=quarantine)
    assert_same_rows(rollup, small_dir, sql_text("city_rollup"))
    assert spark.read.parquet(quarantine).count() == lines.malformed_lines(src).count()


def test_ad_hoc_sql_over_views(spark, small_dir):
    from keytally.plans import sql_jobs

    df = sql_jobs.query_views(
        spark, small_dir,
        "SELECT count(*) AS n, sum(count_or_zero(cnt)) AS total FROM activity_records",
    )
    row = df.first()
    assert row.n == spark.read.parquet(f"{small_dir}/activity_records.parquet").count()
    assert row.total is not None


def test_collector_files_with_crlf_and_inner_cr(spark, tmp_path):
    from keytally.sources import collector

    folder = tmp_path / "crlf"
    folder.mkdir()
    # Collector text made up for this test: CRLF endings, a CR inside a field,
    # a trailing tab before the CR and a blank line.
    content = "c1\ts1\tu1\t5\r\nc1\ts\rx\tu2\t7\r\nc2\ts1\tu3\t9\t\r\n\r\nc3\ts1\r\n"
    (folder / "a.tsv").write_bytes(content.encode("utf-8"))
    files = collector.read_collector_files(spark, str(folder))
    parsed = collector.parse_lines(files).orderBy("line_order").collect()
    assert [r.field_count for r in parsed] == [4, 4, 4, 0, 2]
    assert parsed[0].cnt_text == "5" and parsed[1].school_id == "s\rx"
    assert parsed[2].cnt_text == "9"
