"""Jobs that write: typed ingest with a quarantine, and the rollup export.

All outputs are Parquet or text folders that a rerun rewrites in place:

* ``ingest_lines`` writes typed activity and quarantined lines in one pass, as the
  partitions ``kind=activity`` and ``kind=malformed`` of one folder for each load, each
  further split by landing day; a rerun replaces exactly its own load.
* ``export_city_rollup`` writes ``(city_id,cnt)`` text lines in rollup order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.dates import parse_date_text
from keytally.functions.numbers import parse_int32
from keytally.functions.text import ASCII_WS_CHARS
from keytally.operators.aggregates import latest_per_key_sum
from keytally.operators.layout import hash_order, number_rows, tasks_for
from keytally.operators.transforms import expand_with_constant
from keytally.plans.lines import city_rollup, city_rollup_from_text, lines
from keytally.sources.tables import ACTIVITY_LINES, SALE_RECORDS, read_table
from keytally.session import job_folder
from keytally.sources import collector
from keytally.sources.sinks import write_text_lines

ACTIVITY_KIND = "activity"
MALFORMED_KIND = "malformed"
TYPED_COLUMNS = ["line_id", "file_name", "landed_at", "city_id", "school_id", "user_id",
                 "cnt_text", "cnt"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "landed_at", "field_count", "line"]


# --- typed ingest with quarantine ------------------------------------------------------

def ingest_lines(df: DataFrame, table_dir: str, load: str = "all") -> tuple[DataFrame, DataFrame]:
    """Parse collector lines once and write typed rows and quarantined lines.

    ``load`` names the set of files that ``df`` holds.  Loading it again replaces its rows;
    other loads stay, also where they landed on the same days.  Returns the typed activity table and the quarantine table, both read back from
    ``table_dir``.

    A task sorts its lines by day to write them, so lines are first dealt out by day and id.
    """
    by_day = df.select("line_id", "file_name", "landed_at", "line").repartitionByRange(
        tasks_for(df), F.to_date("landed_at"), "line_id")
    parsed = collector.parse_lines(by_day)
    rows = parsed.select(
        "line_id", "file_name", "landed_at", "city_id", "school_id", "user_id", "cnt_text",
        parse_int32("cnt_text").alias("cnt"),
        "field_count",
        F.when(F.col("malformed"), F.col("line")).alias("line"),
        F.when(F.col("malformed"), F.lit(MALFORMED_KIND)).otherwise(F.lit(ACTIVITY_KIND))
        .alias("kind"),
        F.to_date("landed_at").alias("landed_day"),
    )
    target = os.path.join(table_dir, f"load={load}")
    rows.write.mode("overwrite").partitionBy("kind", "landed_day").parquet(target)
    return read_ingested(df.sparkSession, table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed activity rows and the quarantined lines written by ``ingest_lines``."""
    stored = spark.read.parquet(table_dir)
    typed = stored.filter(F.col("kind") == ACTIVITY_KIND).select(*TYPED_COLUMNS)
    quarantine = stored.filter(F.col("kind") == MALFORMED_KIND).select(*QUARANTINE_COLUMNS)
    return typed, quarantine


def city_rollup_from_ingested(typed: DataFrame, constant: int = 70) -> DataFrame:
    """The ordered city rollup from the typed activity table of ``ingest_lines``.

    Ingesting once writes typed rows and the quarantine in a single pass over the
    raw text; the rollup then reads only ``line_id``, ``city_id``, ``user_id`` and
    ``cnt`` from Parquet instead of scanning and splitting the lines again.
    """
    rows = typed.select("line_id", "city_id", "user_id",
                        F.coalesce("cnt", F.lit(0)).alias("n"))
    totals = latest_per_key_sum(rows, "city_id", "user_id", "n", "line_id", out="cnt")
    expanded = expand_with_constant(totals, "city_id", "cnt", constant)
    return number_rows(expanded, hash_order("city_id", "cnt"))


def ingest_sales(df: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write sales with a readable date as typed rows and set the others aside as stored.

    Rows equal in all columns are one row exported again and are kept once.  Region codes are
    trimmed and upper-cased.  A rerun replaces the whole table.  Returns both parts, read back.
    """
    day = parse_date_text("sale_date")
    region = F.upper(F.trim("state", F.lit(ASCII_WS_CHARS)))
    rows = df.select("id", "name", "sales", "discount", "state", "sale_date").distinct().select(
        "id", "name", "sales", "discount", F.when(day.isNull(), F.col("state")).otherwise(region).alias("state"),
        day.alias("sale_date"), F.when(day.isNull(), F.col("sale_date")).alias("date_text"),
        F.when(day.isNull(), "rejected").otherwise("sales").alias("kind"))
    rows.write.mode("overwrite").partitionBy("kind").parquet(table_dir)
    stored = df.sparkSession.read.schema(rows.schema).parquet(table_dir)
    columns = ["id", "name", "sales", "discount", "state"]
    return (stored.where("kind = 'sales'").select(*columns, "sale_date"),
            stored.where("kind = 'rejected'").select(*columns, F.col("date_text").alias("sale_date")))


# --- rollup export -----------------------------------------------------------------------

def render_rollup_lines(rollup: DataFrame) -> DataFrame:
    """``pos`` and the text ``(city_id,cnt)`` of each rollup row."""
    text = F.concat(F.lit("("), F.col("city_id"), F.lit(","), F.col("cnt").cast("string"),
                    F.lit(")"))
    return rollup.select("pos", text.alias("line"))


def export_city_rollup(df: DataFrame, out_dir: str, constant: int = 70,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Write the ordered city rollup of collector lines as text into ``out_dir``.

    The lines are range-partitioned by position and sorted inside each partition, so
    reading the folder back file by file, in file-name order, gives rollup order.
    Malformed lines go to ``quarantine_dir`` when given.  Returns the rendered
    ``(pos, line)`` rows.
    """
    return write_rollup(city_rollup(df, constant, quarantine_dir=quarantine_dir), out_dir)


def write_rollup(rollup: DataFrame, out_dir: str) -> DataFrame:
    """Write a numbered rollup as text lines in order; returns the ``(pos, line)`` rows."""
    rendered = render_rollup_lines(rollup)
    ordered = rendered.repartitionByRange("pos").sortWithinPartitions("pos")
    write_text_lines(ordered, out_dir)
    return rendered


# --- jobs: (spark, data_dir) -> DataFrame --------------------------------------------

def activity_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    source = read_table(spark, data_dir, ACTIVITY_LINES)
    typed, _ = ingest_lines(source, root or job_folder(spark, "activity_ingest", data_dir))
    return typed


def city_rollup_export_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "city_rollup_export", data_dir)
    return export_city_rollup(lines(spark, data_dir), os.path.join(root, "lines"),
                              quarantine_dir=os.path.join(root, "malformed"))


def rollup_text_folder_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From a folder of tab-separated activity files to ordered ``(city_id,cnt)`` text lines.

    The lines go to ``lines`` and malformed input to ``malformed`` below ``root``.
    """
    root = root or job_folder(spark, "rollup_text_folder", data_dir)
    rollup = city_rollup_from_text(spark, data_dir, quarantine_dir=os.path.join(root, "malformed"))
    return write_rollup(rollup, os.path.join(root, "lines"))


def sales_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    source = read_table(spark, data_dir, SALE_RECORDS)
    return ingest_sales(source, root or job_folder(spark, "sales_ingest", data_dir))[0]
