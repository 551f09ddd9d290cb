"""Readers for the platform's Parquet tables.

Each table is one Parquet dataset named after it inside a data folder.  Reading is
lazy: Catalyst prunes the columns a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LINES = "activity_lines"
ACTIVITY_RECORDS = "activity_records"
LEARNERS = "learners"
SALE_RECORDS = "sale_records"
COUNTER_SALES = "counter_sales"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside the data folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from the data folder ``base``."""
    return spark.read.parquet(table_path(base, name))
