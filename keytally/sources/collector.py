"""Collector lines: tab-separated activity text, parsed into named fields.

A collector line is ``city_id TAB school_id TAB user_id TAB cnt`` with optional
extra fields.  Parsing follows the collector's own rules: drop one trailing CR,
split at every tab, drop trailing empty fields; fewer than four remaining fields
make the line malformed.  Fields are verbatim: no quoting, no trimming, an empty
field is the empty string, and a header-looking line is data.

Lines come either from the ``activity_lines`` table (``line_id``, ``file_name``,
``landed_at``, ``line``) or straight from text files through
``read_collector_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_NAMES = ("city_id", "school_id", "user_id", "cnt_text")
MIN_FIELDS = 4


def _fields(line: Column) -> Column:
    """The line's fields: one trailing CR dropped, trailing tabs (empty fields)
    dropped, then split at tabs into at most five pieces (four fields and the rest).
    An empty remainder splits into ``[""]``, which ``_count`` reads as zero fields."""
    no_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.split(F.rtrim(no_cr, F.lit("\t")), "\t", MIN_FIELDS + 1)


def _count(fields: Column) -> Column:
    return F.when((F.size(fields) == 1) & (fields.getItem(0) == ""), F.lit(0)).otherwise(
        F.size(fields)
    ).cast("int")


def field_count(line: Column | str) -> Column:
    """Number of fields of a line after the collector rules, exact below four."""
    line = F.col(line) if isinstance(line, str) else line
    return _count(_fields(line))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``field_count``, ``malformed`` and the four text fields to each line.

    The four fields are NULL on malformed lines and never NULL on well-formed ones.
    Other columns pass through, so ``line_id``, ``file_name`` and ``landed_at`` stay.
    The field array is produced by exploding a one-element array, which makes it a
    generated column: filters on the fields then read it instead of splitting the
    line again, so each line is split once.
    """
    parsed = lines.select("*", F.explode(F.array(_fields(F.col(line_col)))).alias("_fields"))
    fields = F.col("_fields")
    n = _count(fields)
    named = {
        name: F.when(n >= MIN_FIELDS, fields.getItem(i)) for i, name in enumerate(FIELD_NAMES)
    }
    return (
        parsed.withColumn("field_count", n)
        .withColumn("malformed", F.col("field_count") < MIN_FIELDS)
        .withColumns(named)
        .drop("_fields")
    )


def well_formed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that yield four fields, with the fields as columns."""
    return parse_lines(lines, line_col).filter(~F.col("malformed"))


def fail_on_malformed(lines: DataFrame, line_col: str = "line", id_col: str = "line_id"
                      ) -> DataFrame:
    """Well-formed lines, failing the job at the first malformed one.

    For runs that must stop rather than set lines aside.  The check sits inside the
    filter, so column pruning cannot remove it.
    """
    parsed = parse_lines(lines, line_col)
    message = F.concat(F.lit("malformed collector line "), F.col(id_col).cast("string"))
    return parsed.filter(
        F.when(F.col("malformed"), F.raise_error(message)).otherwise(F.lit(True))
    )


def malformed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that cannot give four fields, with their ``field_count``."""
    return parse_lines(lines, line_col).filter(F.col("malformed"))


def read_collector_files(spark: SparkSession, path: str) -> DataFrame:
    """Read collector text files as lines, keeping file order.

    Returns ``file_name``, ``landed_at`` (the file's modification time), ``line`` and
    ``line_order``, a struct that sorts lines by file name, then by position within
    the file.  ``line_order`` is deterministic on recomputation because a text scan
    always splits a file at the same block offsets.  Lines are read with ``\\n`` as
    the only separator, so a CR before it stays part of the line, as the collector
    rules expect.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_order"),
    )
