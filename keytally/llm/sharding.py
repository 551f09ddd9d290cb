"""Spread documents over a fixed number of shards of nearly equal size.

Equal texts stay together.  Texts are hashed into 65,536 ordered groups; the smallest
capacity with which the shards can take the groups in order, without splitting one, is
found by binary search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.staging import documents, stage

SHARDS = 24
GROUPS = 1 << 16
ROW_BYTES = 8


def cut_for_capacity(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """First group of every shard after the first, filling each up to ``capacity``; None if too small."""
    cuts, filled = [], 0
    for _ in range(shards):
        cut = int(np.searchsorted(ends, filled + capacity, "right"))
        if cut == len(ends):
            return cuts + [cut] * (shards - 1 - len(cuts))
        cuts.append(cut)
        filled = int(ends[cut - 1]) if cut else 0
    return None


def smallest_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Cut ordered ``sizes`` into ``shards`` runs so that the largest run is as small as can be."""
    ends = np.cumsum(np.asarray(sizes, np.int64))
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(max(sizes, default=0))), total
    while low < high:
        middle = (low + high) // 2
        if cut_for_capacity(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return cut_for_capacity(ends, low, shards) or [0] * (shards - 1)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, text_group, shard and slot for each row of ``docs``.

    ``size`` is the text's UTF-8 length plus 8.  A null text counts as empty.  Slots number a
    shard's rows from 0 without gaps.  Repeated rows each get a slot, a null doc_id is placed
    by its text, and an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = stage(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("text_group"),
        F.spark_partition_id().alias("part")), "document-sizes")
    sizes = np.zeros(GROUPS, np.int64)
    for group, size in slim.groupBy("text_group").agg(F.sum("size")).collect():  # one row for each group
        sizes[group] = size
    cuts = F.array(*[F.lit(c) for c in smallest_cuts(sizes, shards)]).cast("array<int>")
    placed = slim.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("text_group"))))
    # Slots: the rows that one partition gives a shard follow those of the partitions before it.
    run = ["shard", "part"]
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy(run).agg(F.count("*").alias("rows")).select(
        *run, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    inside = F.row_number().over(Window.partitionBy(run).orderBy("doc_id")) - 1
    return placed.withColumn("inside", inside).join(begins, run).select(
        "doc_id", "size", "text_crc32", "text_group", "shard", (F.col("begin") + F.col("inside")).alias("slot"))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes."""
    return shard_documents(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
