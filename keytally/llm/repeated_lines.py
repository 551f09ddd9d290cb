"""Remove lines that repeat across documents, with an index that takes documents back out.

The index keeps one reference for each document and line key, and a cuckoo filter for each
shard of the keys.  A key that arrives at a filter which holds it already may be a repeated
one.  Only such keys are counted exactly, from their references; the many lines that occur
once are never grouped.  A document is taken out by dropping its references and those filter
entries that no other line needs, so its lines return to the documents that keep them.

A key is the line without ASCII white space at both ends, A-Z in lower case.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.cuckoo import CuckooFilter, entries_of
from keytally.llm.staging import documents, stage

SHORTEST_KEY = 10
#: About this many references go to one shard, whose filter is held in memory by one task.
REFERENCES_IN_SHARD = 700_000
KEYS_AT_ONCE = 500_000
ASCII_SPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which line keys.

    ``references``: doc_id, key (128-bit hash), entry (in the filter), once for each document
    and key.  ``suspects``: keys that may be held by several documents, possibly repeated here.
    ``filters``: shard, data.
    """

    shards: int
    references: DataFrame
    suspects: DataFrame
    filters: DataFrame

    def save(self, folder: str) -> None:
        """Write the index to a new ``folder``, for ``load_index`` in a later session."""
        self.references.write.parquet(os.path.join(folder, "references"))
        self.suspects.write.parquet(os.path.join(folder, "suspects"))
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(os.path.join(folder, "filters"))


def load_index(spark: SparkSession, folder: str) -> LineIndex:
    """The index that ``LineIndex.save`` wrote to ``folder``."""
    filters = spark.read.parquet(os.path.join(folder, "filters"))
    shards = filters.agg(F.max("shards")).first()[0] or 1
    return LineIndex(shards, spark.read.parquet(os.path.join(folder, "references")),
                     spark.read.parquet(os.path.join(folder, "suspects")), filters.drop("shards"))


def line_keys(text: str | None) -> list[bytes | None]:
    """The hashed key of every line of ``text``; None for keys under ten code points."""
    from xxhash import xxh3_128_digest

    found: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        key = line.strip(ASCII_SPACE).lower()
        long = len(key) >= 4 * SHORTEST_KEY or len(key) >= SHORTEST_KEY and len(key.decode()) >= SHORTEST_KEY
        found.append(xxh3_128_digest(key) if long else None)
    return found


def references(docs: DataFrame) -> DataFrame:
    """doc_id, key and filter entry of every line, once for each row of ``docs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, keys = batch.column(0), [], []
            for text in batch.column(1):
                own = {k for k in line_keys(text.as_py()) if k}
                sizes.append(len(own))
                keys += own
            owners = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            hashes = np.frombuffer(b"".join(keys), "<u8")[::2]
            yield pa.RecordBatch.from_arrays(
                [ids.take(owners), pa.array(keys, pa.binary()), pa.array(entries_of(hashes))],
                ["doc_id", "key", "entry"])

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(find, "doc_id long, key binary, entry long"))


def shard_of(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def reduced(keys: DataFrame) -> DataFrame:
    """Each (shard, key, entry) once for every run of rows of a task, and whether it came several times.

    A line that a large share of all documents hold thus sends few rows to its shard.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).group_by(["shard", "key", "entry"]).aggregate([([], "count_all")])
            more = pa.array(rows.column("count_all").to_numpy() > 1)
            yield from rows.drop_columns(["count_all"]).append_column("again", more).to_batches()

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= KEYS_AT_ONCE:
                yield from flush(held)
                held, size = [], 0
        if held:
            yield from flush(held)

    return keys.mapInArrow(reduce, "shard int, key binary, entry long, again boolean")


def pass_filters(shards: int, filters: DataFrame | None, keys: DataFrame, remove: bool = False) -> DataFrame:
    """Add ``keys`` (shard, key, entry, again) to the filters of their shards, or remove them.

    Returns the changed filters (shard, data) and, with ``data`` NULL, the keys that a filter
    held already or that came again.
    """
    rows = keys.select("shard", "key", "entry", "again", F.lit(None).cast("binary").alias("data"))
    if filters is not None:
        rows = rows.unionByName(filters.select("shard", "data"), allowMissingColumns=True)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "key", "data"]
        shard, now = None, CuckooFilter()

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.nulls(1, pa.binary()), pa.array([now.to_bytes()])], names)

        for batch in batches:
            owners = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(owners)]
            for some in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                if some.column("shard")[0].as_py() != shard:
                    if shard is not None:
                        yield finished()
                    shard, now = some.column("shard")[0].as_py(), CuckooFilter()
                stored = some.column("data").drop_null().to_pylist()
                if stored:
                    now = CuckooFilter(stored[0])
                some = some.filter(some.column("data").is_null())
                entries = some.column("entry").to_numpy()
                new, first = np.unique(entries, return_index=True)
                if remove:
                    now.remove(new)
                    continue
                again = some.column("again").to_numpy(zero_copy_only=False) | now.holds(entries)
                now.add(new[~now.holds(new)])
                later = np.ones(len(entries), bool)
                later[first] = False
                found = some.filter(pa.array(again | later))
                yield pa.RecordBatch.from_arrays(
                    [found.column("shard"), found.column("key"), pa.nulls(len(found), pa.binary())], names)
        if shard is not None:
            yield finished()

    return (rows.repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("data").isNull())
            .mapInArrow(update, "shard int, key binary, data binary"))


def add_documents(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index with ``docs`` (doc_id, text) added; without one, a new index.

    Adding a document again changes nothing if its lines are the same, else it holds both.
    Rows without a doc_id are left out; null and empty texts have no keys.
    """
    new = stage(references(docs), "line-references")
    shards = index.shards if index else 1 + new.count() // REFERENCES_IN_SHARD
    keys = reduced(new.select(shard_of(shards), "key", "entry"))
    passed = stage(pass_filters(shards, index and index.filters, keys), "line-filters")
    filters = passed.where("data IS NOT NULL").select("shard", "data")
    suspects = passed.where("data IS NULL").select("key")
    if index:
        unchanged = index.filters.join(filters, "shard", "left_anti")
        return LineIndex(shards, index.references.unionByName(new), index.suspects.unionByName(suspects),
                         filters.unionByName(unchanged))
    return LineIndex(shards, new, suspects, filters)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` (doc_id) had never been added."""
    ids = doc_ids.select(F.col("doc_id").cast("long")).distinct()
    left = stage(index.references.join(ids, "doc_id", "left_anti"), "line-references")
    # An entry may stand for several keys, so it leaves with the last of them.
    needed = left.select(shard_of(index.shards), "entry")
    unused = (index.references.join(ids, "doc_id", "left_semi").select(shard_of(index.shards), "key", "entry")
              .join(needed, ["shard", "entry"], "left_anti").withColumn("again", F.lit(False)))
    changed = stage(pass_filters(index.shards, index.filters, unused, remove=True), "line-filters")
    return LineIndex(index.shards, left, index.suspects, changed.where("data IS NOT NULL").select("shard", "data"))


def repeated_keys(index: LineIndex) -> tuple[DataFrame, DataFrame]:
    """References to keys that may repeat (doc_id, key), and exact counts of those that do.

    The counts (key, n_docs, first_doc) list every key that at least two documents hold.
    """
    held = stage(index.references.join(index.suspects.distinct(), "key", "left_semi").select("doc_id", "key")
                 .distinct(), "repeated-lines")
    counts = held.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
    return held, counts.where("n_docs > 1")


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` (doc_id, text) with each repeated line only in the smallest doc_id that holds it.

    Returns doc_id, n_lines (before), n_dropped and text.  A null or empty text is one empty
    line.  A document that the index does not hold, or without a doc_id, stays whole.  Repeated
    rows are cleaned alike; other columns are left out.
    """
    held, counts = repeated_keys(index)
    extra = held.join(counts, "key").where("doc_id > first_doc").groupBy("doc_id").agg(
        F.collect_list("key").alias("extra"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column(1), batch.column(2)):
                text, drop = text.as_py() or "", drop.as_py()
                n_lines.append(text.count("\n") + 1)
                if drop:
                    drop = set(drop)
                    lines = [line for line, key in zip(text.split("\n"), line_keys(text)) if key not in drop]
                    text = "\n".join(lines)
                    n_dropped.append(n_lines[-1] - len(lines))
                else:
                    n_dropped.append(0)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_lines), pa.array(n_dropped), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])

    # Always a merge join: whole texts then move once, whatever the number of repeated lines.
    return (docs.select(F.col("doc_id").cast("long"), "text").join(extra.hint("merge"), "doc_id", "left")
            .mapInArrow(clean, "doc_id long, n_lines long, n_dropped long, text string"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept and dropped in every document, with a checksum of what is left of its text."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return without_repeated_lines(docs, add_documents(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
