"""Pack token ids of documents into fixed-length training sequences.

All documents are laid end to end and the stream is cut every ``length`` tokens, so only
the last sequence needs padding.  The first pass encodes the documents and counts the
tokens of every partition; sums over those totals give each partition its place in the
stream.  The second pass cuts each document where a sequence ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.staging import documents, stage
from keytally.llm.token_ids import encode_with_end, tokenizer_path

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def offsets_by_part(totals: DataFrame) -> DataFrame:
    """(part, total) to (part, before): the sum of the totals of all lower parts.

    The input has one row for each partition of a stored table, never one for each document.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))


def token_slice(ids: Column | str, start: Column, length: Column) -> Column:
    """Tokens ``start`` to ``start + length`` of a binary column of 32-bit ids."""
    return F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int"))


def pack_documents(docs: DataFrame, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT,
                   vocabulary: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it lies and its token ids.

    Returns doc_id, start (ids of the document before the piece), length, doc_tokens (with
    ``end_id``), sequence_id, offset (inside the sequence) and ids (little-endian 32-bit).
    A null or empty text is the end token alone.  Repeated rows are packed once each, a null
    doc_id stays null, and an empty table gives no rows.  Other columns are ignored.
    """
    path = vocabulary or tokenizer_path()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for n, ids in encode_with_end(path, batch["text"].tolist(), end_id):
                rows.append((part, before, len(ids), ids.tobytes()))
                before += len(ids)
            out = pd.DataFrame(rows, columns=["part", "in_part", "doc_tokens", "ids"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    encoded = stage(
        docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            encode, "doc_id long, part int, in_part long, doc_tokens long, ids binary"),
        "packing")
    before = offsets_by_part(encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total")))
    first = F.col("before") + F.col("in_part")
    end = first + F.col("doc_tokens")
    size = F.lit(length)
    pieces = encoded.join(F.broadcast(before), "part").select(
        "doc_id", "doc_tokens", "ids", first.alias("first"), end.alias("end"),
        F.explode(F.sequence(F.floor(first / size), F.floor((end - 1) / size))).alias("sequence_id"))
    begins = F.greatest(F.col("first"), F.col("sequence_id") * size)
    ends = F.least(F.col("end"), (F.col("sequence_id") + 1) * size)
    return pieces.select(
        "doc_id", (begins - F.col("first")).alias("start"), (ends - begins).alias("length"),
        "doc_tokens", "sequence_id", (begins - F.col("sequence_id") * size).alias("offset"),
        token_slice("ids", begins - F.col("first"), ends - begins).alias("ids"))


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids, to audit a packed corpus."""
    return pack_documents(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
