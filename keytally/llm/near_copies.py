"""Groups of near copies by SimHash fingerprints.

A document's fingerprint is 64 bits wide and has a bit set where more than half of its
word shingles' hashes have it.  Documents whose fingerprints differ in at most four bits
are linked, directly or through others.

The bits form a ring of five segments.  If two fingerprints differ in four bits or fewer,
the ring has a starting segment from which the differences of the first k segments add up
to less than k, for every k: none in the first segment, at most one in the first two, and
so on.  Fingerprints are therefore grouped by one whole segment and the next one without
one of its bits (64 groups for each), and pairs that break the budget of three segments
are dropped before their full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keytally.llm.components import connected_components
from keytally.llm.staging import documents, stage

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENT_WIDTHS = (13, 13, 13, 13, 12)
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint_of(text: str | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned number; 0 without words.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words_in_shingle, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED)
                           for a, b in spans[first:first + SHINGLES_AT_ONCE]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """``fingerprint_of`` each text, as the signed number with the same bits."""
    return pd.Series(np.array([fingerprint_of(t) for t in texts], np.uint64).view(np.int64))


def ring_masks(widths: tuple[int, ...] = SEGMENT_WIDTHS) -> list[tuple[int, int]]:
    """For every bit: the mask of its segment without it and the one before, and of three segments."""
    starts = np.cumsum([0, *widths])
    segments = [((1 << w) - 1) << int(s) for w, s in zip(widths, starts)]
    n = len(widths)
    return [(segments[i - 1] | segments[i] & ~(1 << bit), segments[i - 1] | segments[i] | segments[(i + 1) % n])
            for i in range(n) for bit in range(int(starts[i]), int(starts[i + 1]))]


def group_links(prints: np.ndarray, three: int, most: int = MOST_BITS) -> Iterator[np.ndarray]:
    """Links that connect whatever is connected inside one group of distinct fingerprints.

    A fingerprint is compared only with those that nothing has reached yet, so a dense group
    of n gives n - 1 links after about n comparisons.
    """
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            differ = left ^ one
            near = np.bitwise_count(differ & np.uint64(three)) <= 2
            near[near] = np.bitwise_count(differ[near]) <= most
            if near.any():
                found, left = left[near], left[~near]
                yield np.stack([np.full(len(found), one), found], axis=1)
                reached.extend(found)


def links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all within ``most`` bits, at most 4.

    ``prints`` has one column ``fingerprint`` without repeats or nulls.
    """
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"the ring of {len(SEGMENT_WIDTHS)} segments finds up to {MOST_BITS} bits")
    masks = ring_masks()
    signed = [int(np.array(m, np.uint64).view(np.int64)) for m, _ in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     .bitwiseAND(F.lit(~63)).bitwiseOR(F.lit(i).cast("long"))
                     for i, m in enumerate(signed)])
    grouped = prints.select(F.explode(keys).alias("key"), "fingerprint")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(keys: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                yield from group_links(values[a:b], masks[int(keys[a]) & 63][1], most)

        def batch(found: list[np.ndarray]) -> pa.RecordBatch:
            both = np.concatenate([np.zeros((0, 2), np.uint64), *found]).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        key_parts, value_parts = [], []
        for rows in batches:
            key, value = (rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            key_parts.append(key)
            value_parts.append(value.view(np.uint64))
            if len(key) and key_parts[0][0] != key[-1]:  # the last group may go on
                keys, values = np.concatenate(key_parts), np.concatenate(value_parts)
                last = np.searchsorted(keys, keys[-1])
                yield batch(list(pairs(keys[:last], values[:last])))
                key_parts, value_parts = [keys[last:]], [values[last:]]
        if key_parts:
            yield batch(list(pairs(np.concatenate(key_parts), np.concatenate(value_parts))))

    return (grouped.repartition("key").sortWithinPartitions("key")
            .mapInArrow(connect, "a long, b long"))


def near_copy_groups(docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id, the smallest doc_id of its group.

    Every input row gives one row.  Null, empty and blank texts have fingerprint 0 and are
    linked like any other.  Rows with a null doc_id take part and name a group only if it has
    no other.  An empty table gives no rows; other columns are ignored.
    """
    prints = stage(docs.select(F.col("doc_id").cast("long"), fingerprint("text").alias("fingerprint")),
                   "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(first.select("fingerprint"), most))
    linked = groups.join(first, groups["node"] == first["fingerprint"]).select("node", "component", "first_id")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(linked.join(lowest, "component").select(F.col("node").alias("fingerprint"), "component_id"),
                       "fingerprint", "left")
    named = stage(named.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
                  "copy-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Repeated rows of that document are reduced to one; rows with its doc_id but another text
    stay, and so do rows without a doc_id.
    """
    kept = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    # Always a merge join: whole texts then move once, whatever the number of kept documents.
    first = docs.join(stage(kept, "kept-copies").hint("merge"), "doc_id", "left_semi")
    text_hash = max(docs.columns, key=len) + "_hash"  # a name that no column has
    by_text = first.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)
    return by_text.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document, to find and remove near copies."""
    return near_copy_groups(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
