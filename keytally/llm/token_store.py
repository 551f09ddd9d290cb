"""Store token ids as compact binary blocks and read them back.

Ids are written with one canonical Huffman code for the whole corpus, made from the counts
of all ids and limited in length so that one table lookup decodes an id.  Every document is
a block that decodes on its own; inside a block the bit offset of every 128th id is kept,
so long documents decode from many places at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.packing import offsets_by_part
from keytally.llm.staging import documents, stage
from keytally.llm.token_ids import encode_runs, tokenizer_path

END_OF_DOCUMENT = 2
LONGEST_CODE = 16
IDS_BETWEEN_CHECKPOINTS = 128
IDS_AT_ONCE = 250_000
#: About this many ids are written to one file.
IDS_IN_PART = 8_000_000


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical code: ``ids`` in code order with their ``lengths``, at most ``longest`` bits."""

    ids: np.ndarray
    lengths: np.ndarray
    longest: int

    @staticmethod
    def from_counts(ids: np.ndarray, counts: np.ndarray, longest: int = LONGEST_CODE) -> HuffmanCode:
        """The shortest code with no word over ``longest`` bits, by package-merge.

        ``longest`` grows where that many bits can't name all ids.
        """
        n = len(ids)
        longest = max(longest, int(n - 1).bit_length(), 1)
        order = np.lexsort((ids, counts))
        weights = counts[order].astype(np.int64)
        levels, merged = [], weights
        for level in range(longest):
            if level:
                pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
                both = np.concatenate([weights, pairs])
                sort = np.argsort(both, kind="stable")
                merged, leaf = both[sort], sort < n
            else:
                leaf = np.ones(n, bool)
            levels.append(leaf)
        lengths, take = np.zeros(n, np.int64), 2 * n - 2
        for leaf in reversed(levels):
            leaves = int(leaf[:take].sum())
            lengths[:leaves] += 1
            take = 2 * (take - leaves)
        lengths = np.maximum(lengths, 1)
        canonical = np.lexsort((ids[order], lengths))
        return HuffmanCode(ids[order][canonical].astype(np.uint32), lengths[canonical], longest)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Code word and length by id."""
        room = 1 << (self.longest - self.lengths)
        first = np.cumsum(room) - room
        size = int(self.ids.max(initial=0)) + 1
        words, lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        words[self.ids] = first >> (self.longest - self.lengths)
        lengths[self.ids] = self.lengths
        return words, lengths

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every value of the next ``longest`` bits."""
        room = 1 << (self.longest - self.lengths)
        spare = (1 << self.longest) - int(room.sum())
        return (np.pad(np.repeat(self.ids, room), (0, spare)),
                np.pad(np.repeat(self.lengths, room), (0, spare), constant_values=1))


def pack_bits(words: np.ndarray, lengths: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Bytes holding each code word at bit ``at``, highest bit first; ``at`` rises."""
    out = np.zeros(size // 8 + 2, np.uint64)
    if not len(at):
        return out.astype(">u8").view(np.uint8)[:size]
    slot, over = at >> 6, (at & 63) + lengths - 64
    left = np.where(over > 0, words >> np.maximum(over, 0).astype(np.uint64),
                    words << np.maximum(-over, 0).astype(np.uint64))
    starts = np.flatnonzero(np.diff(slot, prepend=-1))
    out[slot[starts]] = np.add.reduceat(left, starts)
    cut = over > 0
    out[slot[cut] + 1] += words[cut] << (64 - over[cut]).astype(np.uint64)
    return out.astype(">u8").view(np.uint8)[:size]


def encode_blocks(code_words: np.ndarray, code_lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray
                  ) -> tuple[list[bytes], list[bytes]]:
    """Payload of each block of ids, and the bit offsets of every 128th id in it.

    ``ids`` holds the blocks one after the other, each as long as ``sizes`` says.
    """
    lengths = code_lengths[ids]
    done = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    block_bytes = (done[ends] - done[starts] + 7) // 8
    first_byte = np.concatenate([[0], np.cumsum(block_bytes)])
    at = done[:-1] + np.repeat(first_byte[:-1] * 8 - done[starts], sizes)
    packed = pack_bits(code_words[ids], lengths, at, int(first_byte[-1])).tobytes()
    payloads = [packed[a:b] for a, b in zip(first_byte[:-1], first_byte[1:])]
    marks = [(done[a:b:IDS_BETWEEN_CHECKPOINTS] - done[a]).astype("<u4").tobytes()
             for a, b in zip(starts, ends)]
    return payloads, marks


def decode_blocks(table_ids: np.ndarray, table_lengths: np.ndarray, longest: int,
                  payloads: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Ids of all blocks one after the other; all checkpoints are followed side by side."""
    data = np.frombuffer(b"".join(payloads) + bytes(8), np.uint8)
    first_byte = np.cumsum([0, *map(len, payloads)])[:-1]
    lanes = np.array([len(m) // 4 for m in marks])
    at = np.frombuffer(b"".join(marks), "<u4").astype(np.int64) + np.repeat(first_byte * 8, lanes)
    in_block = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    to = np.repeat(np.cumsum(sizes) - sizes, lanes) + in_block * IDS_BETWEEN_CHECKPOINTS
    left = np.minimum(IDS_BETWEEN_CHECKPOINTS,
                      np.repeat(sizes, lanes) - in_block * IDS_BETWEEN_CHECKPOINTS)
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    out = np.zeros(int(sizes.sum()), "<u4")
    for step in range(int(left.max(initial=0))):
        live = np.searchsorted(-left, -step, "left")
        bits, byte = at[:live], at[:live] >> 3
        window = ((data[byte].astype(np.int64) << 24) | (data[byte + 1].astype(np.int64) << 16)
                  | (data[byte + 2].astype(np.int64) << 8) | data[byte + 3])
        window = (window >> (32 - longest - (bits & 7))) & ((1 << longest) - 1)
        out[to[:live] + step] = table_ids[window]
        at[:live] += table_lengths[window]
    return out


def slices(sizes: np.ndarray, at_once: int = IDS_AT_ONCE) -> Iterator[slice]:
    """Runs of rows that hold about ``at_once`` ids together."""
    run = np.cumsum(sizes) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(sizes)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def ids_column(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the next ``sizes`` of ``ids``."""
    ends = np.concatenate([[0], np.cumsum(sizes) * 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])


def column_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What ``ids_column`` was made from."""
    if not len(column):
        return np.zeros(0, "<u4"), np.zeros(0, np.int64)
    wide = column.cast(pa.large_binary())
    _, ends, data = wide.buffers()
    ends = np.frombuffer(ends, np.int64)[wide.offset:][:len(wide) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view("<u4"), np.diff(ends) // 4


def encode_and_count(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """doc_id and ids of each document; the last row of a partition holds only ``counts``, by id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, total = ["doc_id", "ids", "counts"], np.zeros(1, np.int64)
        for batch in batches:
            for first, ids, sizes in encode_runs(path, batch.column(1).to_pylist(), end_id):
                new = np.bincount(ids, minlength=len(total))
                new[:len(total)] += total
                total = new
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sizes)), ids_column(ids, sizes),
                                                  pa.nulls(len(sizes), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          pa.array([total.astype("<i8").tobytes()])], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, counts binary")


def total_counts(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the corpus and how often it comes; the driver gets one row for each distinct id."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total = np.frombuffer(counts, "<i8")
                ids = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = (encoded.where("counts IS NOT NULL").select("counts").mapInArrow(listed, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def part_bounds(rows: DataFrame, parts: int) -> np.ndarray:
    """Rising doc_ids that cut ``rows`` into about equally large parts."""
    shares = [i / parts for i in range(parts)]
    return np.array(rows.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] or [], np.int64)


def part_of(bounds: np.ndarray, ids: np.ndarray, first_row: int) -> np.ndarray:
    """The part of each doc_id, rising with it.

    An id that repeats so often that it fills several parts is spread over all of them by row number.
    """
    below, upto = np.searchsorted(bounds, ids, "left"), np.searchsorted(bounds, ids, "right")
    row = first_row + np.arange(len(ids))
    return below + np.where(upto > below, 1 + row % np.maximum(upto - below, 1), 0)


def store_tokens(docs: DataFrame, end_id: int = END_OF_DOCUMENT, vocabulary: str | None = None
                 ) -> tuple[DataFrame, HuffmanCode]:
    """Encode ``docs`` and write them as Huffman blocks in ascending doc_id order.

    Returns the stored table (part, doc_id, n_tokens, payload, marks) and the code that reads
    it.  Part numbers rise with doc_id.  A null or empty text is ``end_id`` alone; repeated
    rows are stored once each; a null doc_id comes first; an empty table stores nothing.
    """
    encoded = stage(encode_and_count(docs, vocabulary or tokenizer_path(), end_id), "token-ids")
    ids, counts = total_counts(encoded)
    code = HuffmanCode.from_counts(ids, counts)
    parts = 1 + int(counts.sum()) // IDS_IN_PART
    rows = encoded.where("ids IS NOT NULL").select("doc_id", "ids")
    bounds = part_bounds(rows, parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lengths = code.words()
        done = 0
        for batch in batches:
            ids, sizes = column_ids(batch.column("ids"))
            ends = np.cumsum(sizes)
            lowest = np.iinfo(np.int64).min
            doc_ids = batch.column("doc_id").fill_null(lowest).to_numpy()
            part = part_of(bounds, doc_ids, done).astype(np.int32)
            done += len(sizes)
            for some in slices(sizes):
                own = ids[ends[some.start] - sizes[some.start]:ends[some.stop - 1]]
                payloads, marks = encode_blocks(words, lengths, own, sizes[some])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[some]), batch.column("doc_id").slice(some.start, len(payloads)),
                     pa.array(sizes[some]), pa.array(payloads, pa.binary()), pa.array(marks, pa.binary())],
                    ["part", "doc_id", "n_tokens", "payload", "marks"])

    packed = rows.mapInArrow(
        pack, "part int, doc_id long, n_tokens long, payload binary, marks binary")
    # Parts are known before packing: a range partitioning would pack everything twice to find its bounds.
    ordered = packed.repartitionById(parts + 1, "part").sortWithinPartitions("part", "doc_id")
    return stage(ordered, "token-store"), code


def read_tokens(stored: DataFrame, code: HuffmanCode) -> DataFrame:
    """Decode a stored table: part, doc_id, n_tokens and ids (little-endian 32-bit)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths = code.table()
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            for some in slices(sizes):
                rows = batch.slice(some.start, some.stop - some.start)
                found = decode_blocks(ids, lengths, code.longest, rows.column("payload").to_pylist(),
                                      rows.column("marks").to_pylist(), sizes[some])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part"), rows.column("doc_id"), rows.column("n_tokens"), ids_column(found, sizes[some])],
                    ["part", "doc_id", "n_tokens", "ids"])

    return stored.mapInArrow(unpack, "part int, doc_id long, n_tokens long, ids binary")


def stored_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document in the token store, from reading it back."""
    stored, code = store_tokens(documents(spark, data_dir, "doc_id", "text"))
    before = offsets_by_part(stored.groupBy("part").agg(F.sum("n_tokens").alias("total")))
    earlier = (Window.partitionBy("part").orderBy("doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (read_tokens(stored, code)
            .select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
            .withColumn("in_part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens",
                    "ids_crc32"))
