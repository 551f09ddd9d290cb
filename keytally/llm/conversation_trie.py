"""The prefix trie of rebuilt conversations, to find what shared openings save in training.

Conversations come in families of five neighbouring ids.  Each one is rebuilt from the first
turns of the family's first conversation, the base, and its own turns after as many.  Equal
openings of rebuilt conversations are one node of the trie.

Nobody writes the rebuilt texts.  Every run of turns has a fingerprint, a pair of a hash and a
power, and the fingerprints of two runs combine into that of both together.  So a base's heads
are hashed once, and each conversation combines one of them with the products of its own
turns.  Rows with equal fingerprints form a node; it is verified through the turn keys and the
parents stored with the rows, and the trie is made again on other terms should two openings
ever share a fingerprint.

Sums over the part of the trie below a node need no walk: every node belongs to its smallest
conversation, and what lies below a node belongs to conversations that pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.staging import stage
from keytally.sources.tables import read_table

FAMILY = 5
LONGEST_HEAD = 8
PRIME = 2**61 - 1
BASES = (1_000_003, 69_069, 16_777_619, 2_654_435_761)

Product = tuple[int, int]
NOTHING: Product = (0, 1)


def combine(left: Product, right: Product) -> Product:
    """Fingerprint of two runs of turns, one after the other; ``NOTHING`` changes nothing."""
    return (left[0] * right[1] + right[0]) % PRIME, left[1] * right[1] % PRIME


def head_length(conv_id: int) -> int:
    """How many turns of its base open a rebuilt conversation."""
    return crc32(str(conv_id).encode()) % (LONGEST_HEAD + 1)


def prefixes(conversations: DataFrame, base: int) -> DataFrame:
    """One row for each rebuilt conversation and depth, from 0 to its number of turns.

    Columns: conv_id, depth, print (fingerprint of the first ``depth`` turns), parent (that of
    one turn less), key_1 and key_2 (128-bit hash of the last turn), size (UTF-8 bytes of its
    text), ends (whether the conversation has no more turns).
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumn("family", F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY)))
    ordered = turns.repartition("family").sortWithinPartitions("family", "conv_id", "turn", "role", "text").select(
        "family", "conv_id", F.xxhash64("role", "text").alias("key_1"),
        F.xxhash64(F.lit(1), "text", "role").alias("key_2"), F.octet_length("text").cast("long").alias("size"))
    names = ["conv_id", "depth", "print", "parent", "key_1", "key_2", "size"]

    def rebuild(rows: Iterator[tuple]) -> Iterator[tuple]:
        family = conv_id = None
        heads: list[tuple] = []
        for own_family, own_id, key_1, key_2, size in rows:
            if own_id != conv_id:
                if own_family != family:
                    family, heads = own_family, []
                conv_id, place, depth = own_id, 0, 0
                skipped = 0 if conv_id == family else head_length(conv_id)
                head, tail = NOTHING, NOTHING
                yield conv_id, 0, 0, None, 0, 0, 0
                for depth, (product, *turn) in enumerate(heads[:skipped], 1):
                    yield conv_id, depth, product[0], head[0], *turn
                    head = product
                last = head[0]
            place += 1
            if place > skipped:
                tail, depth = combine(tail, (key_1 % PRIME, base)), depth + 1
                whole = combine(head, tail)
                yield conv_id, depth, whole[0], last, key_1, key_2, size
                last = whole[0]
                if conv_id == family and depth <= LONGEST_HEAD:
                    heads.append((whole, key_1, key_2, size))

    def batch(rows: list[tuple], ends: list[bool]) -> pa.RecordBatch:
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(ends)], [*names, "ends"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(n).to_pylist() for n in range(5))))
        held: list[tuple] = []
        for row in rebuild(rows):
            if len(held) > 20_000:  # the last row waits, since the next one tells whether it ends
                yield batch(held[:-1], [after[1] == 0 for after in held[1:]])
                held = held[-1:]
            held.append(row)
        if held:
            yield batch(held, [*(after[1] == 0 for after in held[1:]), True])

    return ordered.mapInArrow(build, ", ".join(f"{n} long" for n in names) + ", ends boolean")


def grouped(rows: DataFrame) -> DataFrame:
    """Nodes of the trie: depth, print, parent, conv_id (the smallest), n_convs, size and ``same``,
    whether all rows of the node agree in their last turn and parent."""
    same = [F.min(c).eqNullSafe(F.max(c)) for c in ("parent", "key_1", "key_2")]
    return rows.groupBy("depth", "print").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("size").alias("size"), (same[0] & same[1] & same[2]).alias("same"))


def ends_digest(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, read in order and never gathered."""
    ordered = (rows.where("ends").select("depth", "print", "conv_id").repartition("depth", "print")
               .sortWithinPartitions("depth", "print", "conv_id"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for depth, fingerprint, conv_id in zip(*(batch.column(n).to_pylist() for n in range(3))):
                if (depth, fingerprint) == node:
                    state.update(b",%d" % conv_id)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (depth, fingerprint), hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["depth", "print", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())],
                                             ["depth", "print", "ends_sha256"])

    return ordered.mapInArrow(digest, "depth long, print long, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the rebuilt conversations (conv_id, turn, role, text).

    Returns conv_id (the smallest conversation through the node), depth (number of turns),
    parent_conv_id (that of the node one turn shorter; NULL for the root), n_convs, n_children,
    n_leaves (nodes below or here without children), saved_tokens (bytes of the texts that need
    not be repeated, here and below) and ends_sha256 (of the ids of the conversations that end
    here, rising and joined by commas).

    Turns are ordered by turn, NULL first, then role and text; a NULL role or text is empty.
    Repeated rows are turns of their own.  Rows without a conv_id are left out, an empty table
    has no nodes, and other columns are ignored.
    """
    for base in BASES:
        rows = stage(prefixes(conversations, base), "conversation-prefixes")
        nodes = stage(grouped(rows), "conversation-nodes")
        if nodes.where("NOT same").isEmpty():
            break
    else:
        raise RuntimeError("different conversations share a fingerprint for every base")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(
        F.count("*").alias("n_children"))
    counted = stage(nodes.join(children, ["depth", "print"], "left").fillna(0, ["n_children"]), "conversation-trie")

    own = counted.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = rows.select("conv_id", "depth", "print").join(own, ["conv_id", "depth"], "left").select(
        "depth", "print", F.sum("leaf").over(deeper).alias("leaf"), F.sum("saved").over(deeper).alias("saved"))
    sums = below.groupBy("depth", "print").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # The root has the most children by far and is a single row; the others are joined.
    root = F.broadcast(counted.where("depth = 0").select(F.col("conv_id").alias("root_id")))
    parents = counted.where("depth > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_id"))
    deep = counted.where("depth > 1").join(parents, ["depth", "parent"])
    top = counted.where("depth <= 1").join(root, F.col("depth") == 1, "left").withColumnRenamed("root_id", "parent_id")
    return (deep.unionByName(top).join(sums, ["depth", "print"]).join(ends_digest(rows), ["depth", "print"], "left")
            .select("conv_id", "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def conversation_trie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations in the ``conversations`` table."""
    return conversation_trie(read_table(spark, data_dir, "conversations"))
