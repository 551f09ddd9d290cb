"""Align the tokens of two tokenizers over whole texts, and count which ids go together.

Both tokenizers read a space and the text.  Wherever a token of each ends at the same byte,
the text is cut, and the tokens between two cuts form a group.  Cuts are found by looking up
the token ends of one side in a dictionary of the other's.  Every id of a group is linked to
every id on its other side.

Neither tokenizer merges across a single space between two visible characters, so such a
space is always a cut.  Each task therefore aligns a word once and remembers it.

How often two ids are linked in the whole corpus is counted per window, a run of documents of
one task: the window keeps how many of its documents hold each pair, and gets back the
corpus-wide counts of those pairs alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.staging import documents, stage
from keytally.llm.token_ids import Words, runs, tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"
PIECE_SPACE = "▁"
KNOWN_WORDS = 300_000
KNOWN_CHARACTERS = 16_000_000
LINKS_IN_WINDOW = 24_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]

_WORD_GAP = re.compile(r" (?<=\S )(?=\S)")

def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every end that both sides share, in order.

    Ends rise on either side.
    """
    place_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    place_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    shared = sorted(place_a.keys() & place_b.keys())
    return tuple(np.fromiter(map(place.__getitem__, shared), np.int64, len(shared)) for place in (place_a, place_b))


def id_texts(size: int, last_sign: str) -> list[str]:
    """Every id below ``size`` followed by a comma, then by the sign that closes its side of a group."""
    return [f"{i}{sign}" for i in range(size) for sign in (",", last_sign)]


class AlignedWords:
    """Words with the groups and links of their tokens; links are numbers of id pairs."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bytes_side = Tokenizer.from_file(byte_path)
        self.bytes_side.encode_special_tokens = True
        self.pieces_side = SentencePieceProcessor(model_file=piece_path)
        names = self.bytes_side.get_vocab()
        # Every character of a byte-level token stands for one byte.
        self.sizes_a = np.zeros(max(names.values()) + 1, np.int64)
        self.sizes_a[list(names.values())] = list(map(len, names))
        pieces = map(self.pieces_side.id_to_piece, range(self.pieces_side.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces_side.is_byte(i) else p.replace(PIECE_SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        self.texts = id_texts(len(self.sizes_a), "|") + id_texts(len(self.sizes_b), ";")
        self.text_sizes = np.array(list(map(len, self.texts)))
        self.start()

    def start(self) -> None:
        """Forget all words and pairs."""
        self.known, self.pairs, self.characters = Words(), Words(), 0
        self.groups: list[str] = []
        self.exact, self.counts = np.zeros(0, bool), np.zeros((0, len(COUNTS)), np.int64)
        self.links, self.first_link = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def full(self) -> bool:
        return len(self.known) > KNOWN_WORDS or self.characters > KNOWN_CHARACTERS

    def learn(self, words: list[str]) -> None:
        """Align ``words`` and append them to the known ones."""
        found = self.pieces_side.encode(words, num_threads=1)
        exact = np.array([b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + word.encode()
                          for word, ids in zip(words, found)], bool)
        good = list(compress(words, exact))
        encoded = self.bytes_side.encode_batch_fast([" " + w for w in good], add_special_tokens=False)
        ids_a = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64)
        ids_b = np.fromiter(chain.from_iterable(compress(found, exact)), np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        # The words lie end to end, and every end of a word is shared.
        to_a, to_b = common_cuts(ends_a, ends_b)
        in_a, in_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        word_ends = np.cumsum([1 + len(w.encode()) for w in good])
        word = np.searchsorted(word_ends, ends_a[to_a - 1])

        links = in_a * in_b
        group = np.repeat(np.arange(len(links)), links)
        nth = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        pairs = ids_a[(to_a - in_a)[group] + nth // in_b[group]] << 32 | ids_b[(to_b - in_b)[group] + nth % in_b[group]]
        distinct, which = np.unique(pairs, return_inverse=True)
        numbers = np.array([self.pairs[pair] for pair in distinct.tolist()], np.int64)[which]

        # Written order: the first side of a group, then its second side.
        texts = np.zeros(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[to_a - 1] = last_b[to_b - 1] = 1
        texts[np.arange(len(ids_a)) + np.repeat(to_b - in_b, in_a)] = 2 * ids_a + last_a
        texts[np.arange(len(ids_b)) + np.repeat(to_a, in_b)] = 2 * (len(self.sizes_a) + ids_b) + last_b
        joined = "".join(map(self.texts.__getitem__, texts.tolist()))
        tokens = np.bincount(word, in_a + in_b, len(good)).astype(np.int64)
        written = np.concatenate([[0], np.cumsum(self.text_sizes[texts])])[np.cumsum(tokens)].tolist()
        groups = iter([joined[a:b - 1] for a, b in zip([0, *written], written)])
        self.groups += [next(groups) if same else "" for same in exact.tolist()]

        counts = np.zeros((len(words), len(COUNTS)), np.int64)
        for n, amount in enumerate((in_a, in_b, np.ones(len(word)), links)):
            counts[exact, n] = np.bincount(word, amount, len(good))
        self.exact = np.concatenate([self.exact, exact])
        self.first_link = np.concatenate([self.first_link, len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3]])
        self.links = np.concatenate([self.links, numbers])
        self.counts = np.concatenate([self.counts, counts])
        self.characters += sum(map(len, words))

    def align(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Written groups and ``COUNTS`` of each text; the text and pair number of every link."""
        words: list[str] = []
        ends = []
        for text in texts:
            if text:
                words += _WORD_GAP.split(text)
            ends.append(len(words))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        sizes = np.diff(ends, prepend=0)
        owner = np.repeat(np.arange(len(texts)), sizes)
        wrong = np.bincount(owner, ~self.exact[at], len(texts)) > 0
        at, owner = at[~wrong[owner]], owner[~wrong[owner]]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
        groups, first = [], 0
        numbers = at.tolist()
        for end in ends:
            groups.append(";".join(map(self.groups.__getitem__, numbers[first:end])))
            first = end
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        for n in range(len(COUNTS)):
            counts[:, n] = np.bincount(owner, self.counts[at, n], len(texts))
        links = self.counts[at, 3]
        done = np.cumsum(links) - links
        pairs = self.links[np.repeat(self.first_link[at] - done, links) + np.arange(links.sum())]
        return groups, counts, np.repeat(owner, links), pairs


@lru_cache(maxsize=1)
def aligned_words(byte_path: str, piece_path: str) -> AlignedWords:
    """One memory of words for each Python worker."""
    return AlignedWords(byte_path, piece_path)


def binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def align_in_windows(docs: DataFrame, byte_path: str, piece_path: str, keep: Callable[[str], str]) -> DataFrame:
    """One row for each document, and one with ``pair`` for each window.

    A document lists its pair numbers (``at``) and how many links each has (``times``); a
    window lists its pair numbers, the ``pair`` of ids behind each, and in how many documents
    it is (``times``).
    """
    names = ["window", "doc_id", *COUNTS, "groups", "at", "times", "pair"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = aligned_words(byte_path, piece_path)
        window, links, held = TaskContext.get().partitionId() << 32, 0, np.zeros(0, np.int64)

        def closed() -> pa.RecordBatch:
            at = np.flatnonzero(held)
            pairs = np.fromiter(memory.pairs, np.int64, len(memory.pairs))[at]
            return pa.RecordBatch.from_arrays(
                [pa.array([window]), *(pa.nulls(1, pa.int64()) for _ in ["doc_id", *COUNTS]), pa.nulls(1, pa.string()),
                 binary([at.astype("<u4")]), binary([held[at].astype("<u4")]), binary([pairs])], names)

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for run in runs(texts):
                if links > LINKS_IN_WINDOW or memory.full():
                    yield closed()
                    window, links, held = window + 1, 0, np.zeros(0, np.int64)
                    if memory.full():
                        memory.start()
                groups, counts, owner, pairs = memory.align(texts[run])
                memory.pairs.new = []
                found, times = np.unique(owner << 32 | pairs, return_counts=True)
                cuts = np.searchsorted(found, np.arange(1, len(groups)) << 32)
                found &= (1 << 32) - 1
                now = np.bincount(found, minlength=len(held))
                now[:len(held)] += held
                held, links = now, links + len(pairs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(groups), window)), batch.column(0).slice(run.start, len(groups)),
                     *(pa.array(counts[:, n]) for n in range(len(COUNTS))),
                     pa.array([keep(g) if g else "" for g in groups]),
                     binary(np.split(found.astype("<u4"), cuts)), binary(np.split(times.astype("<u4"), cuts)),
                     pa.nulls(len(groups), pa.binary())], names)
        yield closed()

    longs = ", ".join(f"{name} long" for name in names[:6])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, f"{longs}, groups string, at binary, times binary, pair binary")


def pair_counts(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(window, at, pair, docs) of every pair in a window, and (pair, count, best) of the corpus."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window, at, pair, docs in zip(*(batch.column(n).to_pylist() for n in range(4))):
                at = np.frombuffer(at, "<u4").astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), window)), pa.array(at), pa.array(np.frombuffer(pair, np.int64)),
                     pa.array(np.frombuffer(docs, "<u4").astype(np.int64))], ["window", "at", "pair", "docs"])

    rows = windows.select("window", "at", "pair", "times").mapInArrow(listed, "window long, at long, pair long, docs long")
    counts = rows.groupBy("pair").agg(F.sum("docs").alias("count"))
    first_id = F.shiftright("pair", 32).alias("id")
    # One row for each id of the first vocabulary, so its size is known.
    highest = counts.groupBy(first_id).agg(F.max("count").alias("highest"))
    best = counts.withColumn("id", first_id).join(F.broadcast(highest), "id")
    return rows, best.select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, keep: Callable[[str], str] = str, folder: str | None = None) -> DataFrame:
    """Token groups of every document, and how common its links are in all of ``docs``.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is in more documents
    than any other of its first id, ties included), count_sum (the documents that hold a link's
    pair, added up over the links) and groups.  ``groups`` is what ``keep`` makes of the written
    groups, such as a checksum; by default it is their text.

    Null and empty texts, and those that a tokenizer does not give back unchanged, have no
    tokens: all numbers are 0 and ``groups`` is empty.  Repeated rows count as documents of
    their own; an empty table gives no rows; other columns are ignored.
    """
    pieces = os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)
    aligned = stage(align_in_windows(docs, tokenizer_path(folder), pieces, keep), "aligned-tokens")
    rows, counts = pair_counts(aligned.where("pair IS NOT NULL"))
    known = rows.join(counts, "pair").select("window", "at", "count", "best")

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        at = pairs.column("at").to_numpy()
        count, best = np.zeros((2, int(at.max(initial=-1)) + 1), np.int64)
        count[at], best[at] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
        sums = []
        for own, times in zip(texts.column("at"), texts.column("times")):
            own, times = np.frombuffer(own.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
            sums.append((int(times @ best[own]), int(times @ count[own])))
        n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
        return (texts.select(["doc_id", *COUNTS]).append_column("n_best", pa.array(n_best))
                .append_column("count_sum", pa.array(count_sum)).append_column("groups", texts.column("groups")))

    return (aligned.where("pair IS NULL").groupBy("window").cogroup(known.groupBy("window")).applyInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))


def checksum(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def aligned_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a checksum of the groups."""
    return align_tokenizers(documents(spark, data_dir, "doc_id", "text"), checksum).withColumnRenamed(
        "groups", "groups_sha256")
