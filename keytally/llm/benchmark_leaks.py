"""Find documents that hold text of a benchmark, even in another order.

Every run of five words that a document shares with a benchmark item is a seed, found by a
rolling hash.  Items whose seeds can't cover enough of their words are passed over.  For the
others, seeds are grown to whole matches, and the longest match that overlaps no earlier one
is marked again and again (greedy string tiling).  A document leaks an item if the marked
tiles cover enough of the item's words, wherever in the document they stand.  An item of
fewer than five words is one seed: it is leaked where it stands as a whole.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.staging import documents, stage
from keytally.sources.tables import read_table

SEED_WORDS = 5
COVERED = 0.5
#: Characters of benchmark text that are sent to the executors at once.
BLOCK_CHARACTERS = 20_000_000
WORDS_AT_ONCE = 1_000_000
HASH_BASE = 0x9E3779B97F4A7C15

#: A character of a script that puts no spaces between words (Thai to Khmer, kana, Chinese)
#: is a word by itself; elsewhere a word is a run of letters and digits.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(f"[{_UNSPACED}]|[^\\W_{_UNSPACED}]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def rolling_hashes(ids: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` ids; 0 where a run holds an unknown word (id 0)."""
    n = max(len(ids) - size + 1, 0)
    total, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(size):
        part = ids[i:i + n]
        total = total * np.uint64(HASH_BASE) + part.astype(np.uint64)
        known &= part > 0
    return np.where(known, total, np.uint64(0))


def spans(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges ``low`` to ``high`` (exclusive), one range after the other."""
    counts = high - low
    return np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Seeds:
    """Benchmark items in one line of words, and where each run of ``size`` words stands in it."""

    def __init__(self, size: int, items: Sequence[tuple[int | None, list[int]]]):
        self.size = size
        self.item_ids = [item_id for item_id, _ in items]
        # An unknown word ends every item, so that no run spans two.
        self.line = np.array([i for _, ids in items for i in (*ids, 0)], np.int64)
        self.starts = np.cumsum([0, *(len(ids) + 1 for _, ids in items)])
        self.hashes = rolling_hashes(self.line, size)
        self.places = np.argsort(self.hashes, kind="stable")
        self.places = self.places[self.hashes[self.places] > 0]
        self.sorted = self.hashes[self.places]

    def within_reach(self, found: np.ndarray, covered: float) -> Iterator[tuple[int, np.ndarray]]:
        """(item, places of its seeds) for items that seeds with the hashes ``found`` may cover."""
        at = np.sort(self.places[spans(*(np.searchsorted(self.sorted, found, side) for side in ("left", "right")))])
        item = np.searchsorted(self.starts, at, "right") - 1
        first = np.flatnonzero(np.diff(item, prepend=-1))
        words = np.add.reduceat(np.diff(at, append=at[-1] + self.size).clip(max=self.size), first)
        lengths = np.diff(self.starts)[item[first]] - 1
        last = np.append(first[1:], len(at))
        for n in np.flatnonzero(words / lengths >= covered):
            yield item[first[n]], at[first[n]:last[n]]

    def leaks(self, line: np.ndarray, starts: np.ndarray, covered: float) -> Iterator[tuple[int, dict]]:
        """(text, leaked item) for texts that stand in one line of words, beginning at ``starts``."""
        hashes = rolling_hashes(line, self.size)
        at = np.flatnonzero(hashes)
        near = np.searchsorted(self.sorted, hashes[at])
        at = at[self.sorted[near.clip(max=len(self.sorted) - 1)] == hashes[at]]
        owner = np.searchsorted(starts, at, "right") - 1
        for part in np.split(at, np.flatnonzero(np.diff(owner)) + 1) if len(at) else ():
            text = int(np.searchsorted(starts, part[0], "right")) - 1
            words = line[starts[text]:starts[text + 1] - 1]
            part = part[np.argsort(hashes[part], kind="stable")]
            own = hashes[part]
            for item, seeds in self.within_reach(np.unique(own), covered):
                low, high = (np.searchsorted(own, self.hashes[seeds], side) for side in ("left", "right"))
                item_words = self.line[self.starts[item]:self.starts[item + 1] - 1]
                tiles = tile(words, item_words, part[spans(low, high)] - starts[text],
                             np.repeat(seeds - self.starts[item], high - low), self.size)
                share = sum(size for _, _, size in tiles) / len(item_words)
                if share >= covered:
                    yield text, {"item_id": self.item_ids[item], "covered": share, "tiles": len(tiles)}


@dataclass(frozen=True)
class BenchmarkIndex:
    """Words and seeds of one block of a benchmark; short items have shorter seeds."""

    words: dict[str, int]
    seeds: list[Seeds]

    @staticmethod
    def of(rows: Sequence[tuple[int | None, str]]) -> BenchmarkIndex:
        words: dict[str, int] = {}
        by_size: dict[int, list] = {}
        for item_id, text in rows:
            ids = [words.setdefault(w, len(words) + 1) for w in words_of(text)]
            if ids:
                by_size.setdefault(min(len(ids), SEED_WORDS), []).append((item_id, ids))
        return BenchmarkIndex(words, [Seeds(size, items) for size, items in by_size.items()])

    def leaks(self, texts: Sequence[str | None], covered: float) -> Iterator[list[dict]]:
        """For each text, the items that it covers."""
        ids, size = [], 0
        for text in texts:
            found = words_of(text)
            # An unknown word ends every text, so that no run spans two.
            ids.append(np.fromiter(map(self.words.get, [*found, None], repeat(0)), np.int64, len(found) + 1))
            size += len(found)
            if size >= WORDS_AT_ONCE:
                yield from self._leaks(ids, covered)
                ids, size = [], 0
        if ids:
            yield from self._leaks(ids, covered)

    def _leaks(self, texts: list[np.ndarray], covered: float) -> list[list[dict]]:
        line, starts = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        found: list[list[dict]] = [[] for _ in texts]
        for seeds in self.seeds:
            for text, leak in seeds.leaks(line, starts, covered):
                found[text].append(leak)
        return found


def tile(text: np.ndarray, item: np.ndarray, places: np.ndarray, item_places: np.ndarray,
         least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, words) of at least ``least`` words, longest first.

    The seeds, given by their places, are joined to the longest matches along each diagonal.
    No word of either side lies in two tiles.
    """
    order = np.lexsort((places, places - item_places))
    a, b = places[order], item_places[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1)]))
    ends = np.append(new[1:], len(a))
    waiting = [(-int(e - s) - least + 1, int(a[s]), int(b[s])) for s, e in zip(new, ends)]
    heapq.heapify(waiting)
    used, used_item, tiles = np.zeros(len(text), bool), np.zeros(len(item), bool), []
    while waiting:
        size, at, at_item = heapq.heappop(waiting)
        size = -size
        span, span_item = slice(at, at + size), slice(at_item, at_item + size)
        free = ~(used[span] | used_item[span_item]) & (text[span] == item[span_item])
        if free.all():
            used[span] = used_item[span_item] = True
            tiles.append((at, at_item, size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= least:
                heapq.heappush(waiting, (start - end, at + start, at_item + start))
    return tiles


def leaks_of(text: str, index: Broadcast, covered: float) -> Column:
    """The items of one block that the column ``text`` covers."""

    @F.pandas_udf("array<struct<item_id: long, covered: double, tiles: int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series(list(index.value.leaks(texts.tolist(), covered)), dtype=object)

    return leaks(text)


def leak_columns(benchmark: DataFrame, covered: float = COVERED) -> Iterator[Column]:
    """For each block of the benchmark, a column with the items that ``text`` leaks.

    Blocks hold about ``BLOCK_CHARACTERS``; each is read and sent out only when it is asked for.
    """
    spark = benchmark.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield leaks_of("text", spark.sparkContext.broadcast(BenchmarkIndex.of(rows.collect())), covered)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """doc_id, item_id, covered (share of the item's words) and tiles for each leaked item.

    Words are runs of letters and digits in any case, or single characters of scripts without
    spaces.  An item under five words is leaked by texts that hold it whole.  Null and empty
    texts leak nothing, and repeated rows on either side give repeated results.
    Either table may be empty; other columns are ignored.
    """
    found = None
    for leaks in leak_columns(benchmark, covered):
        some = docs.select(F.col("doc_id").cast("long"), F.inline(leaks))
        found = some if found is None else stage(found, "leaks").unionByName(some)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """``docs`` without the rows that leak an item of ``benchmark``."""
    kept = None
    for leaks in leak_columns(benchmark, covered):
        kept = (docs if kept is None else stage(kept, "without-leaks")).where(F.size(leaks) == 0)
    return kept


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold items of the ``benchmark`` table, to leave them out of training."""
    return benchmark_leaks(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
