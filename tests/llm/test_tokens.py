"""Packed sequences and stored token ids against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytally.llm.packing import pack_documents
from keytally.llm.token_ids import WordEncoder, runs, tokenizer_path
from keytally.llm.token_store import HuffmanCode, part_bounds, part_of, read_tokens, store_tokens


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


def expected_ids(tokenizer, docs, end):
    return sorted(
        ((r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end]))
         for r in docs.collect()), key=str)


def as_ids(data):
    return tuple(np.frombuffer(bytes(data), "<u4").tolist())


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(3)
    signs = ["a", "The", " ", "  ", "\n", "\t", "'s", "9", "é", "😀", " ", ".", "<|endoftext|>", "\x1c",
             ",", "!", "*", ")", "\"", "_", "½", "中", "\0", "\r\n", "-", "Next"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(500)]
    encoder = WordEncoder(tokenizer_path(), known_words=50)
    for first in range(0, 500, 100):
        some = texts[first:first + 100]
        ids, sizes = encoder.encode(some)
        assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_packing_keeps_every_id_once(tokenizer, odd_docs):
    rows = pack_documents(odd_docs, length=64).orderBy("sequence_id", "offset").collect()
    place = 0
    whole = {}
    for r in rows:
        assert r.sequence_id * 64 + r.offset == place and 0 < r.length <= 64 - r.offset
        whole.setdefault((place - r.start, r.doc_id, r.doc_tokens), []).append((r.start, as_ids(r.ids)))
        place += r.length
    found = []
    for (_, doc_id, size), pieces in whole.items():
        ids = sum((p for _, p in sorted(pieces)), ())
        assert len(ids) == size
        found.append((doc_id, ids))
    assert sorted(found, key=str) == expected_ids(tokenizer, odd_docs, 1)


def test_store_round_trip(tokenizer, odd_docs):
    stored, code = store_tokens(odd_docs)
    back = [(r.doc_id, as_ids(r.ids)) for r in read_tokens(stored, code).collect()]
    assert sorted(back, key=str) == expected_ids(tokenizer, odd_docs, 2)
    spans = stored.groupBy("part").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    spans = [(r.low, r.high) for r in spans.orderBy("part").collect() if r.low is not None]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_parts_rise_with_ids_and_share_a_common_one(spark):
    rows = spark.range(600, numPartitions=3).selectExpr("IF(id % 3 = 0, 250, id) AS doc_id").union(
        spark.sql("SELECT CAST(NULL AS BIGINT)"))
    ids = np.array([np.iinfo(np.int64).min if r[0] is None else r[0] for r in rows.collect()])
    parts = part_of(part_bounds(rows, 10), ids, first_row=0)
    held = [ids[parts == n] for n in range(11)]
    assert len(held[0]) == 1 and parts.max() <= 10
    assert all(a.max() <= b.min() for a, b in zip(held, held[1:]) if len(a) and len(b))
    assert max(map(len, held)) < 130


def test_runs_bound_texts_and_characters():
    texts = ["a" * 5, None, "b" * 20, "c", "d"]
    assert [(r.start, r.stop) for r in runs(texts, most_texts=2, most_characters=10)] == [(0, 2), (2, 3), (3, 5)]
    assert list(runs([])) == []


def test_empty_tables(make_docs):
    nothing = make_docs((1, "x")).where("doc_id > 1")
    assert pack_documents(nothing).count() == 0
    assert read_tokens(*store_tokens(nothing)).count() == 0


@pytest.mark.parametrize("longest", [4, 6, 16])
def test_code_is_prefix_free_and_short(longest):
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    code = HuffmanCode.from_counts(np.arange(11) * 7, counts, longest)
    assert code.lengths.max() <= longest
    assert (2.0 ** -code.lengths).sum() == 1
    bits = sum(counts[i // 7] * n for i, n in zip(code.ids, code.lengths))
    if longest == 16:
        import heapq

        heap, total = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            total += pair
            heapq.heappush(heap, pair)
        assert bits == total
