"""Benchmark leaks, quality scores and vector search on small rows built here."""

from __future__ import annotations

import random

import numpy as np

from keytally.llm import benchmark_leaks as benchmark_leaks_module
from keytally.llm.benchmark_leaks import BenchmarkIndex, benchmark_leaks, tile, without_leaks
from keytally.llm.quality import isotonic, score_quality, statistics_of
from keytally.llm.top_products import Vectors, least_lengths, matched_cells, search, top_inner_products

ITEM = "the quick brown fox jumps over the lazy dog while seven wise owls watch from above"


def longest_tiles(a, b, least):
    """Greedy string tiling by trying every pair of places."""
    free_a, free_b, tiles = [True] * len(a), [True] * len(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        free_a[i:i + n] = free_b[j:j + n] = [False] * n


def test_tiles_match_brute_force():
    rng = random.Random(8)
    for _ in range(150):
        a, b = ([rng.randint(1, 3) for _ in range(rng.randint(0, 14))] for _ in range(2))
        seeds = [(i, j) for i in range(len(a) - 1) for j in range(len(b) - 1) if a[i:i + 2] == b[j:j + 2]]
        if not seeds:
            continue
        tiles = tile(np.array(a), np.array(b), *np.array(seeds).T, least=2)
        assert tiles == longest_tiles(a, b, 2)


def test_leaks_match_brute_force():
    rng = random.Random(11)
    text = lambda n: [rng.choice("abc") for _ in range(n)]
    items = [(i, text(rng.randint(1, 24))) for i in range(60)]
    texts = [text(rng.randint(0, 60)) for _ in range(60)]
    found = list(BenchmarkIndex.of([(i, " ".join(t)) for i, t in items]).leaks([" ".join(t) for t in texts], 0.5))
    for words, leaks in zip(texts, found, strict=True):
        tiles = {i: longest_tiles(words, item, min(5, len(item))) for i, item in items}
        shares = {i: (sum(t[2] for t in tiles[i]) / len(item), len(tiles[i])) for i, item in items}
        assert {x["item_id"]: (x["covered"], x["tiles"]) for x in leaks} == {
            i: s for i, s in shares.items() if s[0] >= 0.5}


def test_items_that_share_an_instruction_are_not_tiled(monkeypatch):
    shared = "read the passage below and choose the best answer"
    own = lambda i: " ".join(f"w{i}x{n}" for n in range(12))
    index = BenchmarkIndex.of([(i, f"{shared} {own(i)}") for i in range(3000)])
    tiled = []
    monkeypatch.setattr(benchmark_leaks_module, "tile", lambda *args: tiled.append(args) or tile(*args))
    assert [[x["item_id"] for x in leaks] for leaks in index.leaks([shared, f"{shared} {own(7)}"], 0.5)] == [[], [7]]
    assert len(tiled) == 1


def test_short_items_and_scripts_without_spaces():
    index = BenchmarkIndex.of([(1, "Seven wise owls"), (2, "春の海ひねもすのたりのたりかな"), (3, " ?! "), (4, "ยามเช้า")])
    texts = ["so seven wise OWLS sat", "seven owls, wise", "句:春の海ひねもすのたりのたり。", "春の夜", None, "ทุกยามเช้าตรู่"]
    assert [[x["item_id"] for x in leaks] for leaks in index.leaks(texts, 0.5)] == [[1], [], [2], [], [], [4]]


def test_leaks_in_any_order(spark, make_docs, odd_docs):
    words = ITEM.split()
    turned = " ".join(words[8:] + ["and", "then"] + words[:8])
    docs = make_docs((1, f"Before. {ITEM.upper()}! After"), (2, turned), (3, " ".join(words[:6])), (4, None), (5, ""),
                     (6, "the fox and the dog " * 50), (7, f"x {ITEM} " * 40))
    items = spark.createDataFrame([(9, ITEM), (8, None), (7, "too short"), (9, ITEM)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, round(r.covered, 2), r.tiles) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 9, 1.0, 1), (2, 9, 1.0, 2), (7, 9, 1.0, 1)}
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5, 6]
    assert without_leaks(odd_docs, items).count() == odd_docs.count()
    assert benchmark_leaks(odd_docs, items.limit(0)).count() == 0
    assert benchmark_leaks(odd_docs.limit(0), items).count() == 0


def test_quality_on_held_out_texts(spark, make_docs, odd_docs):
    # Made-up good and shouting texts.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeiostrn", k=rng.randint(2, 9)))
    plain = lambda: " ".join(word() for _ in range(rng.randint(5, 80))) + "."
    rows = [(i, plain() if i % 3 else plain().upper().replace(" ", "!! ")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(999, 1), (5, None)],
                                   "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(make_docs(*rows), labels).collect()}
    held = [(scored[i], i % 3 > 0) for i in range(200, 300)]
    assert all((s >= 0.3) == good for s, good in held) and all(0 <= s <= 1 for s in scored.values())
    odd = score_quality(odd_docs, labels)
    assert odd.count() == odd_docs.count() and odd.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert len(statistics_of(None)) == len(statistics_of("A b\nc"))


def test_isotonic_pools_violators():
    at, share = isotonic(np.array([1, 2, 3, 4]), np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4]))
    assert share.tolist() == [0, 0.5, 1] and at.tolist() == [1, 2.5, 4]


def best_by_hand(rows, k):
    out = []
    for n, (q, x) in enumerate(rows):
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for m, (v, y) in enumerate(rows) if m != n)[:k]
            out += [(q, n + 1, v, -s) for n, (s, v) in enumerate(scores)]
    return sorted(out)


def test_search_is_exact(spark):
    rng = random.Random(10)
    rows = [(i, [rng.randint(-9, 9) * rng.choice([1, 1, 20]) for _ in range(8)]) for i in range(400)]
    rows += [(i, [30, 0, 0, 0, 0, 0, 0, 0]) for i in range(400, 480)]
    rows += [rows[0], rows[5], rows[7], (5, [0] * 8), (10, [99] * 8)] + [(15, [50] * 8)] * 9
    odd = [(None, [1]), (1000, None), (1005, [1, None])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<long>").repartition(5)
    found = sorted(map(tuple, top_inner_products(df, df.where("vec_id % 5 = 0"), 5).collect()))
    assert found == best_by_hand(rows, 5)
    few = df.where("vec_id BETWEEN 1 AND 3")
    assert top_inner_products(few, few.where("vec_id = 1")).count() == 2
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_short_vectors_are_never_multiplied():
    values = np.concatenate([np.full((10, 4), 100), np.ones((5000, 4))]).astype(int)
    candidates = Vectors(np.arange(5010), np.zeros(5010), values)
    asked = Vectors(np.array([-1]), np.zeros(1), np.array([[3, 3, 3, 3]]))
    best = search(asked, np.array([-np.inf]), candidates, np.eye(4), 5)
    assert best.rows[:, 2].tolist() == [0, 1, 2, 3, 4]


def test_short_vectors_are_never_sent(spark):
    asked = spark.createDataFrame([(0, -5.0), (0, 2.0), (2, 3.0), (3, 8.0)], "block int, needed double")
    chunks = spark.createDataFrame([(0, 9.0), (1, 8.0), (1, 4.0), (4, 3.0), (5, 1.0)], "chunk int, length double")
    cells = {(0, 0), (0, 1), (0, 4), (0, 5), (2, 0), (2, 1), (2, 4), (3, 0), (3, 1)}
    for side in matched_cells(asked, chunks):
        assert {(r.block, r.chunk) for r in side.collect()} == cells
    floor = np.array([10.0, 0.0, -np.inf, 5.0])
    needed = least_lengths(np.array([[3, 4], [3, 4], [3, 4], [0, 0]]), floor)
    assert np.allclose(needed, [2, 0, -np.inf, -np.inf], atol=1e-5) and (needed[:2] < [2, 0]).all()
