"""Language prediction on held-out texts, and shards against brute force."""

from __future__ import annotations

import itertools
import random

from keytally.llm.language import fit_languages, keep_known_languages, whole_counts, with_language
from keytally.llm.sharding import shard_documents, smallest_cuts

# Words made up for these tests, each list standing for a language.
WORDS = {"aa": ["kato", "mirel", "sanu", "tolka", "ver"], "bb": ["zwyx", "qurf", "jhint", "plosch", "üngt"]}


def made_text(rng, lang, n=30):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_languages(make_docs):
    rng = random.Random(5)
    docs = make_docs(*[(i, made_text(rng, lang, rng.randint(1, 60)), lang)
                       for i, lang in enumerate(itertools.islice(itertools.cycle("aa bb".split()), 120))])
    model = fit_languages(docs.where("doc_id < 80"))
    found = with_language(docs.where("doc_id >= 80"), model)
    assert found.where("language.lang_pred <> lang OR language.rejected").count() == 0
    odd = with_language(make_docs((1, None), (2, ""), (3, "12 %"), (4, "ωψφ " * 50)), model)
    rows = {r.doc_id: r.language for r in odd.collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert rows[4].lang_pred in WORDS and all(r.rejected for r in rows.values())


def test_a_language_not_taught_is_rejected_despite_wrong_labels(make_docs):
    rng = random.Random(7)
    lengths = [2, 5, 20, 60]
    taught = [(i, made_text(rng, "aa", lengths[i % 4]), "aa") for i in range(200)]
    mislabelled = [(200 + i, made_text(rng, "bb", 20), "aa") for i in range(4)]
    model = fit_languages(make_docs(*taught, *mislabelled))
    asked = make_docs(*[(i, made_text(rng, "aa bb".split()[i % 2], lengths[i // 2 % 4])) for i in range(80)])
    found = with_language(asked, model)
    assert found.where("language.rejected <> (doc_id % 2 = 1)").count() == 0


def test_filter_keeps_rows_and_columns(odd_docs, make_docs):
    kept = keep_known_languages(odd_docs)  # no row has a language to learn from
    assert kept.columns == odd_docs.columns and kept.count() == 0
    docs = make_docs((1, "kato mirel", "aa"), (1, "kato mirel", "aa"), (2, None, "aa"))
    assert [r.doc_id for r in keep_known_languages(docs).collect()] == [1, 1]


def test_long_texts_count_as_a_whole():
    text = "kato mirel " * 70_000
    parts = list(whole_counts(["ver", text, None, "ver"]))
    assert [first + i for first, c in parts for i in range(len(c))] == [0, 1, 2, 3]
    rows = [row for _, c in parts for row in c]
    short = next(whole_counts(["kato mirel " * 7]))[1][0]
    assert (rows[1] > 0).sum() == (short > 0).sum() and abs(rows[1].sum() / short.sum() - 10_000) < 200
    assert (rows[0] == rows[3]).all() and rows[2].sum() == 0


def test_cuts_are_as_small_as_can_be():
    rng = random.Random(6)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 5, 9, 30]) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)))
        cuts = smallest_cuts(sizes, shards)
        assert len(cuts) == shards - 1 and largest(cuts) == best


def test_shards(odd_docs, make_docs):
    docs = make_docs(*[(i, f"text {i % 300} " * (i % 7)) for i in range(900)])
    rows = shard_documents(docs, 5).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) < 1.2 * min(sizes)
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    odd = shard_documents(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r.size for r in odd if r.doc_id in (1, 2)} == {8}
    assert shard_documents(odd_docs.limit(0)).count() == 0
