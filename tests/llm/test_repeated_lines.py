"""Repeated lines against plain Python, and documents put in and taken out again."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from keytally.llm import cuckoo
from keytally.llm.cuckoo import CuckooFilter, entries_of
from keytally.llm.repeated_lines import (
    add_documents,
    load_index,
    remove_documents,
    repeated_lines_job,
    without_repeated_lines,
)

SPACE = " \t\n\x0b\x0c\r"


def key_of(line):
    key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    return key if len(key) >= 10 else None


def expected(docs, indexed=None):
    """(doc_id, lines, dropped, text) by plain dictionaries, for rows of (doc_id, text)."""
    holders = {}
    for doc_id, text in indexed or docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and key_of(line):
                holders.setdefault(key_of(line), set()).add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [ln for ln in lines if doc_id is None or not key_of(ln) or min(holders.get(key_of(ln), {doc_id})) >= doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()), key=str)


def made_rows(n, seed=1):
    rng = random.Random(seed)
    lines = ["A line that repeats", "a LINE that repeats \r", "\tÄ line that repeats", "ä line that repeats", "short",
             "", "  ", "nine char", "ten chars!", "ÄÖÜäöüßéè!", "ÄÖÜäöüßéè", "x" * 50, "İstanbul is a city", "I" * 12]
    return [(i, "\n".join(rng.choice([*lines, f"own line number {i}"]) for _ in range(rng.randint(0, 6))))
            for i in range(n)]


def test_lines_stay_in_their_first_document_alone(make_docs, odd_docs):
    rows = [*made_rows(80), (100, None), (101, ""), (3, "A line that repeats"), (3, "A line that repeats"),
            (None, "A line that repeats"), (-5, "own line number 7\nown line number 7")]
    docs = make_docs(*rows)
    assert found(without_repeated_lines(docs, add_documents(docs))) == expected(rows)
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found(without_repeated_lines(odd_docs, add_documents(odd_docs))) == expected(odd)


def test_documents_come_and_go(spark, make_docs, tmp_path):
    rows = made_rows(90)
    first, second, third = (make_docs(*rows[n::3]) for n in range(3))
    index = add_documents(second, add_documents(first))
    together = add_documents(third, index)
    every = make_docs(*rows)
    assert found(without_repeated_lines(every, together)) == expected(rows)
    together.save(str(tmp_path / "index"))
    back = remove_documents(load_index(spark, str(tmp_path / "index")), third)
    left = rows[0::3] + rows[1::3]
    assert found(without_repeated_lines(first.union(second), back)) == expected(left)
    again = add_documents(third, back)
    assert found(without_repeated_lines(every, again)) == expected(rows)


def test_empty_table(make_docs):
    nothing = make_docs((1, "x")).where("doc_id > 1")
    assert without_repeated_lines(nothing, add_documents(nothing)).count() == 0


def test_registered_columns(spark, make_docs, tmp_path):
    rows = made_rows(30, seed=4)
    make_docs(*rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, repeated_lines_job(spark, str(tmp_path)).collect()))
    assert got == sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(rows))


def test_filter_holds_what_was_added_and_not_removed(monkeypatch):
    monkeypatch.setattr(cuckoo, "BUCKET_BITS", 8)
    entries = np.unique(entries_of(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)))
    one = CuckooFilter()
    for part in np.array_split(entries, 7):
        one.add(part[~one.holds(part)])
    assert len(one.tables) > 4 and one.holds(entries).all()
    one = CuckooFilter(one.to_bytes())
    one.remove(entries[::2])
    assert one.holds(entries[1::2]).all() and not one.holds(entries[::2]).any()
    one.remove(entries[1::2])
    assert not any(t.any() for t in one.tables)
