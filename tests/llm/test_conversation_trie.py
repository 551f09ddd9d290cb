"""The conversation trie against rebuilding every conversation in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from keytally.llm import conversation_trie as trie
from keytally.llm.conversation_trie import NOTHING, combine, conversation_trie, conversation_trie_job

COLUMNS = "conv_id long, turn long, role string, text string, depth int, print string"


def expected(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = defaultdict(set)
    rebuilt = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].add(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_rows(conversations=60, seed=2):
    """Made-up chat turns with few different texts, so that many openings are shared."""
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        if c % 15 == 5:
            continue  # no base for this family
        for turn in range(rng.choice([1, 2, 3, 5, 9, 14])):
            rows.append((c, rng.choice([turn, turn, turn, None, 3]), rng.choice(["user", "bot", None]),
                         rng.choice(["hi", "hi", "ä", "", None]), 1, "x"))
    return rows + rows[:5] + [(None, 1, "user", "nobody's", 1, "x"), (1000, None, None, None, 1, "x")]


def test_trie_equals_rebuilt_conversations(spark):
    rows = made_rows()
    got = sorted(map(tuple, conversation_trie(spark.createDataFrame(rows, COLUMNS)).collect()), key=str)
    assert got == expected(rows)


def test_products_combine_in_any_grouping():
    a, b, c = (5, 7), (11, 13), (17, 19)
    assert combine(combine(a, b), c) == combine(a, combine(b, c)) != combine(combine(b, a), c)
    assert combine(NOTHING, a) == a == combine(a, NOTHING)


def test_shared_fingerprints_are_found_and_made_again(spark, monkeypatch):
    # With a base of 0, only the last turn counts, so different openings share a fingerprint.
    monkeypatch.setattr(trie, "BASES", (0, 1_000_003))
    rows = [(0, 0, "user", "a"), (0, 1, "user", "c"), (5, 0, "user", "b"), (5, 1, "user", "c")]
    got = sorted(map(tuple, conversation_trie(spark.createDataFrame(rows, COLUMNS[:49])).collect()), key=str)
    assert got == expected(rows) and len(got) == 5


def test_registered_job_and_empty_table(spark, tmp_path):
    rows = made_rows(20, seed=9)
    df = spark.createDataFrame(rows, COLUMNS)
    df.write.parquet(str(tmp_path / "conversations.parquet"))
    job = conversation_trie_job(spark, str(tmp_path))
    assert job.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    assert sorted(map(tuple, job.collect()), key=str) == expected(rows)
    assert conversation_trie(df.where("conv_id < 0")).count() == 0
