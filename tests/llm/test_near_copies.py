"""Fingerprints and groups of near copies against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from keytally.llm.components import connected_components
from keytally.llm.near_copies import (
    fingerprint, fingerprint_of, group_links, keep_first_copies, links, near_copy_groups, ring_masks)


def root(parents, x):
    while parents[x] != x:
        x = parents[x]
    return x


def classes(nodes, pairs):
    """Smallest node of each node's component, by brute force."""
    parents = {n: n for n in nodes}
    for a, b in pairs:
        a, b = sorted((root(parents, a), root(parents, b)))
        parents[b] = a
    return {n: root(parents, n) for n in nodes}


def test_fingerprint_counts_bits_of_all_shingles(spark):
    text = "One two\tthree four five one two three four É"
    words = "one two three four five one two three four É".split()
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)]
    row = spark.createDataFrame([(shingles,)], "s array<string>").select(
        F.transform("s", lambda s: F.xxhash64(s)).alias("h")).first()
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in row.h) * 2 > len(shingles))
    assert fingerprint_of(text) == want
    assert fingerprint_of(None) == fingerprint_of(" \n") == 0
    assert fingerprint_of("A b") == fingerprint_of("a  b ") != 0


def test_every_pair_within_four_bits_shares_a_group():
    rng = random.Random(1)
    masks = ring_masks()
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        assert any(not flips & two and (flips & three).bit_count() <= 2 for two, three in masks)


def test_dense_groups_give_one_link_fewer_than_members():
    prints = np.array([0, 1, 3, 7, 15, 31, 63, 127], np.uint64)
    found = np.concatenate(list(group_links(prints, 0)))
    assert len(found) == len(prints) - 1


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:20]:
        for _ in range(8):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(start)
    signed = [int(np.array(p, np.uint64).view(np.int64)) for p in prints]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(found).collect()}
    want = classes(signed, pairs)
    linked = {n for p in pairs for n in p}
    assert got == {n: want[n] for n in linked}


def test_components_of_chains_and_loops(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(50)] + [(100, 100)] + [
        (rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    rng.shuffle(pairs)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = classes({n for p in pairs for n in p}, pairs)
    assert got == {n: want[n] for p in pairs for n in p if p[0] != p[1]}


def test_odd_documents(odd_docs, make_docs):
    groups = {(r.doc_id, r.component_id) for r in near_copy_groups(odd_docs).collect()}
    assert {(5, 5), (1, 1), (2, 1)} <= groups
    kept = keep_first_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {None, 1, 5} <= set(ids) and 2 not in ids
    assert near_copy_groups(odd_docs.limit(0)).count() == 0
