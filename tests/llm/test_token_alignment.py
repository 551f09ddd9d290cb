"""Aligned tokens against plain loops over whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from keytally.llm import token_alignment
from keytally.llm.token_alignment import PIECE_FILE, align_tokenizers, aligned_documents_job
from keytally.llm.token_ids import byte_letters, tokenizer_path


def plain_groups(texts):
    """[(ids of one side, ids of the other), ...] of each text, from both tokenizers' whole output."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(tokenizer_path())
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    for text in texts:
        if not text:
            yield []
            continue
        a = one.encode(" " + text, add_special_tokens=False)
        tokens_a = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b = two.encode(text)
        names = [two.id_to_piece(i) for i in b]
        tokens_b = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in zip(b, names)]
        if not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            yield []
            continue
        groups, i, j, end_a, end_b, left, right = [], 0, 0, 0, 0, [], []
        while i < len(tokens_a) or j < len(tokens_b):
            if end_a <= end_b:
                end_a += len(tokens_a[i])
                left.append(a.ids[i])
                i += 1
            else:
                end_b += len(tokens_b[j])
                right.append(b[j])
                j += 1
            if end_a == end_b:
                groups.append((left, right))
                left, right = [], []
        yield groups


def expected(rows):
    every = list(plain_groups([text for _, text in rows]))
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in every]
    count = Counter(pair for own in links for pair in set(own))
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return sorted((
        (doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
         sum(count[p] == highest[p[0]] for p in own), sum(count[p] for p in own),
         ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
        for (doc_id, _), g, own in zip(rows, every, links)), key=str)


def made_rows(n=150):
    rng = random.Random(8)
    parts = ["the", "word", " ", " ", "  ", "\n", "é", "😀", ".", ",", "'s", "<s>", "<|endoftext|>", "9", "unbelievable",
             "中文", "\t", "ing", "\r\n", "\x00", "ß"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(n)]
    return [*rows, (n, "a ▁ b"), (n + 1, None), (n + 2, ""), (n + 3, " "), (n + 4, "plain"), (n + 4, "plain")]


@pytest.mark.parametrize("links_in_window", [token_alignment.LINKS_IN_WINDOW, 50])
def test_groups_and_counts_equal_plain_loops(make_docs, odd_docs, monkeypatch, links_in_window):
    monkeypatch.setattr(token_alignment, "LINKS_IN_WINDOW", links_in_window)
    rows = made_rows()
    got = sorted(map(tuple, align_tokenizers(make_docs(*rows)).collect()), key=str)
    assert got == expected(rows)
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, align_tokenizers(odd_docs).collect()), key=str) == expected(odd)


def test_words_forgotten_between_windows(monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 3)
    memory = token_alignment.AlignedWords(tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    before = memory.align(["one two three four five"])
    assert memory.full()
    memory.start()
    after = memory.align(["one two three four five"])
    assert before[0] == after[0] and (before[1] == after[1]).all()


def test_empty_table(make_docs):
    assert align_tokenizers(make_docs((1, "x")).where("doc_id > 1")).count() == 0


def test_registered_columns(spark, make_docs, tmp_path):
    rows = made_rows(20)
    make_docs(*rows).write.parquet(str(tmp_path / "documents.parquet"))
    df = aligned_documents_job(spark, str(tmp_path))
    assert df.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = [(*r[:-1], r[-1] and hashlib.sha256(r[-1].encode()).hexdigest()) for r in expected(rows)]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(want, key=str)
