"""Every column of the document jobs against plain Python, on tables made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from keytally.llm import (
    language, licences, near_copies, packing, personal_data, quality, sharding, token_store, top_products)
from keytally.llm.token_ids import tokenizer_path
from tests.llm.test_language_and_shards import made_text
from tests.llm.test_near_copies import classes
from tests.llm.test_notices_and_personal_data import strict_places, words_of

ODD = [None, "", " \t\n", "12 %", "one", "Cc-BY and All rights\nreserved, cc by", "a.b@c.de or 10.0.0.1 or +1 (743) 555-3824",
       "card 4111 1111 1111 1111.", "<|endoftext|> é😀", "Ω" * 3000, "same text in two rows", "same text in two rows"]


@pytest.fixture(scope="module")
def texts():
    """Calm and shouting texts in two made-up languages, near copies, and odd texts."""
    rng = random.Random(31)
    found = {}
    for i in range(0, 400, 2):
        text = made_text(rng, "aa" if i % 4 else "bb", rng.randint(8, 90))
        found[i] = text.upper().replace(" ", "!! ") if i % 3 == 0 else text + "."
    for i in range(401, 421, 2):
        found[i] = found[i - 399] + "\n"
    return found | {1001 + 7 * i: text for i, text in enumerate(ODD)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    lang = lambda i: ("aa" if i % 4 else "bb") if i < 400 else None
    rows = [(i, text, lang(i), "made", None) for i, text in texts.items()]
    random.Random(32).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    return base


def rows_of(job, spark, folder):
    """The job's rows by document, each document once."""
    rows = job(spark, folder).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def crc(number):
    return zlib.crc32(str(number).encode())


def ids_crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_personal_data(spark, folder, texts):
    found = rows_of(personal_data.personal_data_job, spark, folder)
    assert found.keys() == texts.keys()
    for i, r in found.items():
        base = strict_places(texts[i] or "")
        kinds = re.findall("[a-z]+", base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))


def test_licence_notices(spark, folder, texts):
    found = rows_of(licences.licence_scan_job, spark, folder)
    assert found.keys() == texts.keys()
    for i, r in found.items():
        words = words_of(texts[i])
        places = [(at, label) for phrase, label in licences.EXACT.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} and 0 <= r.score <= 1


def test_languages_of_held_out_documents(spark, folder, texts):
    found = rows_of(language.document_languages_job, spark, folder)
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (crc(i) % 4 == 2) and 0 <= r.score <= 1
        if i < 400:
            assert r.lang_pred == ("aa" if i % 4 else "bb")
        elif not any(c.isalpha() for c in texts[i] or ""):
            assert r.lang_pred == "und"


def test_quality_of_held_out_documents(spark, folder, texts):
    found = rows_of(quality.document_quality_job, spark, folder)
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (crc(i) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    assert all(found[i].predicted == int(i % 3 > 0) for i in range(0, 400, 2) if found[i].held_out)


def test_shards(spark, folder, texts):
    found = rows_of(sharding.document_shards_job, spark, folder)
    assert found.keys() == texts.keys()
    slots, homes = defaultdict(list), defaultdict(set)
    for i, r in found.items():
        data = (texts[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())


def test_stored_and_packed_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}
    start, stored = 0, rows_of(token_store.stored_tokens_job, spark, folder)
    assert stored.keys() == texts.keys()
    for i in sorted(texts):
        r = stored[i]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[i]) + 1, ids_crc([*ids[i], 2]))
        start += r.n_tokens
    ends, filled = defaultdict(int), defaultdict(int)
    for r in sorted(packing.packed_sequences_job(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        whole = [*ids[r.doc_id], 1]
        assert r.start == ends[r.doc_id] and r.length > 0 and r.doc_tokens == len(whole)
        assert r.ids_crc32 == ids_crc(whole[r.start:r.start + r.length])
        ends[r.doc_id] += r.length
        filled[r.sequence_id] = max(filled[r.sequence_id], r.offset + r.length)
    assert ends == {i: len(x) + 1 for i, x in ids.items()}
    assert max(filled.values()) <= 2048 and sum(filled.values()) == sum(ends.values())


def test_near_copies(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = classes(prints, near)
    found = rows_of(near_copies.near_copies_job, spark, folder)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{value:016x}", groups[i]) for i, value in prints.items()}
    assert len(set(groups.values())) < len(groups)


def test_nearest_embeddings(spark, tmp_path):
    rng = random.Random(33)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(300, [0.5] * 6), (301, [0.5] * 6), (350, [-0.001] * 6)]
    odd = [(400, None), (450, [0.1, None] * 3), (500, [math.nan] * 6), (550, [math.inf] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, label int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = {i: [math.floor(float(np.float32(x)) * 256) for x in vector] for i, vector in rows}
    product = lambda a, b: sum(x * y for x, y in zip(steps[a], steps[b]))
    expected = {(q, rank, v, -score) for q in steps if q % 50 == 0 for rank, (score, v) in enumerate(
        sorted((-product(q, v), v) for v in steps if v != q)[:5], 1)}
    found = top_products.nearest_embeddings_job(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
