"""Licence notices and personal data against plain Python with the same rules."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from keytally.llm.licence_texts import APACHE, BSD, GPL, ISC, MIT
from keytally.llm.licences import EXACT, scan_licences
from keytally.llm.personal_data import (
    KINDS, fit_numbers, listed, redact, with_personal_data, without_personal_data)


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_phrases_match_brute_force(make_docs, odd_docs):
    rng = random.Random(11)
    parts = ["cc", "by", "General", "public", "LICENSE", "all", "rights", "reserved", "é", "x9", "cc-by", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(200)]
    docs = make_docs(*enumerate(texts))
    for r in scan_licences(docs).collect():
        words = words_of(texts[r.doc_id])
        found = [(i, label) for phrase, label in EXACT.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        places = [i for i, _ in found]
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if found else (None, None))
        assert r.base_labels == sorted({label for _, label in found}) and set(r.base_labels) <= set(r.labels)
        assert 0 <= r.score <= 1
    odd = scan_licences(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("n_base > 0").count() == 0
    assert scan_licences(odd_docs.limit(0)).count() == 0


def test_similar_notices(make_docs):
    docs = make_docs((1, "Licensed under the (new) Apache License, Version 2.0."), (2, "Released under the MIT License."),
                     (3, "under the license of the day"))
    assert {r.doc_id: r.labels for r in scan_licences(docs).collect()} == {1: ["apache"], 2: ["mit"], 3: []}


def test_whole_licence_texts_with_changed_words(make_docs):
    rng = random.Random(21)

    def changed(text):
        """The second half of a notice and more, with one word of 25 replaced, one added and one left out."""
        words = text.split()[12:]
        for i in range(5, len(words) - 25, 25):
            words[i] = "holder"
            words[i + 8] += " further"
            words[i + 16] = ""
        return "intro text " * rng.randint(0, 40) + " ".join(words) + " and code of the program follows"

    texts = {"mit": MIT, "bsd": BSD, "apache": APACHE, "gpl": GPL, "isc": ISC}
    shuffled = MIT.split()
    rng.shuffle(shuffled)
    docs = make_docs(*enumerate([*map(changed, texts.values()), " ".join(shuffled), " ".join(MIT.split()[:60][20:])]))
    found = {r.doc_id: set(r.labels) for r in scan_licences(docs).collect()}
    assert [found[i] for i in range(7)] == [{"mit"}, {"bsd"}, {"apache"}, {"gpl"}, {"isc"}, set(), set()]


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def strict_places(text):
    only = lambda s: re.sub("[^0-9]", "", s)
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(only(s)) <= 19 and luhn(only(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(only(s)) <= 15),
    )
    found = [(m.start(), kind, m.end()) for kind, (rule, check) in enumerate(rules)
             for m in re.finditer(rule, text) if check(m.group())]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def made_text(rng):
    """Signs, numbers and addresses made up for the test, in any order."""
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "001.2.3.255.7", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "79927398713", "0000000000000", "+1 (743) 555-3824", "+49 30 1234567", "+", "(", " ", "-", ".", "7", "é😀", "word", "%"]
    return "".join(rng.choices(parts, k=rng.randint(0, 12)))


def test_strict_spans_match_brute_force(make_docs):
    rng = random.Random(12)
    texts = [made_text(rng) for _ in range(3000)]
    rows = with_personal_data(make_docs(*enumerate(texts)), None).select("doc_id", listed(F.col("strict")).alias("spans"))
    wrong = [(texts[r.doc_id], r.spans) for r in rows.collect() if r.spans != strict_places(texts[r.doc_id])]
    assert wrong == []
    assert hashlib.sha256(b"").hexdigest() == rows.limit(1).select(F.sha2(F.lit(""), 256)).first()[0]


def test_phones_without_plus_are_learned(make_docs):
    # Numbers made up for the test.
    rng = random.Random(13)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    noise = lambda: rng.choice(["2015-03-01 14", "12.50 - 13.75", "1 000 000 000", "3.14159265", "10 20 30 40 50"])
    docs = make_docs(*[(i, f"see {noise()} or +1 {number()} now") for i in range(400)])
    model = fit_numbers(docs)
    assert model is not None
    new = make_docs((1, f"ring 1 {number()} today"), (2, f"on {noise()} there"), (3, f"+1 {number()}"))
    found = {r.doc_id: [s.value[:3] for s in r.added] for r in with_personal_data(new, model).collect()}
    assert found == {1: ["1 ("], 2: [], 3: []}


def test_national_phones_do_not_count_as_wrong(make_docs):
    # Numbers made up for the test; a third of them lack their plus sign or country code.
    rng = random.Random(15)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    docs = make_docs(*[(i, f"on 2015-03-{10 + i % 20} from {['+1 ', '+1 ', '+1 ', '+1 ', '1 ', ''][i % 6]}{number()} now") for i in range(300)])
    new = make_docs((1, f"ring {number()} today"), (2, "on 2016-04-11 there"), (3, f"ring 1 {number()} today"))
    found = with_personal_data(new, fit_numbers(docs)).select("doc_id", redact(F.col("text"), F.col("added")).alias("text"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: "ring [phone] today", 2: "on 2016-04-11 there", 3: "ring [phone] today"}


def test_ordinary_numbers_are_left_alone(make_docs):
    # Numbers made up for the test.
    rng = random.Random(16)
    docs = make_docs(*[(i, f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} now") for i in range(400)])
    model = fit_numbers(docs)
    ordinary = ["978-3-16-148410", "order 1234 5678 left", "in 1914 1918 1939 and 1945", "1200-1500 2300", "pages 112-118 204-209",
                " ".join(str(rng.randint(1, 99999)) for _ in range(200))]
    rows = with_personal_data(make_docs(*enumerate([*ordinary, "ring 1 (743) 555-3824"])), model)
    assert [r.doc_id for r in rows.where(F.size("added") > 0).collect()] == [len(ordinary)]


def test_rare_phones_are_learned(make_docs):
    # Numbers made up for the test; one text of 75 holds one.
    docs = make_docs(*[(i, f"text {i} from +1 ({200 + i // 10}) 555-{1000 + i} now" if i % 75 == 0 else f"text {i}") for i in range(3000)])
    model = fit_numbers(docs)
    assert model is not None and 3 in model[1]


def test_phones_in_few_of_many_texts_with_numbers_are_learned(make_docs):
    # Numbers made up for the test; those of twenty digits are no phone numbers.
    phone = lambda i: f" from +1 ({200 + i // 40}) 555-{1000 + i // 40 % 9000}" if i % 600 == 0 else ""
    model = fit_numbers(make_docs(*[(i, f"at 2015-03-01 +{10 ** 19 + i}{phone(i)} now") for i in range(24_000)]))
    assert model is not None and 3 in model[1]


def test_phones_missing_from_a_third_of_the_texts_are_learned(make_docs):
    # Numbers made up for the test.
    docs = make_docs(*[(i, f"on 2015-03-{10 + i % 20} from +1 ({200 + i}) 555-{1000 + i} now") for i in range(300)])
    for third in range(3):
        model = fit_numbers(docs.where(F.pmod(F.xxhash64("text"), F.lit(3)) != third))
        assert model is not None and 3 in model[1]


def test_numbers_side_by_side(make_docs):
    # Card and phone numbers made up for the test.
    rng = random.Random(14)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    def card():
        start = "".join(rng.choices("0123456789", k=15))
        return next(start + d for d in "0123456789" if luhn(start + d))

    model = fit_numbers(make_docs(*[(i, f"paid {card()} then {phone()} from 10.20.30.{i % 256}") for i in range(300)]))
    parts = {1: [card(), card()], 2: [phone(), "190.137.223.204"], 3: [card(), card(), card()]}
    new = make_docs(*[(i, "see " + " ".join(p) + " now") for i, p in parts.items()])
    found = with_personal_data(new, model).select("doc_id", redact(F.col("text"), F.concat("strict", "added")).alias("text"))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: "see [card] [card] now", 2: "see [phone] [ip] now", 3: "see [card] [card] [card] now"}


def test_redaction(make_docs, odd_docs):
    docs = make_docs((1, "é a@b.co, 1.2.3.4!"), (2, "nothing"), (3, None))
    out = with_personal_data(docs, None).select("doc_id", redact(F.col("text"), F.col("strict")).alias("text"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "é [email], [ip]!", 2: "nothing", 3: None}
    same = without_personal_data(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs.withColumn("n_chars", F.length("text").cast("long"))).count() == 0
    assert without_personal_data(odd_docs.limit(0)).count() == 0
