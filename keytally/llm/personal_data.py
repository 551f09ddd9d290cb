"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with a check of their own (parts up to 255, Luhn's sum, number of digits)
decide most cases.  They refuse numbers that stand side by side, and phone numbers are often
written without their leading plus sign.  For those, every run of digits and signs proposes
overlapping spans, from any group of digits to any other.  Boosted trees score each span by its
format and what stands before it.  They learn from the numbers that the strict patterns found,
whose plus sign they don't see, from runs that are surely something else, and from digits in
chance groups.  In all texts, spans of every score down to the threshold were right often enough; those
written like no others count with the score that trees give them which learned from other texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.staging import documents, stage

KINDS = ("email", "ip", "card", "phone")
LEAST_RIGHT = 0.95
LEAST_SPANS = 20
TREES = 10
#: Parts of the texts; what only one of them holds is scored by trees that learned from the others.
PARTS = 3
CONTEXT = 24
#: Ordinary numbers made from each phone number to learn from, and the signs between their digits.
REGROUPED = 2
SIGNS = ("", "", "", "", "", " ", " ", "-")
MOST_DIGITS = 19
#: Numbers that fail Luhn's sum for each that passes it by chance.
FAIL_FOR_PASS = 9

# Runs are taken whole or not at all (possessive), so that no text makes a pattern go back.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
INTERNATIONAL = r"\+[0-9](?:[ ().-]*+[0-9]){8}"
DIGIT_RUN = r"(?<![0-9A-Za-z.])\+?\(?[0-9][ ().0-9-]{5,}[0-9](?![0-9A-Za-z])"
GROUP = r"\+?\(?[0-9]+\)?"
#: Stands in every text that holds a card, a phone number or a run of digits.
ANY_NUMBER = r"[0-9][ ().0-9-]{5}"
NUMBER_WORDS = r"(?i)(?:phone|tel|call|mobile|cell|fax|dial|whatsapp)[^0-9]*$"

#: Runs that are surely no phone number: IP addresses, dates, amounts and decimals, four groups of four.
NO_PHONE = "^(?:" + "|".join((
    rf"{IP_PART}(?:\.{IP_PART}){{3}}",
    r"(?:(?:19|20)[0-9]{2}[ .-][01][0-9][ .-][0-3][0-9]|[0-3]?[0-9][.-][01]?[0-9][.-](?:19|20)[0-9]{2})(?: [0-9]{1,2})?",
    r"[0-9]+\.[0-9]{1,2}(?: ?- ?[0-9]+\.[0-9]{1,2})?", r"[0-9]{1,3}(?:[ .]000)+", r"[0-9]\.[0-9]{3,9}",
    r"[0-9]{4}(?:[ -][0-9]{4}){3}")) + ")$"

SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches; their places add up from the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap"))

    def add(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), item["found"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).cast(SPANS).alias("spans"))

    none = F.array().cast(SPANS)
    all_spans = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, F.filter(all_spans, lambda s: s["value"].isNotNull())).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their check, by start and kind."""
    checks: tuple[tuple[str, Callable[[Column], Column] | None], ...] = (
        (EMAIL, None),
        (IP, lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        (CARD, lambda s: F.call_function("luhn_check", digits(s["value"]))),
        (PHONE, lambda s: F.length(digits(s["value"])).between(9, 15)),
    )
    kinds = [matches(text, pattern, kind) if check is None else F.filter(matches(text, pattern, kind), check)
             for kind, (pattern, check) in enumerate(checks)]
    return F.array_sort(F.concat(*kinds))


def digit_runs(text: Column) -> Column:
    """Every run of digits and signs, with what stands before it."""
    return F.transform(matches(text, DIGIT_RUN, 3), lambda run: F.struct(
        run["start"].alias("start"), run["value"].alias("value"),
        F.substring(text, F.greatest(run["start"] + 1 - CONTEXT, F.lit(1)), F.least(run["start"], F.lit(CONTEXT))).alias("before")))


def proposals(runs: Column) -> Column:
    """For each run, all spans of neighbouring groups of digits that could be a card or a phone number."""

    def spans(run: Column) -> Column:
        groups = run["groups"]
        span = lambda first, last: F.struct(
            (run["start"] + first["start"]).alias("start"), (run["start"] + last["end"]).alias("end"),
            F.substring(run["value"], first["start"] + 1, last["end"] - first["start"]).alias("value"))
        found = F.flatten(F.transform(groups, lambda first, i: F.transform(
            F.slice(groups, i + 1, MOST_DIGITS), lambda last: span(first, last))))
        of_kind = lambda kind, fits: F.transform(F.filter(found, lambda s: fits(s["value"])), lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
            run["before"].alias("before")))
        count = lambda value, sign: F.length(F.replace(value, F.lit(sign), F.lit("")))
        return F.concat(
            of_kind(2, lambda value: value.rlike(f"^{CARD}$")),
            of_kind(3, lambda value: F.length(digits(value)).between(7, 15) & (count(value, "(") == count(value, ")"))))

    with_groups = F.transform(runs, lambda run: F.struct(
        run["start"].alias("start"), run["value"].alias("value"), run["before"].alias("before"),
        matches(run["value"], GROUP, 3).alias("groups")))
    return F.transform(with_groups, spans)


def format_features(span: Column) -> list[Column]:
    """Numbers that describe a proposed span and its surroundings, without its plus sign."""
    value = F.ltrim(span["value"], F.lit("+"))
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    count = lambda sign: F.length(value) - F.length(F.replace(value, F.lit(sign), F.lit("")))
    return [c.cast("double") for c in (
        F.length(digits(value)), F.length(value), F.size(groups), F.length(F.coalesce(F.get(groups, F.lit(0)), F.lit(""))),
        F.length(F.coalesce(F.get(groups, F.size(groups) - 1), F.lit(""))), count("."), count("-"), count(" "), count("("),
        span["kind"], span["before"].rlike(NUMBER_WORDS))]


def tree_score(model: GBTClassificationModel, features: list[Column]) -> Column:
    """The model's margin as a column expression over ``features``."""

    def branch(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= float(split.threshold()),
                      branch(node.leftChild())).otherwise(branch(node.rightChild()))

    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        total = total + branch(tree._java_obj.rootNode()) * float(weight)
    return total


#: Trees, and for each kind they may add the least score.
NumberModel = tuple[GBTClassificationModel, dict[int, float]]


def regrouped(number: Column) -> Column:
    """Spans of runs that hold the digits of a phone number in chance groups, such as order
    numbers, ranges, lists of years and rows of a table have."""
    signs = F.array(*map(F.lit, SIGNS))

    def run(way: int) -> Column:
        sign = lambda i: F.when(i == 0, F.lit("")).otherwise(
            F.get(signs, F.pmod(F.xxhash64(number["value"], i, F.lit(way)), F.lit(len(SIGNS))).cast("int")))
        value = F.array_join(F.transform(F.split(digits(number["value"]), ""), lambda d, i: F.concat(sign(i), d)), "")
        return F.struct(F.lit(0).alias("start"), value.alias("value"), F.lit("").alias("before"))

    return F.filter(F.flatten(proposals(F.array(*map(run, range(REGROUPED))))), lambda s: s["kind"] == 3)


def known_spans(text: Column) -> Column:
    """Spans known to be right or wrong, as (span, label, weight).

    Each number of the strict patterns is put beside itself: the spans that hold one of the two
    are right, with or without a phone number's country code; those that cut or join them are
    wrong, unless they look the same.  Spans of dates, amounts and the like are no phone numbers,
    and neither are a phone number's digits in chance groups.
    Those that fail Luhn's sum are wrong cards.  Each weighs a ninth of any other span, so that
    together they weigh as much as the wrong ones that pass it by chance.
    Nothing is said of other runs, which may well be phone numbers.
    """
    look = lambda value: F.regexp_replace(value, "[0-9]", "0")
    known = lambda s, label, weight=FAIL_FOR_PASS: F.struct(
        s.alias("span"), label.cast("double").alias("label"), F.lit(weight).alias("weight"))

    def beside_itself(number: Column) -> Column:
        value = F.ltrim(number["value"], F.lit("+"))
        before = F.substring(text, F.greatest(number["start"] + 1 - CONTEXT, F.lit(1)), F.least(number["start"], F.lit(CONTEXT)))
        run = F.struct(F.lit(0).alias("start"), F.concat_ws(" ", value, value).alias("value"), before.alias("before"))
        national = F.when(number["kind"] == 3, F.regexp_replace(value, "^[0-9]{1,3}[ .-]+", "")).otherwise(value)
        right = lambda s: (s["kind"] == number["kind"]) & s["value"].isin(value, national)
        unlike = lambda s: ~look(s["value"]).isin(look(value), look(national))
        chance = F.filter(regrouped(number), lambda s: (number["kind"] == 3) & unlike(s))
        return F.concat(
            F.transform(F.filter(F.flatten(proposals(F.array(run))), lambda s: right(s) | unlike(s)), lambda s: known(s, right(s))),
            F.transform(chance, lambda s: known(s, F.lit(0))))

    numbers = F.filter(strict_spans(text), lambda s: s["kind"] >= 2)
    others = F.filter(digit_runs(text), lambda run: ~run["value"].startswith("+"))
    no_phones = F.filter(others, lambda run: run["value"].rlike(NO_PHONE))
    no_cards = F.filter(F.flatten(proposals(others)), lambda s: (s["kind"] == 2) & ~F.call_function("luhn_check", digits(s["value"])))
    return F.concat(
        F.flatten(F.transform(numbers, beside_itself)),
        F.transform(no_cards, lambda s: known(s, F.lit(0), 1)),
        F.transform(F.filter(F.flatten(proposals(no_phones)), lambda s: s["kind"] == 3), lambda s: known(s, F.lit(0))))


def fit_numbers(docs: DataFrame) -> NumberModel | None:
    """Trees and thresholds from all texts that hold numbers.

    Spans that the trees can't tell apart are one row, which weighs as much as all of them.  So the
    trees learn from a table that grows with the ways to write a number, not with the texts.
    The trees learn from all texts, and the thresholds come from the scores of all spans.  A way to
    write a number that only one part of the texts holds is scored as if it were new, by trees
    that learned from the other parts.
    A kind has no threshold if the texts hold too few of its numbers to learn from, or if none is
    right often enough.  None if no kind has one.
    """
    text = F.col("text")
    spans = docs.where(text.rlike(ANY_NUMBER)).select(
        F.pmod(F.xxhash64(text), F.lit(PARTS)).alias("part"), F.explode(known_spans(text)).alias("known"))
    columns = {f"f{i}": c for i, c in enumerate(format_features(F.col("known.span")))}
    features = list(columns)
    rows = stage(spans.select("part", "known.label", "known.weight", "known.span.kind", *[c.alias(n) for n, c in columns.items()])
                 .groupBy("part", "label", "kind", *features).agg((F.sum("weight") / FAIL_FOR_PASS).alias("n")), "digit-runs")
    seen = rows.groupBy("part", "kind", "label").agg(F.sum("n").alias("n")).collect()
    enough = lambda fits: all(sum(r.n for r in seen if r.part != part and fits(r)) >= LEAST_SPANS for part in range(PARTS))
    kinds = [kind for kind in (2, 3) if enough(lambda r: r.kind == kind and r.label == 1)]
    if not kinds or not enough(lambda r: r.label == 0):
        return None
    table = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    learner = GBTClassifier(maxIter=TREES, maxDepth=3, seed=1, weightCol="n")
    score = lambda trees: tree_score(trees, [F.col(n) for n in features])
    model = learner.fit(table)
    as_new = F.coalesce(*[F.when(F.col("part") == part, score(learner.fit(table.where(F.col("part") != part)))) for part in range(PARTS)])
    alike = Window.partitionBy("kind", *features)
    scored = rows.withColumn("score", F.when(F.min("part").over(alike) < F.max("part").over(alike), score(model)).otherwise(as_new))
    steps = scored.groupBy("kind", F.round("score", 2).alias("score")).agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).orderBy(F.desc("score")).collect()
    thresholds = {}
    for kind in kinds:
        right = here = 0
        for _, score, more_right, more in (s for s in steps if s["kind"] == kind):  # at most a few hundred steps of 0.01
            right, here = right + more_right, here + more
            if here < LEAST_SPANS:
                continue  # too few to judge without those of the next score
            if right < LEAST_RIGHT * here:
                break
            thresholds[kind] = score - 0.005
            right = here = 0  # the many sure spans above must not make up for the next score
    return (model, thresholds) if thresholds else None


def personal_spans(text: Column, model: NumberModel | None) -> tuple[Column, Column]:
    """Strict spans, and those that the trees add, none of which overlaps a strict one."""
    strict, none = strict_spans(text), F.array().cast(SPANS)
    if model is None:
        return strict, none
    trees, thresholds = model
    apart = lambda s, others: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))

    def good(span: Column) -> Column:
        least = F.coalesce(*[F.when(span["kind"] == kind, F.lit(score)) for kind, score in thresholds.items()])
        scores = F.transform(F.array(F.array(*format_features(span))), lambda f: tree_score(trees, [f[i] for i in range(trees.numFeatures)]))
        valid = (span["kind"] == 3) | F.call_function("luhn_check", digits(span["value"]))
        return F.when(valid & least.isNotNull(), scores[0] >= least).otherwise(False)

    def choose(spans: Column) -> Column:
        """The longest spans first, then those that overlap none of them."""
        by_length = F.array_sort(F.transform(spans, lambda s: F.struct(
            (-F.length(digits(s["value"]))).alias("order"), s["start"].alias("start"), s["kind"].alias("kind"),
            s["end"].alias("end"), s["value"].alias("value"))))
        return F.aggregate(by_length, none, lambda done, s: F.when(apart(s, done), F.array_append(done, F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"))).cast(SPANS)).otherwise(done))

    # A list of one, so that the strict spans are found once and not for each proposed span.
    added = F.transform(F.array(F.struct(strict.alias("strict"), proposals(digit_runs(text)).alias("runs"))), lambda found: F.flatten(
        F.transform(found["runs"], lambda run: choose(F.filter(run, lambda s: F.when(apart(s, found["strict"]), good(s)).otherwise(False))))))
    return strict, added[0]


def with_personal_data(docs: DataFrame, model: NumberModel | None) -> DataFrame:
    """``docs`` with ``strict`` and ``added``: arrays of (start, kind, end, value) by start.

    Places count characters from 0 and ``end`` is exclusive; ``kind`` is a place in ``KINDS``.
    Null and empty texts have no spans.  All rows and other columns stay as they are.
    """
    strict, added = personal_spans(F.coalesce(F.col("text"), F.lit("")), model)
    return docs.withColumns({"strict": strict, "added": added})


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span, or several that overlap, replaced by its kind in brackets."""
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def cut(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), kinds[span["kind"]])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["out"], piece)).otherwise(done["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` set to the new length."""
    strict, added = personal_spans(F.coalesce(F.col("text"), F.lit("")), fit_numbers(docs))
    text = redact(F.col("text"), F.concat(strict, added))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and a checksum of the strict places."""
    docs = documents(spark, data_dir, "doc_id", "text")
    found = with_personal_data(docs, fit_numbers(docs)).select("doc_id", "strict", "added")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.concat("strict", "added")).alias("spans"))
