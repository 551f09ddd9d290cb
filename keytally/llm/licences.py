"""Find licence notices by the words they share with known phrases and whole licence texts.

Every pair of neighbouring words is hashed and joined to the places of the same pair in the
phrases.  A pair at word ``p`` that stands at word ``q`` of a phrase votes for diagonal
``p - q``, where the phrase would begin.  A diagonal with all votes is the phrase itself;
neighbouring diagonals are merged to find notices with words added or missing: one for a
phrase, one in sixteen for a whole text.  A merged span is verified by the places of the
phrase that its votes cover, each counted once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.licence_texts import LICENCE_TEXTS
from keytally.llm.staging import documents

# Phrases that count where they stand word for word.
EXACT = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Phrases of which most words in order are enough.
SIMILAR = {
    "creative commons attribution": "cc-by",
    "gnu general public license version": "gpl",
    "licensed under the apache license version 2": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}
# The share of a phrase's or text's word pairs that is enough; a changed word breaks two of them.
PHRASE_FROM = 0.75
TEXT_FROM = 0.6
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_PAIR = 0
PLACES_PER_MASK = 64
WORDS_PER_SHIFT = 16


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, with A-Z as a-z."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def pair_hashes(words: Column) -> Column:
    """A hash of each word with the next one."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda word, i: F.xxhash64(word, words[i + 1]))


def phrase_pairs(spark: SparkSession) -> DataFrame:
    """(pair, phrase, label, enough, pairs, at): the places of word pairs in the numbered phrases."""
    known = ((1.0, EXACT), (PHRASE_FROM, SIMILAR), (TEXT_FROM, LICENCE_TEXTS))
    rows = [(text, label, enough) for enough, texts in known for text, label in texts.items()]
    phrases = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                    "phrase int, text string, label string, enough double")
    pairs = pair_hashes(words_of(F.col("text")))
    return phrases.select("phrase", "label", "enough", F.size(pairs).alias("pairs"),
                          F.posexplode(pairs).alias("at", "pair"))


def place_masks() -> list[Column]:
    """The places ``at`` of a group as bits, in as many numbers as the longest text needs."""
    longest = max(len(re.findall(WORD, text.lower())) for text in (*EXACT, *SIMILAR, *LICENCE_TEXTS))
    bit = F.expr(f"shiftleft(1L, at % {PLACES_PER_MASK})")
    return [F.bit_or(F.when(F.expr(f"at div {PLACES_PER_MASK}") == i, bit).otherwise(0)).alias(f"places_{i}")
            for i in range(longest // PLACES_PER_MASK + 1)]


def scan_licences(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, the places of exact phrases, and all labels.

    Returns n_base (exact phrases), first_word and last_word (where the first and the last of
    them begin, else null), base_labels and labels (arrays), and score, the largest share of a
    phrase found.  Letters A-Z count as a-z.  Null and empty texts have no words and score 0.
    Repeated rows and rows without doc_id each give a row; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       words_of(F.coalesce(F.col("text"), F.lit(""))).alias("words"))
    # The first entry of each text stands for the text itself, so that texts without a match stay.
    found = rows.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(NO_PAIR).cast("long")), pair_hashes(F.col("words")))).alias("place", "pair"))
    text_itself = docs.sparkSession.range(1).select(
        F.lit(None).alias("phrase"), F.lit(None).alias("label"), F.lit(0.0).alias("enough"),
        F.lit(1).alias("pairs"), F.lit(0).alias("at"), F.lit(NO_PAIR).cast("long").alias("pair"))
    known = phrase_pairs(docs.sparkSession).unionByName(text_itself)  # under a thousand rows
    votes = (found.join(F.broadcast(known), "pair")
             .groupBy("row", "doc_id", "n_words", "phrase", "label", "enough", "pairs",
                      (F.col("place") - 1 - F.col("at")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), *place_masks()))  # a place votes once for a diagonal
    shift = F.greatest(F.lit(1.0), F.col("pairs") / WORDS_PER_SHIFT)
    near = Window.partitionBy("row", "phrase").orderBy(F.col("diagonal") / shift).rangeBetween(-1, 1)
    merged = sum(F.bit_count(F.bit_or(c).over(near)) for c in votes.columns if c.startswith("places_"))
    in_place = F.col("enough") == 1
    share = F.when(in_place, F.col("votes")).otherwise(merged) / F.col("pairs")
    spans = votes.withColumn("share", F.when(F.col("phrase").isNotNull(), share).otherwise(0.0))
    similar = F.col("share") >= F.col("enough")  # the text itself has no label
    exact = in_place & similar
    labels = lambda which: F.array_sort(F.collect_set(F.when(which, F.col("label"))))
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("diagonal"))).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"), labels(similar).alias("labels"),
        F.max("share").alias("score")).drop("row")


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, to keep only text that may be used."""
    return scan_licences(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
