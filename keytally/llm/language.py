"""Language of a text by its nearest centroid.

A text is a vector of hashed letter n-grams (one to three characters), weighted by TF-IDF
and scaled to length one.  Every language has several centroids, found by clustering
labelled texts, so that different kinds of text don't blur into one.  A text takes the
language of the centroid with the largest cosine and is rejected where even that one is
much farther away than most labelled texts of its length are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.staging import documents

BUCKETS = 4096
CENTROIDS = 4
#: Labelled texts of each language from which its centroids are made.
TEXTS_PER_LANGUAGE = 400
PARTIAL_SAMPLES = 64
CHARACTERS_AT_ONCE = 500_000
UNDETERMINED = "und"
#: A cluster with less than this share of its language's texts holds mislabelled ones or junk.
LEAST_CLUSTER = 0.05
#: A text is rejected below this share of the median cosine of labelled texts of its length.
REJECT_BELOW = 0.4


def runs_of_text(texts: Sequence[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
    """(first, last, joined, owners): texts joined in runs; long ones are cut between words."""
    joined, owners, size = [], [], 0
    first = 0
    for n, text in enumerate(texts):
        rest = (text or "").lower()
        while True:
            cut = len(rest)
            if cut > CHARACTERS_AT_ONCE:
                cut = rest.rfind(" ", 1, CHARACTERS_AT_ONCE)
                cut = cut if cut > 0 else CHARACTERS_AT_ONCE
            joined.append(f" {rest[:cut]}   ")
            owners.append(n - first)
            size += cut
            rest = rest[cut:]
            if size >= CHARACTERS_AT_ONCE or len(joined) >= 500:
                yield first, n, "".join(joined), np.repeat(owners, [len(j) for j in joined])
                joined, owners, size = [], [], 0
                if not rest:
                    first = n + 1
                else:
                    first = n
            if not rest:
                break
    if joined:
        yield first, len(texts) - 1, "".join(joined), np.repeat(owners, [len(j) for j in joined])


def ngram_counts(texts: Sequence[str | None], buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """(first, counts) for runs of texts: how often each hashed n-gram stands in each text.

    Signs and digits count as spaces; an n-gram may begin or end a word but not span two
    spaces.  Whole texts are read; a run that ends inside a long text is continued by the next.
    """
    for first, last, joined, owners in runs_of_text(texts):
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        codes[(codes < 97) | (codes > 122) & (codes < 192)] = 32
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        counts = np.zeros((last - first + 1) * buckets)
        for part, use in ((a, a != 32), (a * 1009 + b, (a != 32) | (b != 32)),
                          ((a * 1009 + b) * 1013 + c, (b != 32) & ((a != 32) | (c != 32)))):
            at = owners[:-2][use] * buckets + (part[use] * 2654435761 >> 15) % buckets
            counts += np.bincount(at, minlength=len(counts))
        yield first, counts.reshape(-1, buckets)


def whole_counts(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """``ngram_counts`` with the parts of a long text added up, so that no text comes twice."""
    held: tuple[int, np.ndarray] | None = None
    for first, counts in ngram_counts(texts):
        if held and held[0] + len(held[1]) - 1 == first:  # the last text of the run before goes on
            counts[0] += held[1][-1]
            held = held[0], held[1][:-1]
        if held and len(held[1]):
            yield held
        held = first, counts
    if held:
        yield held


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, n-gram weights, and the least cosine by text length."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest centroid, its cosine, and whether the text is rejected."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(1)
        score = cosines[np.arange(len(best)), best].clip(0, 1)
        return best, score, score < self.least[length_class(counts)]


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(1) + 1).astype(int).clip(0, 39)


def cluster(rows: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Up to ``k`` unit centroids of unit rows, begun from rows far apart.

    Rows of very small clusters are left out, and the others clustered again: a few texts in
    another language would otherwise get a centroid of their own under the wrong name.
    """
    while True:
        chosen = [unit(rows.mean(0, keepdims=True))[0]]
        for _ in range(min(k, len(rows)) - 1):
            chosen.append(rows[(rows @ np.array(chosen).T).max(1).argmin()])
        centroids = np.array(chosen)
        for _ in range(rounds):
            own = (rows @ centroids.T).argmax(1)
            centroids = unit(np.array([rows[own == i].mean(0) if (own == i).any() else c
                                       for i, c in enumerate(centroids)]))
        own = (rows @ centroids.T).argmax(1)
        large = np.bincount(own, minlength=len(centroids)) >= LEAST_CLUSTER * len(rows)
        if large[own].all():
            return centroids[large]
        rows = rows[large[own]]


def least_cosines(cosines: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each length class the cosine below which a text is rejected; it never falls with length.

    Texts shorter than any labelled one are not rejected, since nothing is known of their cosines.
    """
    middle = np.array([np.median(cosines[classes == c]) if (classes == c).any() else 1 for c in range(40)])
    middle[classes.max() + 1:] = middle[classes.max()]
    least = np.minimum.accumulate(middle[::-1])[::-1] * REJECT_BELOW
    least[:classes.min()] = 0
    return least


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE,
                  centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from rows (doc_id, text, lang); rows without text or lang are passed over.

    N-gram weights come from all rows, centroids from ``per_language`` rows of each language,
    picked by a hash of their id.  Without any usable row, the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, counts in whole_counts(batch["text"].tolist()):
                found += (counts > 0).sum(0)
                rows += len(counts)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[rows], found])})

    totals = labelled.select("text").mapInPandas(spread, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    spreads = np.zeros(BUCKETS + 1)
    for bucket, n in totals.collect():  # one row for each bucket
        spreads[bucket + 1] = n
    weights = np.log((1 + spreads[0]) / (1 + spreads[1:])) + 1

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, counts in whole_counts(batch["text"].tolist()):
                yield pd.DataFrame({"lang": batch["lang"].array[first:first + len(counts)],
                                    "counts": [c.astype("<f4").tobytes() for c in counts]})

    # Chosen among some partitions each, then among those, so that no task reads ids from all.
    picked = labelled.select("doc_id", "lang", (F.spark_partition_id() % PARTIAL_SAMPLES).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    picked = picked.select("doc_id").distinct()
    # At most per_language ids for each language are sent to the texts.
    sample = (labelled.join(F.broadcast(picked), "doc_id", "left_semi").select("text", "lang")
              .mapInPandas(counted, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, "<f4") for r in sample]).reshape(-1, BUCKETS)
    own = np.array([r.lang for r in sample], dtype=object)
    rows = unit(np.log1p(counts) * weights)
    languages, found = [], [np.zeros((0, BUCKETS))]
    for lang in sorted(set(own)):
        found.append(cluster(rows[own == lang], centroids))
        languages += [lang] * len(found[-1])
    model = LanguageModel(languages, np.concatenate(found), weights, np.zeros(40))
    if languages:
        least = least_cosines((rows @ model.centroids.T).max(1), length_class(counts))
        model = LanguageModel(languages, model.centroids, weights, least)
    return model


def with_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a struct ``column``: lang_pred, score (cosine, 0 to 1) and rejected.

    A text that is null or has no letter is ``und`` with score 0 and is rejected, as is every
    text if the model knows no language.  All other columns and rows stay as they are.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for _, counts in whole_counts(texts.tolist()):
            best, score, rejected = model.nearest(counts)
            rows.append(pd.DataFrame({"lang_pred": np.array(model.languages, dtype=object)[best],
                                      "score": score, "rejected": rejected}))
        return pd.concat(rows, ignore_index=True)

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("rejected"))
    if not model.languages:
        return docs.withColumn(column, unknown)
    return docs.withColumn(column, F.when(F.col("text").rlike(r"\p{L}"), predict("text")).otherwise(unknown))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text fits no language that the labelled ones among them teach."""
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    return with_language(docs, model, "_language").where("NOT _language.rejected").select(docs.columns)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest measures accuracy."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.where("NOT held_out"))
    return with_language(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "language.*")
