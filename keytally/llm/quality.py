"""Quality score of a text from statistics of its characters, words and lines.

Random Fourier features turn a Gaussian kernel over the statistics into plain columns, so
that kernel ridge regression becomes one set of normal equations.  Partitions add up their
own share of them.  Isotonic regression then turns raw scores into shares of good texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.staging import documents, stage
from keytally.sources.tables import read_table

FEATURES = 256
RIDGE = 0.001
SCORE_BINS = 1000
MATRIX_PARTS = 16
GOOD_FROM = 0.3

# Classes of UTF-8 bytes: a-z, A-Z, digits, space, line break, sentence signs, other ASCII, the rest.
_CLASSES = np.full(256, 7)
_CLASSES[:128] = 6
for _n, _signs in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".,;:'-")):
    _CLASSES[list(_signs)] = _n


def statistics_of(text: str | None) -> list[float]:
    """Character shares, and how long, how varied and how repetitive words and lines are."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_CLASSES[data], minlength=8) / max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    counts, n = Counter(words), max(len(words), 1)
    return [*shares.tolist(), np.log1p(len(words)), len(text) / n, len(counts) / n,
            max(counts.values(), default=0) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines), len(lines) / n]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random directions, ridge weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = ((statistics - self.mean) / self.scale).clip(-5, 5)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / self.directions.shape[1])
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return (self.features(statistics) @ self.weights).clip(0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.curve)


def isotonic(at: np.ndarray, good: np.ndarray, all_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to good / all_rows over ``at`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for x, g, n in zip(at, good, all_rows):
        blocks.append([x * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks or [[0.5, 0.5, 1]])
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each row's text."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics_of(t) for t in texts], dtype=object)

    return docs.select(F.col("doc_id").cast("long"), measure("text").alias("statistics"))


def fit_quality(labelled: DataFrame, features: int = FEATURES, seed: int = 7) -> QualityModel:
    """Learn from rows (statistics, quality), quality being 1 for good texts and 0 for others.

    All rows count.  Without rows, every text scores one half.
    """
    labelled = stage(labelled.where("quality IS NOT NULL").select("statistics", F.col("quality").cast("double")),
                     "labelled-statistics")
    size = len(statistics_of(""))
    value = [F.element_at("statistics", i + 1) for i in range(size)]
    moments = labelled.agg(F.count("*"), *map(F.avg, value), *map(F.stddev_pop, value)).first()
    if not moments[0]:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros((size, features)), np.zeros(features),
                            np.zeros(features + 1), (np.array([0.0]), np.array([0.5])))
    mean, scale = np.array(moments[1:size + 1]), np.array(moments[size + 1:])
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1), rng.normal(size=(size, features)) / np.sqrt(size),
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), (np.array([0.0]), np.array([0.0])))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(np.stack(batch["statistics"]))
            total += x.T @ np.column_stack([x, batch["quality"]])
        yield pd.DataFrame({"part": range(MATRIX_PARTS),
                            "rows": [p.tobytes() for p in np.array_split(total, MATRIX_PARTS)]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, rows in zip(batch["part"], batch["rows"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(rows)
        yield pd.DataFrame({"part": list(totals), "rows": [t.tobytes() for t in totals.values()]})

    kind = "part int, rows binary"
    parts = (labelled.mapInPandas(equations, kind).repartition(MATRIX_PARTS, "part")
             .mapInPandas(add_up, kind).collect())
    total = np.frombuffer(b"".join(bytes(p.rows) for p in sorted(parts))).reshape(features + 1, -1)
    ridge = np.diag([RIDGE * moments[0]] * features + [1e-9])
    weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    model = QualityModel(model.mean, model.scale, model.directions, model.phases, weights, model.curve)

    @F.pandas_udf("int")
    def score_bin(statistics: pd.Series) -> pd.Series:
        return pd.Series((model.raw(np.stack(statistics)) * SCORE_BINS).astype(int))

    bins = (labelled.groupBy(score_bin("statistics").alias("bin"))
            .agg(F.sum("quality"), F.count("*")).collect())
    at, good, rows = np.array(sorted(map(tuple, bins)), float).T
    return QualityModel(model.mean, model.scale, model.directions, model.phases, weights,
                        isotonic(at / SCORE_BINS, good, rows))


def with_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score``, the share of good texts among those like it (0 to 1)."""

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(statistics)))

    return measured.withColumn("score", score("statistics"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, statistics and score of each row of ``docs``, learned from ``labels`` (doc_id, quality).

    Null and empty texts have statistics of their own and are scored like any other.  Labels
    that are null or belong to no document are passed over; repeated rows count each time.  An
    empty table gives no rows; other columns are ignored.
    """
    measured = stage(with_statistics(docs), "statistics")
    model = fit_quality(measured.join(labels.select("doc_id", "quality"), "doc_id"))
    return with_quality(measured, model)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest measures it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(documents(spark, data_dir, "doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
