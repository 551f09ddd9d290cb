"""Exact search for the vectors with the largest inner products.

Candidates are processed from the longest to the shortest.  All vectors are turned so that
their first coordinates carry most of their length (by the singular vectors of the whole
table); the product over those coordinates plus the product of what is left of both lengths
bounds the full product (Cauchy-Schwarz).  Only pairs whose bound reaches a query's k-th best
score so far are computed in full, in whole numbers.

The longest vectors of all give every query a first floor.  Divided by the query's length it is
the least length that a better candidate can have, so queries of like needs go into one block,
and a block is sent only to those chunks of candidates that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.staging import stage
from keytally.sources.tables import read_table

NEIGHBOURS = 5
QUERIES_IN_BLOCK = 2048
LONGEST_FIRST = 1024
CANDIDATES_AT_ONCE = 1024
PAIRS_AT_ONCE = 200_000
LEADING_SHARE = 4
RESULT = "query_id long, query_row long, copies long, vec_id long, score long"


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


@dataclass(frozen=True)
class Vectors:
    """Vectors with their ids; ``rows`` tells apart rows that share an id."""

    ids: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(table: pd.DataFrame, width: int) -> Vectors:
        return Vectors(table["vec_id"].to_numpy(), table["row"].to_numpy(), as_matrix(table["vector"], width))

    def __getitem__(self, some: np.ndarray) -> Vectors:
        return Vectors(self.ids[some], self.rows[some], self.values[some])


class Best:
    """The k best (score, vec_id) of each query so far; ties go to the smaller vec_id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.k, self.floor, self.queries = k, floor.astype(float), queries
        self.rows = np.zeros((0, 3), np.int64)  # query, score, vec_id

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.column_stack([query, score, vec_id])])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], np.arange(self.queries))
        place = np.arange(len(rows)) - first[rows[:, 0]]
        self.rows = rows[place < self.k]
        last = rows[place == self.k - 1]
        self.floor[last[:, 0]] = np.maximum(self.floor[last[:, 0]], last[:, 1])


def search(asked: Vectors, floor: np.ndarray, candidates: Vectors, turn: np.ndarray, k: int) -> Best:
    """The best ``candidates`` for each query that reach its ``floor``, a score known to be reached."""
    candidates = candidates[np.argsort(-np.linalg.norm(candidates.values, axis=1), kind="stable")]
    ids, vectors, queries = candidates.ids, candidates.values, asked.values
    lead = max(1, turn.shape[1] // LEADING_SHARE)
    turned, turned_queries = vectors @ turn, queries @ turn
    rest, query_rest = (np.linalg.norm(t[:, lead:], axis=1) for t in (turned, turned_queries))
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    best = Best(len(queries), k, floor)
    for first in range(0, len(ids), CANDIDATES_AT_ONCE):
        some = slice(first, first + CANDIDATES_AT_ONCE)
        slack = 1e-6 * (1 + query_lengths * lengths[first])  # far above what rounding can add up to
        open_queries = np.flatnonzero(query_lengths * lengths[first] + slack >= best.floor)
        if not len(open_queries):
            break
        bound = (turned_queries[open_queries, :lead] @ turned[some, :lead].T
                 + np.outer(query_rest[open_queries], rest[some]))
        a, b = np.nonzero(bound >= (best.floor - slack)[open_queries, None])
        a, b = open_queries[a], b + first
        other = (asked.ids[a] != ids[b]) | (asked.rows[a] != candidates.rows[b])
        a, b = a[other], b[other]
        for part in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[part:part + PAIRS_AT_ONCE], b[part:part + PAIRS_AT_ONCE]
            best.add(x, np.einsum("ij,ij->i", queries[x], vectors[y]), ids[y])
    return best


def singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, the strongest first, from sums over its partitions."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = as_matrix(batch["vector"], width).astype(float)
            total += x.T @ x
        yield pd.DataFrame({"i": range(width), "row": list(total)})

    rows = (vectors.select("vector").mapInPandas(moments, "i int, row array<double>")
            .select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x")).collect())
    total = np.zeros((width, width))
    for i, j, x in rows:  # width x width numbers
        total[i, j] = x
    return np.linalg.eigh(total)[1][:, ::-1]


def least_lengths(queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """The length below which no vector's product with a query reaches the query's ``floor``."""
    lengths = np.linalg.norm(queries, axis=1)
    needed = np.divide(floor, lengths, out=np.full(len(floor), -np.inf), where=lengths > 0)
    return needed - 1e-6 * (1 + np.where(np.isfinite(needed), np.abs(needed), 0))  # far above rounding


def matched_cells(asked: DataFrame, chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copies of both tables by (block, chunk), for the pairs in which some product may reach a floor.

    Blocks are numbered by rising ``needed`` length and chunks by falling ``length``, so that
    each block meets the first few chunks and each chunk the first few blocks.
    """
    spark = asked.sparkSession
    # One row for each block of queries and each chunk of vectors.
    needs = asked.groupBy("block").agg(F.min("needed").alias("least")).orderBy("block").toPandas()
    longest = chunks.groupBy("chunk").agg(F.max("length").alias("most")).orderBy("chunk").toPandas()
    met_chunks = np.searchsorted(-longest["most"].to_numpy(), -needs["least"].to_numpy(), "right")
    met_blocks = np.searchsorted(needs["least"].to_numpy(), longest["most"].to_numpy(), "right")

    def copied(df: DataFrame, key: str, keys: pd.Series, other: str, others: pd.Series, met: np.ndarray) -> DataFrame:
        rows = [(int(one), others[:n].tolist()) for one, n in zip(keys, met)]
        return (df.join(F.broadcast(spark.createDataFrame(rows, f"{key} int, met array<int>")), key)
                .withColumn(other, F.explode("met")).drop("met"))

    return (copied(asked, "block", needs["block"], "chunk", longest["chunk"], met_chunks),
            copied(chunks, "chunk", longest["chunk"], "block", needs["block"], met_blocks))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best of ``vectors`` for each query.

    Both tables have vec_id and ``vector``, an array of whole numbers.  Every row counts, also
    where rows share an id: each query row has its own result, and a query doesn't find itself,
    which is one row with its vec_id and vector.  Rows with a null id, a null vector or a null
    component take no part.  Shorter vectors count as ending in zeros.  Fewer than ``k``
    candidates are all returned.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<long>")
        return (df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
                .where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
                .groupBy("vec_id", "vector").agg(F.count("*").alias("copies")))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    # A query's result can't hold more than k equal rows, beside itself.
    copy = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k + 1)).cast("int")))
    chunks = stage(usable(vectors).select("vec_id", "vector", copy.alias("copy"), length.alias("length"))
                   .withColumn("row", F.xxhash64("vector", "copy")).drop("copy")
                   .repartitionByRange(F.desc("length"), "vec_id", "row")
                   .withColumn("chunk", F.spark_partition_id()), "vectors")
    asked = stage(usable(queries).withColumn("row", F.xxhash64("vector", F.lit(1))), "query-vectors")
    width = chunks.agg(F.max(F.size("vector"))).first()[0]
    query_width, count = asked.agg(F.max(F.size("vector")), F.count("*")).first()
    width = max(width or 1, query_width or 1)
    turn = singular_vectors(chunks, width)
    longest = Vectors.of(chunks.orderBy(F.desc("length"), "vec_id", "row").limit(LONGEST_FIRST)
                         .select("vec_id", "row", "vector").toPandas(), width)

    blocks = 1 + count // QUERIES_IN_BLOCK

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = Vectors.of(batch, width)
            floor = search(own, np.full(len(batch), -np.inf), longest, turn, k).floor
            yield batch.assign(floor=floor, needed=least_lengths(own.values, floor))

    asked = stage(asked.mapInPandas(with_floor, "vec_id long, vector array<long>, copies long, row long, "
                                                "floor double, needed double")
                  .repartitionByRange(blocks, "needed", "vec_id", "row")
                  .withColumn("part", F.spark_partition_id()), "query-floors")
    # Neighbouring partitions form one block where there are more of them than blocks.
    parts = 1 + (asked.agg(F.max("part")).first()[0] or 0)
    asked = asked.withColumn("block", F.floor(F.col("part") * min(blocks, parts) / parts).cast("int")).drop("part")
    asked, candidates = matched_cells(asked, chunks)

    def cell(some_queries: pd.DataFrame, some_vectors: pd.DataFrame) -> pd.DataFrame:
        rows = search(Vectors.of(some_queries, width), some_queries["floor"].to_numpy(),
                      Vectors.of(some_vectors, width), turn, k).rows
        own = some_queries.iloc[rows[:, 0]]
        return pd.DataFrame({"query_id": own["vec_id"].array, "query_row": own["row"].array,
                             "copies": own["copies"].array, "vec_id": rows[:, 2], "score": rows[:, 1]})

    found = (asked.groupBy("block", "chunk").cogroup(candidates.groupBy("block", "chunk"))
             .applyInPandas(cell, RESULT))
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest products for every fiftieth one, in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x.cast("double") * 256)))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
