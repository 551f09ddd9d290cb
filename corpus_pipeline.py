"""From raw documents to packed token sequences for language-model training.

``STAGES`` names the steps in order.  Each takes the session, the documents its predecessor
kept and the data folder, and returns the documents it keeps; the last returns the pieces of
documents that make up the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.llm.benchmark_leaks import without_leaks
from keytally.llm.language import keep_known_languages
from keytally.llm.near_copies import keep_first_copies
from keytally.llm.packing import pack_documents
from keytally.llm.personal_data import without_personal_data
from keytally.llm.staging import stage
from keytally.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts in no language that the labelled documents teach."""
    return keep_known_languages(docs)


def first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold items of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return without_personal_data(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts' token ids into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", first_copies),
    ("benchmark text", no_benchmarks),
    ("personal data", no_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result but the last is written before it is used."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
