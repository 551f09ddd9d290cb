"""Rows that every document operator has to cope with."""

from __future__ import annotations

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang) rows."""

    def make(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "made", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT_COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty and long texts, odd spaces, repeated rows, a null id and clashing columns."""
    long_text = "many words follow each other here " * 3000
    docs = make_docs(
        (5, "plain words, in a row"), (5, "plain words, in a row"), (1, None), (2, ""), (3, long_text),
        (4, " two  spaces\t and\n\n lines "), (None, "no id here"), (6, "naïve 😀 text with signs"),
        (7, "x" * 30000), (8, "one<|endoftext|>two"))
    return docs.selectExpr("*", "1 AS part", "2 AS ids", "3 AS score", "4 AS n", "5 AS fingerprint")
