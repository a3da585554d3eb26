"""Rows that the corpus operators must stand: all texts are made up for the tests."""

from __future__ import annotations

import pytest
from made_up import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label string, found string, score string"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """(doc_id, text): nulls, empty and long texts, repeated rows, shared ids."""
    long = prose(1, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, long), (None, long), (None, prose(2, 40)), (None, None),
            (6, prose(3, 60)), (6, prose(3, 60)), (6, prose(4, 50)), (7, "word"), (8, "word"), (9, "Ünï-cödé \U0001F600 " * 30), (10, "x" * 50_000),
            *[(k, prose(k, 30 + k)) for k in range(20, 60)]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else "s", None, "a", "b", "c")
            for k, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)
