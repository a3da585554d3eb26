"""Search with bounds gives what scoring every document gives, and reads less."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workpulse.operators import retrieval
from workpulse.operators.postings import BUCKETS, best_documents, build_postings, candidates


def plain(questions, docs, k):
    def vector(words):
        counts = {w: words.count(w) for w in words}
        length = sum(n * n for n in counts.values()) ** 0.5
        return {w: n / length for w, n in counts.items()}

    known, found = {w for text in docs.values() for w in text.split()}, {}
    for q in questions:
        asked = vector([w for w in q.split() if w in known]) if set(q.split()) & known else {}
        scores = {}
        for doc, text in docs.items():
            weights = vector(text.split()) if text else {}
            scores[doc] = sum(round(Decimal(asked[w] * weights[w]), 18) for w in asked if w in weights)
        found[q] = sorted(docs, key=lambda d: (-scores[d], d))[:k]
    return found


@pytest.mark.parametrize("k", [1, 5])
def test_same_as_scoring_everything(spark, k):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    docs = {d: " ".join(["employee"] * draw.randrange(1, 3) + [words[int(40 * draw.random() ** 3)] for _ in range(draw.randrange(6))])
            for d in range(1500)}
    docs[7] = ""
    questions = ["employee", "employee w1", "w1 w2 w2 w30", "w39 employee employee", "nothing known", "w0", "employee w0 w1 w2 w3"]
    table = spark.createDataFrame([(str(d), text, d) for d, text in docs.items()], "doc_id string, text string, ord long")
    asked = spark.createDataFrame([(q,) for q in questions], "question string")
    found = {}
    for r in sorted(retrieval.search_documents(asked, table, k).collect(), key=lambda r: r.rank):
        found.setdefault(r.question, []).append(int(r.doc_id))
    assert found == plain(questions, docs, k)


def test_a_word_of_every_document_is_not_paired_with_every_document(spark):
    docs = spark.range(20_000).selectExpr("cast(id as string) doc_id", "concat('employee number n', id) text", "id ord")
    postings = build_postings(retrieval.term_vectors(docs), docs, 5)
    asked = spark.createDataFrame([("a", "employee", 0.6), ("a", "number", 0.8), ("b", "employee", 0.6), ("b", "n123", 0.8)],
                                  "question string, term string, qw double")
    best = {(r.question, r.rank): r.doc_id for r in best_documents(asked, postings, 5).collect()}
    assert best["b", 1] == "123" and [best["a", n] for n in range(1, 6)] == list("01234")
    read = candidates(asked.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int")), postings, 5)
    assert read.count() <= 10  # of 40,000 pairs that share a word
