"""The stages from documents to training sequences, on texts made up for the test."""

from __future__ import annotations

import os

import pytest
from made_up import prose

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")

COLUMNS = "doc_id long, text string, n_chars long, toxicity string, found string, row string, spans string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, and from 1000 on toxic ones, copies, benchmark passages and identifiers; columns have the stages' names."""
    path = str(tmp_path_factory.mktemp("tables"))
    passage = prose(7777, 40)
    texts = [(k, prose(k, 60)) for k in range(200)]
    texts += [(1000 + k, prose(1000 + k, 60) + " grobian" * 3) for k in range(60)]  # stands for an insult
    texts += [(2000, prose(3, 60)), (2001, prose(4, 60).upper()), (2002, prose(5, 60) + " more"), (2003, None), (2004, ""), (2005, None)]
    texts += [(3000, f"{prose(3000, 30)} {passage} {prose(3001, 30)}"), (3001, passage)]
    texts += [(4000, f"{prose(4000, 30)} mail ann@corp.example {prose(4001, 30)}")]
    rows = [(i, t, len(t or ""), "t", "f", "r", "s") for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 0) for k in range(0, 200, 2)] + [(1000 + k, 1) for k in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(200))
    gone = [{1000 + k for k in range(60)}, {2000, 2001, 2002}, {3001}, set()]
    for (name, stage), dropped in zip(corpus_pipeline.STAGES[:-1], gone, strict=True):
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        rows = after.collect()
        assert {r.doc_id for r in rows} == set(before) - dropped and len(rows) == len(before) - len(dropped), name
        assert all((r.toxicity, r.found, r.row, r.spans) == ("t", "f", "r", "s") for r in rows)
        assert all(r.n_chars == len(r.text or "") for r in rows if r.text is not None)
        assert [(name, r.text, before[r.doc_id]) for r in rows if r.doc_id in clean and r.text != before[r.doc_id]] == []
        before, docs = {r.doc_id: r.text for r in rows}, spark.createDataFrame(rows, COLUMNS)
    assert prose(7777, 40)[:60] not in before[3000] and before[3000].startswith(prose(3000, 30))
    assert "mail [EMAIL] " in before[4000] and before[2003] is None
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in pieces} == set(before)


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
