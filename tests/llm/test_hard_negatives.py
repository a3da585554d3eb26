"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from workpulse.llm import hard_negatives
from workpulse.llm.hard_negatives import inner_products, mine_hard_negatives


@pytest.mark.parametrize("low, high", [(-3, 4), (-130, 130), (0, 2), (5, 9), (-9, -2), (-2**25, 2**25), (-2**40, 2**40), (0, 1)])
def test_packed_products_are_exact(low, high):
    draw = np.random.default_rng(1)
    anchors, rows = draw.integers(low, high, (7, 33)), draw.integers(low, high, (20, 33))
    exact = [[max(min(sum(int(a) * int(b) for a, b in zip(x, y)), 2**55), -2**55) for y in rows] for x in anchors]
    assert inner_products(anchors.astype(float), rows.astype(float)).tolist() == exact


def plain(rows, asks, n=5):
    """The same by a full sort for each anchor."""
    known = [(i, [math.floor(256 * x) for x in v], b) for i, v, b in rows
             if i is not None and b is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, label in known:
        if asks(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known)
            for p, j in [(-s, j) for s, j, other in scored if other == label and j != i][:n]:
                near = [(-s, k) for s, k, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:n]
                found += [(i, j, rank, k, p, s) for rank, (s, k) in enumerate(near, 1)]
    return sorted(found)


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    draw = random.Random(5)
    rows = [(k, [draw.gauss(0.3, 0.4) for _ in range(6)], draw.randrange(3)) for k in range(300)]
    rows += [(k, [0.5] * 6, k % 3) for k in range(300, 420)]  # a third of the rows are the same vector
    rows += [(420, None, 1), (421, [0.1] * 6, None), (425, [0.1, None, 0.2, 0.1, 0.1, 0.1], 1), (430, [float("nan")] * 6, 1),
             (435, [float("inf")] * 6, 2), (440, [], 1), (445, [0.9] * 3, 2), (None, [0.5] * 6, 1), (450, [-1.0] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x")).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(want) > 500 and sorted(map(tuple, got)) == want


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [0.5], 1), (2, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0  # no positives


def test_no_table_of_vectors_is_broadcast(spark, capsys):
    table = spark.createDataFrame([(k, [0.5, k / 40], k % 2) for k in range(40)], "vec_id long, embedding array<float>, label int")
    mine_hard_negatives(table, F.col("vec_id") % 5 == 0).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    assert any("SortMergeJoin" in node for node in nodes)
    assert not [node for node in nodes if "BroadcastExchange" in node and "Input" in node and "vectors" in node]
