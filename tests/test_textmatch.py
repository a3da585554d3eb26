"""The n-gram containment join equals a brute-force containment test."""

from __future__ import annotations

import random

from workpulse.operators import retrieval
from workpulse.operators.textmatch import containment_pairs


def brute(hay, needles):
    return {(h, n) for h, ht in hay for n, nt in needles if nt and nt in ht}


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "abcé é.-"
    hay = [(i, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))) for i in range(120)]
    needles = [(100 + i, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 5)))) for i in range(60)]
    # Odd rows: a NULL haystack, a needle longer than every haystack, repeated needles.
    hay.append((999, None))
    needles += [(500, "x" * 40), (501, "ab"), (502, "ab")]
    h = spark.createDataFrame(hay, "hid int, ht string")
    n = spark.createDataFrame(needles, "nid int, nt string")
    got = {(r.hid, r.nid) for r in containment_pairs(h, ["hid"], "ht", n, ["nid"], "nt").collect()}
    assert got == brute([x for x in hay if x[1] is not None], needles)


def test_hot_gram_still_exact(spark):
    hay = [(i, "ann" * (i % 5 + 1) + str(i)) for i in range(300)]
    needles = [(1000 + i, "ann" + str(i)) for i in range(50)] + [(2000, "annann")]
    h = spark.createDataFrame(hay, "hid int, ht string")
    n = spark.createDataFrame(needles, "nid int, nt string")
    got = {(r.hid, r.nid) for r in containment_pairs(h, ["hid"], "ht", n, ["nid"], "nt").collect()}
    assert got == brute(hay, needles)


def test_a_shared_name_is_looked_for_once(spark, monkeypatch):
    sought = []

    def seen(hay, hay_keys, hay_text, needles, *rest):
        sought.append(needles)
        return containment_pairs(hay, hay_keys, hay_text, needles, *rest)

    monkeypatch.setattr(retrieval, "containment_pairs", seen)
    roster = spark.createDataFrame([(f"E{k:03}", f"Anna {'Bo' if k % 2 else 'Cy'}", 100 - k) for k in range(60)],
                                   "emp_id string, name string, position long")
    asked = spark.createDataFrame([("How is Anna?",), ("And anna bo?",), ("e007",), ("Who?",)], "question string")
    found = {tuple(r) for r in retrieval.link_employees(asked, roster).collect()}
    assert found == {("How is Anna?", "E059", 3), ("And anna bo?", "E059", 2), ("e007", "E007", 1)}
    assert sought[0].count() == 60 + 2 + 1  # IDs, names and the one word longer than two letters
