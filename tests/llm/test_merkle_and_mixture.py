"""Merkle proofs and mixed shards against plain versions over all rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from workpulse.llm import interleave, merkle


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node left, and each leaf's siblings from the bottom up."""
    siblings, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, k in zip(siblings, where):
            if k ^ 1 < len(nodes):
                own.append(nodes[k ^ 1])
        where = [k // 2 for k in where]
        nodes = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def test_digest_of_values(spark):
    row = spark.range(1).select(merkle.digest_of(F.lit(12), F.lit(None), F.lit("é:"), F.lit("")).alias("d")).first()
    assert row.d == h("2:12", "-", "3:é:", "0:")


@pytest.mark.parametrize("width", [2, 4, 4096])
def test_proofs_equal_those_of_whole_trees(spark, width):
    langs = {None: 9, "": 1, "de": 5, "en": 33, "Zz": 2, "é": 16}
    rows = [(None if lang == "en" and k == 3 else 2**60 + k * 7 % 64, lang, f"{lang} {k}") for lang, n in langs.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, tree string").repartition(3)
    changed = F.when(F.col("doc_id") % 3 == 0, merkle.digest_of(F.lit("changed")))
    got = merkle.prove_rows(docs, "doc_id", "lang", merkle.digest_of(F.col("tree")), changed, width)
    got = {r.leaf: r for r in got.withColumn("proof", merkle.siblings_of(F.col("path"))).collect()}
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    by_lang = {lang: sorted([r for r in rows if r[1] == lang], key=lambda r: (r[0] is not None, r[0])) for lang in order}
    trees = {lang: tree([h(f"{len(r[2].encode())}:{r[2]}") for r in by_lang[lang]]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang, up in zip(order, above):
        for (doc_id, _, text), siblings in zip(by_lang[lang], trees[lang][1]):
            row = got[h(f"{len(text.encode())}:{text}")]
            assert (row.doc_id, row.subroot, row.root, row.proof) == (doc_id, trees[lang][0], root, "".join(siblings + up))
            assert (row.folded_root == root) == (doc_id is None or doc_id % 3 != 0)


def test_repeated_rows_and_no_rows(odd_docs, odd_texts):
    leaf = merkle.digest_of(F.col("doc_id"), F.col("text"))
    rows = merkle.prove_rows(odd_docs, "doc_id", "lang", leaf, width=8).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_texts)
    assert len({r.root for r in rows}) == 1 and all(r.folded_root == r.root for r in rows)
    assert merkle.prove_rows(odd_docs.limit(0), "doc_id", "lang", leaf).count() == 0


def test_every_shard_has_the_mixture(spark):
    sizes = {"hot": 1500, "warm": 400, None: 90, "rare": 3}
    docs = spark.createDataFrame([(k, s) for s, n in sizes.items() for k in range(n)], "doc_id long, source string")
    rows = interleave.interleave(docs.repartition(5), 16).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {124, 125}
    assert all(abs(mixture[shard, s] - n / 16) <= len(sizes) + 2 for shard in range(16) for s, n in sizes.items())
    first = sorted(r.doc_id for r in rows if r.shard == 0 and r.source == "hot")
    assert first != list(range(len(first)))  # shuffled
    again = interleave.interleave(docs.repartition(2), 16).collect()
    assert sorted((r.source or "", r.doc_id, r.slot, r.shard) for r in again) == sorted((r.source or "", r.doc_id, r.slot, r.shard) for r in rows)


def test_mixture_of_odd_rows(odd_docs, odd_texts):
    renamed = odd_docs.withColumnRenamed("found", "rank").withColumnRenamed("score", "shard")
    rows = interleave.interleave(renamed, 3)
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "label", "rank", "shard", "slot"]
    rows = rows.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(odd_texts)
    assert max(Counter(r.shard for r in rows).values()) - min(Counter(r.shard for r in rows).values()) <= 1
    assert interleave.interleave(odd_docs.limit(0)).count() == 0
