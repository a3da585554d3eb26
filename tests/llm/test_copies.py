"""Near duplicates, shared passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from made_up import prose

from workpulse.llm import decontamination, near_duplicates, repeats

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def changed(text, seed, share):
    draw = random.Random(seed)
    return " ".join("new" + str(draw.random())[2:6] if draw.random() < share else w for w in text.split())


def test_near_duplicates_equal_brute_force(spark, odd_docs, odd_texts, monkeypatch):
    base = prose(900, 120)
    rows = odd_texts + [(100 + k, changed(base, k, 0.02)) for k in range(40)] + [(200, base.upper()), (201, base)]
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(rows))), Counter()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update([a, b])
                root[find(a)] = find(b)
    members = {}
    for k, (i, _) in enumerate(rows):
        members.setdefault(find(k), []).append(i)
    least = {r: min((i for i in m if i is not None), default=None) for r, m in members.items()}
    want = Counter((i, least[find(k)], links[k]) for k, (i, _) in enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for size in (1000, 7):  # in one block, and in pairs of blocks
        got = near_duplicates.near_duplicates(docs, block_texts=size).collect()
        assert Counter(map(tuple, got)) == want


def test_one_of_each_group_stays(odd_docs, odd_texts):
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = [(r.doc_id, r.text) for r in kept.select("doc_id", "text").collect()]
    ids = Counter(i for i, _ in rows)
    assert sorted(t for i, t in rows if i == 6) == sorted([prose(3, 60), prose(4, 50)])
    assert ids[4] == 1 and ids[5] == 0 and ids[7] == 1 and ids[8] == 0
    assert ids[1] == ids[2] == ids[3] == 1 and ids[None] == 2
    assert near_duplicates.keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_shared_ids_lose_no_text(spark):
    copied, near = prose(1, 60), prose(2, 200)
    rows = [(1, copied), (6, copied), (6, prose(3, 60)), (6, prose(4, 60)), (7, near), (7, near + " more"), (None, near)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ids = Counter(r.doc_id for r in kept)
    assert ids == {1: 1, 6: 2, 7: 1} and {r.text for r in kept} >= {copied, prose(3, 60), prose(4, 60)}


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8**rows)**bands >= 0.999


def test_shared_passages_are_found_and_others_are_not(spark, odd_docs):
    passages = [prose(5000 + k, 60) for k in range(100)]
    rows = [(2 * k + side, f"{prose(7000 + 2 * k + side, 90)} {p} {prose(9000 + 2 * k + side, 40)}")
            for k, p in enumerate(passages) for side in (0, 1)]
    clean = [(1000 + k, prose(20_000 + k, 150)) for k in range(100)]
    found = repeats.repeated_passages(spark.createDataFrame(rows + clean, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert len({r.doc_id for r in found}) >= 196 and max(r.doc_id for r in found) < 1000
    assert all(texts[r.doc_id][r.start:r.end] in texts[r.doc_id ^ 1] for r in found)
    assert all(r.removed == (r.doc_id % 2 == 1) and r.first_doc_id == r.doc_id // 2 * 2 for r in found)
    odd = repeats.repeated_passages(odd_docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in odd} == {(4, 4), (5, 4)}
    assert repeats.repeated_passages(odd_docs.limit(0)).count() == 0


def test_recall_from_the_least_length_on(spark):
    found = {}
    for n in (34, 44):
        rows = [(2 * k + side, f"{prose(10**6 + 2 * k + side, 60)} {prose(n * 10**5 + k, n)} {prose(10**7 + 2 * k + side, 60)}")
                for k in range(600) for side in (0, 1)]
        passages = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
        found[n] = passages.select("doc_id").distinct().count() / len(rows)
    assert found[34] >= 0.9 and found[44] >= 0.98


def test_row_order_changes_no_passage(spark):
    shared = [prose(600 + k, 18) for k in range(60)]
    rows = [(2 * k + side, p + " " + prose(800 + 2 * k + side, 20)) for k, p in enumerate(shared) for side in (0, 1)]
    found = []
    for order in (rows, rows[::-1], sorted(rows, key=lambda r: r[1])):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        found.append(sorted(map(tuple, repeats.repeated_passages(docs).collect())))
    assert found[0] and found[0] == found[1] == found[2]


def test_contamination_equals_brute_force(spark, odd_docs, odd_texts):
    items = [(1, prose(40, 25)), (2, "word"), (3, None), (4, ""), (5, odd_texts[3][1][500:900]), (6, prose(40, 25)), (None, "sola")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    want = Counter()
    for _, text in odd_texts:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[len(w), len(hit), tuple(sorted(found))] += 1
    for size in (100, 2):
        got = decontamination.find_contamination(odd_docs, benchmark, block_items=size)
        assert Counter((r.found.n_words, r.found.n_hit, tuple(r.found["items"])) for r in got.collect()) == want
        kept = decontamination.find_contamination(
            got.where("found.n_hit > 0").selectExpr("doc_id", "found.kept_text text"), benchmark)
        assert kept.where("found.n_hit > 0").count() == 0
    none = decontamination.find_contamination(odd_docs, benchmark.limit(0)).where("found.n_hit > 0")
    assert none.count() == 0
