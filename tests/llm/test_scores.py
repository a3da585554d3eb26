"""Toxicity, language, quality rules, identifiers and URL verdicts."""

from __future__ import annotations

import random
import re

import numpy as np
from made_up import prose
from pyspark.sql import functions as F

from workpulse.llm import hosts, identifiers, language, quality, toxicity

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_toxicity_on_held_out_texts(spark, odd_docs):
    # "grobian" stands for an insult; a third of the toxic texts have no label.
    rows = [(k, prose(k, 60) + (" grobian" * 3 if k % 4 == 0 else "")) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400) if k % 3], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 == 0) for k in range(400, 600))
    odd = toxicity.score_toxicity(odd_docs, model, "score")
    assert odd.where("score between 0 and 1").count() == odd_docs.count()
    confirmed = toxicity.fit_toxicity(docs, labels.where("toxic = 1"), prior=0.25)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, confirmed).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 == 0) for k in range(400, 600))
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("toxicity > 0.5").count() == 0


def test_stretches_of_long_texts_change_nothing():
    draw = np.random.default_rng(1)
    first = np.cumsum([0, 3, language.STRETCH, language.STRETCH + 1, 0, 1000, 1])
    scores, changes = 3 * draw.normal(size=(first[-1], 6)), 2 * draw.normal(size=(6, 6))
    whole = language.forward_backward(scores, changes, first, pairs=np.zeros((6, 6)))
    assert np.allclose(language.forward_backward(scores, changes, first), whole, atol=1e-12)


def test_language_of_words_and_texts(spark, odd_docs):
    ends = {"aa": "ung", "bb": "cion"}
    rows = [(k, " ".join(w + ends[x] for w in prose(k, 40).split()), x) for k in range(200) for x in ends]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"))
    got = language.identify_languages(docs.where("doc_id >= 100"), model)
    assert got.where("language.name <> lang").count() == 0
    mixed = spark.createDataFrame([(rows[300][1] + " " + rows[301][1],)], "text string")
    shares = language.identify_languages(mixed, model).first().language.words
    assert all(abs(n - 40) < 3 for n in shares)
    odd = language.identify_languages(odd_docs, model).where("text is null or trim(text) = ''").select("language.name")
    assert {r.name for r in odd.collect()} == {"und"}
    assert language.fit_languages(docs.limit(0)).languages == []


def test_quality_statistics_and_outliers(spark, odd_docs):
    rows = [(k, prose(k, 60), "en", "s") for k in range(200)]
    rows += [(300, re.sub(" ", "### ", prose(1, 60)), "en", "s"), (301, "few words", "en", "s"),
             (302, (prose(5, 12) + "\n") * 5, None, None), (303, None, "en", "s")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k, r in got.items() if not r.kept and k < 300] == []
    assert not got[300].kept and not got[300].base_failed and got[300].n_symbols == 177
    assert got[301].base_failed and got[303].base_failed
    assert (got[302].n_words, got[302].n_dup_lines, got[302].n_repeat_words) == (60, 4, 60)
    assert quality.judge_quality(odd_docs).count() == odd_docs.count()
    assert quality.judge_quality(odd_docs.limit(0)).count() == 0


def test_quality_of_small_sources_in_a_language_with_few_spaces(spark):
    def few_spaces(k):
        return re.sub("((?:[a-z]+ ){7}[a-z]+) ", lambda m: m[1].replace(" ", "") + " ", prose(k, 320) + " ")

    rows = [(k, prose(k, 60), "en", "s") for k in range(400)]
    rows += [(1000 + k, few_spaces(k), "ja", "large" if k < 100 else "small") for k in range(115)]
    rows += [(2000 + k, few_spaces(200 + k), "th", "small") for k in range(8)]
    rows += [(3000, re.sub(" ", "### ", few_spaces(1)), "ja", "small"), (3001, re.sub(" ", "### ", few_spaces(2)), "th", "small")]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {3000, 3001}


def test_fixed_patterns_equal_plain_ones(spark):
    # Made-up identifiers and noise from their characters.
    draw = random.Random(1)
    texts = ["a@b.c_d@e.f x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (366) 555-9807 4041894974608795", "a" * 40_000 + "@",
             "1." * 20_000, *["".join(draw.choice("a1.@+ -(9_") for _ in range(60)) for _ in range(1500)]]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", identifiers.base_spans(F.col("text")).alias("spans")).collect()
    for r in got:
        want = []
        for k, (kind, pattern) in enumerate(PATTERNS.items()):
            for m in re.finditer(pattern, texts[r.i]):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
                if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
                        "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((m.start(), k, m.end()))
        assert [tuple(s) for s in r.spans] == sorted(want), texts[r.i][:80]


def test_contexts_reveal_other_identifiers(spark, odd_docs):
    # Made-up numbers: most follow "call me", one of them in an unusual form.
    rows = [(k, f"{prose(k, 8)} call me +1 (366) 555-{1000 + k} {prose(k + 99, 5)}") for k in range(8)]
    rows += [(50, "please call me ext77-1234 today"), (51, "the year was long 20241234 ago"), (52, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r.doc_id: r.text for r in identifiers.redact_identifiers(docs).collect()}
    assert text[50] == "please call me [PHONE] today" and text[51] == rows[9][1] and text[52] is None
    assert all("call me [PHONE] " in text[k] for k in range(8))
    kept = identifiers.redact_identifiers(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_contexts_reveal_identifiers_with_few_digits(spark):
    # Made-up addresses and names.
    seeds = [(f"write to p{k}@mail.example.com now", f"logged from 10.0.0.{k} now") for k in range(12)]
    rows = [(k, f"{prose(k, 5)} {a} {b}") for k, (a, b) in enumerate(seeds)]
    others = {"write to": ["anna@intranet", "jane[at]mail.example", "jane_doe", "jsmith7"], "logged from": ["fe80::1", "dead::beef"]}
    kinds = {"write to": "[EMAIL]", "logged from": "[IP]"}
    cases = [(c, w) for c, found in others.items() for w in found]
    rows += [(100 + k, f"please {c} {w} today") for k, (c, w) in enumerate(cases)]
    rows += [(200, "please write to them today"), (201, "see part_2 of jane.doe today")]
    text = {r.doc_id: r.text for r in identifiers.redact_identifiers(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [text[100 + k] for k in range(len(cases))] == [f"please {c} {kinds[c]} today" for c, _ in cases]
    assert [text[200], text[201]] == [rows[-2][1], rows[-1][1]]


def test_distrust_reaches_far_hosts(spark):
    rows = [(k, f"http://h{k}.net/", f'<a href="//h{k + 1}.net/x">x</a>') for k in range(12)]
    rows += [(12, "http://h12.net/bad", ""), (13, "http://other.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = hosts.judge_urls(pages, [hosts.Rule("block", "h12.net", "/bad")])
    assert {r.page_id for r in got.where("verdict = 'block'").collect()} == set(range(13))


def test_rules_and_link_trust(spark):
    def link(*names):
        return "".join(f'<a href="http://{n}/x">x</a>' for n in names)

    rows = [(1, "http://Good.org/a?b", link("friend.net")), (2, "http://bad.com/de/1", None), (3, "http://friend.net/", ""),
            (4, "https://spam.net/p#q", link("bad.com", "bad.com")), (5, None, None), (6, "no address", ""),
            (7, "http://a.example.org/es/1", ""), (8, "http://unknown.net", ""), (8, "http://unknown.net", "")]
    rules = [hosts.Rule("allow", "org", "/"), hosts.Rule("block", "example.org", "/es/"), hosts.Rule("block", "com", "/de/")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [(1, "good.org", "/a", "org/", "allow"), (2, "bad.com", "/de/1", "com/de/", "block"),
                   (3, "friend.net", "/", None, "allow"), (4, "spam.net", "/p", None, "block"), (5, "", "", None, "allow"),
                   (6, "", "", None, "allow"), (7, "a.example.org", "/es/1", "example.org/es/", "block"),
                   *[(8, "unknown.net", "", None, "allow")] * 2]
    assert hosts.judge_urls(pages.limit(0), rules).count() == 0
