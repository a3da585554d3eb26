"""Property tests: Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workpulse.functions import exact_mean, r2, seconds_of_day, status_class, title_words

WS = " \t\n\x0b\f\r"


def py_title(text):
    if text is None:
        return None
    stripped = text.strip(WS)
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), stripped)


def py_seconds(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = re.fullmatch(r"(\d{1,2}):(\d{2})\s*([AaPp][Mm])", t)
    if m:
        h, mi = int(m.group(1)), int(m.group(2))
        if 1 <= h <= 12 and mi <= 59:
            return float((h % 12 + (12 if m.group(3).upper() == "PM" else 0)) * 3600 + mi * 60)
        return None
    m = re.fullmatch(r"(\d{2}):(\d{2}):(\d{2})(\.\d+)?", t)
    if m:
        h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3))
        if h <= 23 and mi <= 59 and s <= 59:
            return h * 3600 + mi * 60 + s + (float(m.group(4)) if m.group(4) else 0.0)
    return None


def py_status_class(status):
    s = (status or "").lower()
    if any(w in s for w in ("complet", "done", "finish", "closed")):
        return "completed"
    if any(w in s for w in ("progress", "ongoing", "working", "active", "started")):
        return "in_progress"
    return "pending"


letters = st.sampled_from(list("abcXYZéÉß' -\t") + ["o'neil", "MARY-jane", "  ", "ǅ"])
names = st.one_of(st.none(), st.lists(letters, max_size=8).map("".join))
clock_texts = st.one_of(
    st.none(),
    st.builds(lambda h, m, p: f"{h:02d}:{m:02d} {p}", st.integers(0, 13), st.integers(0, 61), st.sampled_from(["AM", "pm", "Pm"])),
    st.builds(lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}", st.integers(0, 24), st.integers(0, 60), st.integers(0, 60)),
    st.builds(lambda h, m, s, f: f" {h:02d}:{m:02d}:{s:02d}.{f}", st.integers(0, 23), st.integers(0, 59),
              st.integers(0, 59), st.integers(0, 999999)),
    st.text(alphabet="0123456789:APM .", max_size=10))
statuses = st.one_of(st.none(), st.sampled_from(["Completed", "Not Started", "Incomplete", "In Progress",
                                                  "ONGOING", "Blocked", "", "closed!", "re-started"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(names, min_size=1, max_size=40))
def test_title_words_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.y for r in df.select(title_words("x").alias("y")).collect()]
    assert got == [py_title(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(clock_texts, min_size=1, max_size=40))
def test_seconds_of_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.y for r in df.select(seconds_of_day("x").alias("y")).collect()]
    want = [py_seconds(v) for v in values]
    assert [None if g is None else round(g, 6) for g in got] == [None if w is None else round(w, 6) for w in want]


@settings(max_examples=5, deadline=None)
@given(st.lists(statuses, min_size=1, max_size=30))
def test_status_class_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r.y for r in df.select(status_class("x").alias("y")).collect()] == [py_status_class(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 12500).map(lambda x: x / 100), min_size=1, max_size=60), st.integers(1, 9))
def test_exact_mean_does_not_depend_on_partitioning(spark, scores, parts):
    df = spark.createDataFrame([(1, s) for s in scores], "k int, p double")
    one = df.coalesce(1).groupBy("k").agg(r2(exact_mean("p")).alias("m")).first().m
    many = df.repartition(parts).groupBy("k").agg(r2(exact_mean("p")).alias("m")).first().m
    exact = sum(round(s * 100) for s in scores)
    assert one == many
    assert abs(one - round(exact / len(scores)) / 100) <= 0.0100001
