"""Searchable staff profiles and question answering, as batch table jobs.

Documents are ``(doc_id, text)`` rows.  Tokens are lower-cased runs of
non-white-space, punctuation kept.  Vectors are L2-normalized term counts
(no IDF).  Search goes through postings with a bound per block, see
:mod:`workpulse.operators.postings`.  Employee links and intent rules
are substring tests run through the n-gram containment join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import name_key, strip_ws
from ..session import shared_dir
from .postings import Postings, best_documents, build_postings
from .ranking import positions
from .textmatch import containment_pairs

# Unicode white space, as Java's UNICODE_CHARACTER_CLASS defines it.
TOKEN_SPLIT = r"(?U)\s+"

# A question must contain one of these to be answered at all.
GATE_KEYWORDS = ["performance", "attendance", "ratio", "accuracy", "check-in", "checked-in", "checkins",
                 "check-ins", "checked in", "work mode", "wfh", "wfo", "leave", "status", "dashboard",
                 "employee", "in office", "working from home", "absent"]

# Intent rules, tried in this order after the named-employee test.
INTENT_RULES = [
    ("leave", ["leave today", "on leave", "who is on leave"]),
    ("checked_in", ["checked-in today", "who checked-in", "checked in today", "today check-ins",
                    "today checkins", "check-ins today"]),
    ("ratio", ["attendance ratio", "attendance today", "attendance of today", "today attendance",
               "attendance for today", "ratio", "accuracy"]),
    ("wfh", ["working from home", "wfh"]),
    ("wfo", ["in office", "wfo", "work from office"]),
    ("absent", ["absent"]),
]
DAILY_INTENTS = ("leave", "checked_in", "ratio", "wfh", "wfo", "absent")
CLARIFY_ANSWER = ("I can answer questions about employees, attendance, check-ins, work modes and "
                  "performance. Could you rephrase your question?")


def tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, term) per token occurrence; empty tokens dropped."""
    return (docs.select(id_col, F.explode(F.split(F.lower(F.col(text_col)), TOKEN_SPLIT)).alias("term"))
            .where(F.length("term") > 0))


def build_vocabulary(docs: DataFrame) -> DataFrame:
    """Distinct tokens with a 0-based index in code-point order."""
    terms = tokens(docs).select("term").distinct()
    ranked = positions(terms, [], [F.col("term").asc()], name="term_index")
    return ranked.select("term", (F.col("term_index") - 1).alias("term_index"))


def _normalized(counts: DataFrame, key: str) -> DataFrame:
    norm = F.sqrt(F.sum(F.col("count") * F.col("count")).over(Window.partitionBy(key)))
    return counts.withColumn("weight", F.col("count") / norm)


def term_vectors(docs: DataFrame) -> DataFrame:
    """(doc_id, term, count, weight) with unit length per document."""
    counts = tokens(docs).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("count"))
    return _normalized(counts, "doc_id").select("doc_id", "term", "count", "weight")


def question_vectors(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(question, term, weight) for known terms of each distinct question."""
    known = (tokens(questions, "question", "question").join(vocabulary.select("term"), "term", "left_semi"))
    counts = known.groupBy("question", "term").agg(F.count(F.lit(1)).alias("count"))
    return _normalized(counts, "question").select("question", "term", F.col("weight").alias("qw"))


def search_documents(questions: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """For each distinct question, the k documents with the highest cosine
    score; ties and zero scores by document order (``ord``).

    ``docs`` has doc_id, text and ord.  Zero-score documents fill spare
    places: the k first documents in order are the only zero-score
    candidates any question can need, so they are the padding.
    """
    # The postings are read in several steps; what they are made of is computed once.
    shared_dir(docs.sparkSession)
    vectors = term_vectors(docs).checkpoint()
    postings = build_postings(vectors, docs, k)
    return search_postings(questions, postings, docs, k)


def search_postings(questions: DataFrame, postings: Postings, docs: DataFrame, k: int) -> DataFrame:
    """:func:`search_documents` over postings that are there already."""
    asked = question_vectors(questions, postings.blocks.select("term").distinct())
    found = best_documents(asked, postings, k).select("question", "doc_id", "ord", F.col("score").cast("double").alias("score"))
    # Bounded padding: at most k documents per question.
    first_docs = docs.select("doc_id", "ord").orderBy("ord").limit(int(k))
    padding = questions.select("question").distinct().crossJoin(first_docs).withColumn("score", F.lit(0.0))
    best = found.unionByName(padding).groupBy("question", "doc_id", "ord").agg(F.max("score").alias("score"))
    order = Window.partitionBy("question").orderBy(F.col("score").desc(), F.col("ord"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k)).select(
        "question", "rank", "doc_id", "score")


def user_questions(chat_log: DataFrame) -> DataFrame:
    """Distinct user-turn texts (repeated logging collapses)."""
    return chat_log.where(F.col("role") == "user").select(F.col("content").alias("question")).distinct()


def employee_aliases(roster: DataFrame) -> DataFrame:
    """(emp_id, position, tier, alias): lower-cased ID (1), trimmed lower-cased
    name (2) and lower-cased name words longer than 2 characters (3)."""
    words = F.filter(F.split(F.lower(F.col("name")), TOKEN_SPLIT), lambda w: F.length(w) > 2)
    return (roster.select("emp_id", "position", F.inline(F.array(
        F.struct(F.lit(1).alias("tier"), F.array(F.lower("emp_id")).alias("aliases")),
        F.struct(F.lit(2).alias("tier"), F.array(name_key("name")).alias("aliases")),
        F.struct(F.lit(3).alias("tier"), F.coalesce(words, F.array().cast("array<string>")).alias("aliases")))))
        .select("emp_id", "position", "tier", F.explode("aliases").alias("alias"))
        .where(F.col("alias").isNotNull() & (F.length("alias") > 0)).distinct())


def link_employees(questions: DataFrame, roster: DataFrame) -> DataFrame:
    """The employee each question names: best tier, then roster order.

    Of the employees who share an alias only the first can be the answer, so a
    question is paired with aliases, however many employees have them.
    """
    aliases = employee_aliases(roster).groupBy("alias").agg(F.min(F.struct("tier", "position", "emp_id")).alias("who"))
    q = questions.select("question", F.lower("question").alias("q"))
    pairs = containment_pairs(q, ["question"], "q", aliases, ["who"], "alias")
    best = pairs.groupBy("question").agg(F.min("who").alias("who"))
    return best.select("question", F.col("who.emp_id").alias("emp_id"), F.col("who.tier").alias("tier"))


def _contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def classify_questions(questions: DataFrame, roster: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Intent per question: clarify (no gate keyword), employee (names
    someone), then the first matching keyword rule, else search.

    ``links`` may pass in an already computed :func:`link_employees`.
    """
    links = (links if links is not None else link_employees(questions, roster)).select(
        "question", F.lit(True).alias("named"))
    q = F.lower(strip_ws("question"))
    intent = F.when(~_contains_any(q, GATE_KEYWORDS), F.lit("clarify")).when(
        F.coalesce(F.col("named"), F.lit(False)), F.lit("employee"))
    for name, words in INTENT_RULES:
        intent = intent.when(_contains_any(q, words), F.lit(name))
    return questions.join(links, "question", "left").select("question", intent.otherwise(F.lit("search"))
                                                             .alias("intent"))
