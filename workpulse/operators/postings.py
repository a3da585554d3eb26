"""Top-k search that skips documents which cannot reach the top.

A word that stands in every profile would pair every question with every
document.  So the occurrences of each term are kept in blocks of similar weight
and place, each with the highest weight in it, and a question is answered in two
steps.  First the best few documents of each of its terms are scored in full;
the k-th of them sets the mark.  Then only blocks are read whose weight, with
the most that the question's other terms could add, still reaches that mark.
Both steps are joins on keys, and the result is that of scoring everything.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How many documents a search of the index returns at most.
SEARCH_DEPTH = 10
#: Stored postings are split into this many parts by term, so a search reads only those of its words.
BUCKETS = 16
TERM = ["bucket", "term"]
#: Columns that name a block: the term, its weight class and the class of the documents' places.
BLOCK = [*TERM, "level", "reach"]


class Postings(NamedTuple):
    """entries: (doc_id, ord, bucket, term, weight, level, reach); blocks: (bucket, term, level, reach, most, first);
    heads: the best documents of each term."""

    entries: DataFrame
    blocks: DataFrame
    heads: DataFrame


class SearchIndex(NamedTuple):
    """What answers chat questions: postings over all documents, their order, and the answers about the day."""

    postings: Postings
    documents: DataFrame
    answers: DataFrame


def _bucket() -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int").alias("bucket")


def build_postings(vectors: DataFrame, docs: DataFrame, heads: int) -> Postings:
    """Postings of ``vectors`` (doc_id, term, weight) over ``docs`` (doc_id, ord).

    Weights of a block differ by a fifth at most, and its places by a factor of
    two, so a term has some hundred blocks however many documents use it.
    ``heads`` is the largest k that the postings serve.
    """
    entries = vectors.join(docs.select("doc_id", "ord"), "doc_id").select(
        "doc_id", "ord", _bucket(), "term", "weight", F.floor(F.log2("weight") * -4).cast("int").alias("level"),
        F.floor(F.log2(F.greatest("ord", F.lit(0)) + 1)).cast("int").alias("reach"))
    blocks = entries.groupBy(*BLOCK).agg(F.max("weight").alias("most"), F.min("ord").alias("first"))
    best = Window.partitionBy(*TERM).orderBy(F.desc("weight"), "ord")
    return Postings(entries, blocks, entries.withColumn("place", F.row_number().over(best)).where(F.col("place") <= heads))


def _product(weight: str) -> Column:
    """A term's share of a score, at a fixed scale: sums are exact, so equal scores stay equal."""
    return (F.col("qw") * F.col(weight)).cast("decimal(38,18)")


def _best(found: DataFrame, asked: DataFrame, postings: Postings, k: int) -> DataFrame:
    """The ``k`` best of the found (question, doc_id), scored in full."""
    scored = (found.distinct().join(asked, "question").join(postings.entries.select("doc_id", "ord", *TERM, "weight"), ["doc_id", *TERM])
              .groupBy("question", "doc_id", "ord").agg(F.sum(_product("weight")).alias("score")))
    order = Window.partitionBy("question").orderBy(F.desc("score"), "ord")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def candidates(asked: DataFrame, postings: Postings, k: int) -> DataFrame:
    """The pairs (question, doc_id) that can be among the ``k`` best of the question."""
    heads = asked.join(postings.heads.select(*TERM, "doc_id"), TERM).select("question", "doc_id")
    marks = _best(heads, asked, postings, k).where(F.col("rank") == k).select(
        "question", F.col("score").alias("mark"), F.col("ord").alias("mark_ord"))
    # A document is looked for by that of its terms which can add most; the others can add no more than ``rest``.
    most = postings.blocks.groupBy(*TERM).agg(F.max("most").alias("most"))
    later = Window.partitionBy("question").orderBy(F.desc("adds"), "term").rowsBetween(1, Window.unboundedFollowing)
    terms = (asked.join(most, TERM).withColumn("adds", _product("most")).drop("most")
             .withColumn("rest", F.coalesce(F.sum("adds").over(later), F.lit(0))).join(marks, "question", "left"))

    def reaches(weight: str, ord: str) -> Column:
        bound = _product(weight) + F.col("rest")
        return F.col("mark").isNull() | (bound > F.col("mark")) | ((bound == F.col("mark")) & (F.col(ord) <= F.col("mark_ord")))

    blocks = terms.join(postings.blocks, TERM).where(reaches("most", "first")).drop("most", "first")
    return blocks.join(postings.entries, BLOCK).where(reaches("weight", "ord")).select("question", "doc_id").distinct()


def best_documents(asked: DataFrame, postings: Postings, k: int) -> DataFrame:
    """(question, doc_id, ord, score, rank): the ``k`` best documents that share a term with the question.

    ``asked`` has question, term and the term's weight ``qw``.  Of equal scores
    the smaller ``ord`` comes first.
    """
    asked = asked.select("question", _bucket(), "term", "qw")
    return _best(candidates(asked, postings, k), asked, postings, k)
