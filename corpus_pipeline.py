"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
benchmark passages are cut out, personal identifiers are replaced by their
kinds, and what is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm import decontamination, identifiers, near_duplicates, packing, toxicity
from workpulse.llm.storage import stored
from workpulse.llm.tokens import default_tokenizer

MOST_TOXIC = 0.7


def _carried(docs: DataFrame) -> DataFrame:
    """doc_id and text with the whole row in one column, so that no column of ``docs`` meets one that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(c) for c in docs.columns]).alias("row"))


def _restored(docs: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The rows that :func:`_carried` took along, with a new text and its length if ``text`` is given."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the limit; the labels in ``folder`` teach the model.

    A null or empty text has the toxicity of no words and stays.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = toxicity.score_toxicity(_carried(docs), model).where(F.col("toxicity") < MOST_TOXIC)
    return _restored(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least doc_id.

    Of repeated rows one stays; texts without a word are no duplicates of each other.
    """
    return near_duplicates.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of the benchmark in ``folder``; those that are nothing else go.

    A null text stays null.
    """
    found = decontamination.find_contamination(_carried(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    left = found.where((F.col("found.n_hit") == 0) | (F.col("found.n_hit") < F.col("found.n_words")))
    return _restored(left, docs.columns, F.coalesce("found.kept_text", "text"))


def replace_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal identifiers replaced by their kinds; none goes, and a null text stays null."""
    return _restored(identifiers.redact_identifiers(_carried(docs)), docs.columns, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2048 ids: a row for each piece of a document; a null text is an empty one."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal identifiers", replace_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in ``folder`` through all stages; each writes what the next one reads."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
