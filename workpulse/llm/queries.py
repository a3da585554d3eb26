"""Ready-made runs of the corpus operators over the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import decontamination, hosts, identifiers, interleave, language, near_duplicates, packing, quality, repeats, token_shards, toxicity
from .tokens import default_tokenizer

#: Which pages of which hosts to take, with those of their subdomains.
URL_RULES = [
    hosts.Rule("allow", "org", "/"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids; a row and a checksum per piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token shards, then read back by key; a row and a checksum per document."""
    path = fresh_dir(spark, "llm", "token-shards")
    token_shards.write_shards(_table(spark, folder, "documents"), path, default_tokenizer())
    return token_shards.describe_documents(spark, path)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items, ten words at a time."""
    found = decontamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                               _table(spark, folder, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def _part(parts: int) -> Column:
    """The part that a document falls into by its doc_id, from 0 on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(_part(3) != 1))
    return toxicity.score_toxicity(docs, model, "score").select(
        "doc_id", (_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(_part(4) != 2))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The personal identifiers in every document: numbers by kind and places."""
    found = identifiers.find_identifiers(_table(spark, folder, "documents"))

    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(identifiers.KINDS)]
    return found.select("doc_id", *counts, F.sha2(identifiers.describe(F.col("base")), 256).alias("base_sha256"),
                        identifiers.describe(F.col("spans")).alias("spans"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents share, and which copies to remove."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return hosts.judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, each of 16 shards with the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave.interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                              F.lit(None).cast("int").alias("grown_shard"))
