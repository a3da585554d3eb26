"""Near-duplicate documents by a similarity join on word n-grams.

Documents are sets of five-word runs.  MinHash signatures, cut into bands, find
the candidates; every candidate pair is then verified on the full sets.  Sets
that are equal stand for each other, so copies cost nothing, and verification
counts links inside the task, so that no pairs are written however many near
copies a group has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .words import Spans, find_words, mix, shingles, text_blocks


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with probability ``recall``.

    Among those within ``max_hashes``, the most rows, so the fewest false candidates.
    """
    fits = [(1, 1)]
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= max_hashes:
            fits.append((bands, rows))
    return fits[-1]


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key, set_key (hash of the n-gram set) and bands (a hash of each); null without a word."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found = find_words(block)
                grams, row = shingles(found, Spans(block).hash(found.start, found.end), words)
                order = np.lexsort((grams, row))
                grams, row = grams[order], row[order]
                new = np.ones(len(grams), bool)
                new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
                grams, row = grams[new], row[new]
                n = block.last - block.first
                keys, hashes = np.zeros(n, np.int64), np.zeros((n, bands), np.int64)
                with_words = np.unique(row)
                if len(grams):
                    starts = np.searchsorted(row, with_words)
                    keys[with_words] = mix(np.add.reduceat(mix(grams), starts)).view(np.int64)
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    least = np.empty((bands * rows, len(starts)), np.uint64)
                    for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
                        least[k] = np.minimum.reduceat(short * factor + shift, starts)
                    for band in range(bands):
                        value = np.full(len(starts), band, np.uint64)
                        for k in range(band * rows, (band + 1) * rows):
                            value = mix(value ^ least[k])
                        hashes[with_words, band] = value.view(np.int64)
                none = np.ones(n, bool)
                none[with_words] = False
                lists = pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32),
                                                 pa.array(hashes.ravel()))
                part = batch.slice(block.first, n)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(keys, mask=none), lists],
                                                 ["doc_id", "text_key", "set_key", "bands"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(sign, "doc_id long, text_key long, set_key long, bands array<long>"))


def link_sets(keys: np.ndarray, copies: np.ndarray, texts: list[str], left: np.ndarray, right: np.ndarray,
              words: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the texts of ``left`` and those of ``right`` that are similar enough.

    Returns for each text the documents that it has links to, and the key of
    its component within the task.  A text in both sides is never linked to
    itself.
    """
    n = len(keys)
    sets = []
    for block in text_blocks(pa.array(texts, pa.string())):
        found = find_words(block)
        grams, row = shingles(found, Spans(block).hash(found.start, found.end), words)
        cuts = np.searchsorted(row, np.arange(1, block.last - block.first))
        sets += [np.unique(part) for part in np.split(grams, cuts)]
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(n), sizes)
    distinct, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    member, column = member[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    a, b = np.flatnonzero(left), np.flatnonzero(right)
    shared = np.zeros((len(a), len(b)), np.float32)
    step = 4096
    for k in range(0, int((uses > 1).sum()), step):
        inside = slice(*np.searchsorted(column, [k, k + step]))
        has = np.zeros((n, step), np.float32)
        has[member[inside], column[inside] - k] = 1
        shared += has[a] @ has[b].T
    linked = shared >= similarity * (sizes[a][:, None] + sizes[b][None, :] - shared) - 1e-3
    linked &= a[:, None] != b[None, :]
    links = np.zeros(n, np.int64)
    links[a] += linked @ copies[b]
    if not np.array_equal(a, b):
        links[b] += linked.T @ copies[a]
    root, changed = np.arange(n), True
    while changed:
        before = root.copy()
        np.minimum.at(root, a, np.where(linked, root[b][None, :], n).min(axis=1, initial=n))
        np.minimum.at(root, b, np.where(linked, root[a][:, None], n).min(axis=0, initial=n))
        changed = not np.array_equal(before, root)
    return links, keys[root]


def duplicate_texts(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.9995,
                    max_hashes: int = 160, block_texts: int = 1000) -> DataFrame:
    """Each row of ``docs`` with its class: doc_id, text_key, class_id, n_links and first.

    text_key is a hash of the text.  ``first`` marks the text that stands for its
    class, the one with the least doc_id; texts without a doc_id come last.  The
    rest is as in near_duplicates.

    ``recall`` is the share of the pairs just at the limit that the bands must
    find.  Candidate groups of more than ``block_texts`` different texts are
    verified in pairs of blocks.
    """
    bands, rows = choose_bands(similarity, recall, max_hashes)
    signed = stored(signatures(docs, words, bands, rows), "signatures")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = stored(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(place).alias("sample"), F.count(F.lit(1)).alias("copies")), "sets")
    sampled = signed.join(sets.select(F.col("set_key"), "sample"), "set_key").where(
        place.eqNullSafe(F.col("sample")))
    placed = sampled.select("set_key", F.explode("bands").alias("band"))
    buckets = placed.groupBy("band").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).where("least <> most")
    candidates = components(placed.join(buckets, "band").select(F.col("set_key").alias("a"), F.col("least").alias("b")))

    groups = candidates.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block_texts).cast("int").alias("blocks"))
    members = (candidates.join(groups, "root").join(sets, F.col("node") == F.col("set_key"))
               .select("root", "blocks", "set_key", "copies", F.col("sample.doc_id").alias("at_doc"),
                       F.col("sample.text_key").alias("at_text")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    on = F.col("doc_id").eqNullSafe(F.col("at_doc")) & (F.xxhash64("text") == F.col("at_text"))
    own = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    tasks = (texts.join(members, on).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                     "set_key", "copies", "text"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key")
        own = group["own"].to_numpy()
        links, part = link_sets(group["set_key"].to_numpy(), group["copies"].to_numpy(), group["text"].tolist(),
                                own == group["i"].iloc[0], own == group["j"].iloc[0], words, similarity)
        return pd.DataFrame({"set_key": group["set_key"], "links": links, "part": part})

    verified = stored(tasks.groupBy("root", "i", "j").applyInPandas(verify, "set_key long, links long, part long"),
                      "verified")
    roots = components(verified.select(F.col("set_key").alias("a"), F.col("part").alias("b")))
    links = verified.groupBy("set_key").agg(F.sum("links").alias("links"))
    known = (sets.join(links, "set_key", "left").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("root", F.coalesce("root", "set_key")))
    least = known.groupBy("root").agg(F.min("sample").alias("least"))
    classes = known.join(least, "root").select(
        "set_key", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key", "set_key").join(classes, "set_key", "left").select(
        "doc_id", "text_key", F.coalesce("least.doc_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), place.eqNullSafe(F.col("least")).alias("first"))


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Classes of near-duplicate documents: (doc_id, class_id, n_links) for each row of ``docs`` (doc_id, text).

    Words are runs of letters and digits, ASCII letters in any case.  Two
    documents are linked if the sets of their runs of ``words`` words have a
    Jaccard similarity of at least ``similarity``; a shorter text is one run.
    A class holds what links connect; class_id is its least doc_id, n_links
    counts the documents that a document is linked to.  Null texts and texts
    without a word have no links and are classes of their own.  Rows that
    repeat a doc_id are linked like others.  Other columns are not read.
    ``options`` are those of duplicate_texts.
    """
    return duplicate_texts(docs, **options).select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near duplicates: one row of each class stays, that of the text with the least doc_id.

    Texts are told apart by doc_id and content, so rows that share a doc_id
    are no duplicates for that.  Texts without links all stay.
    """
    linked = duplicate_texts(docs, **options).where("n_links > 0").groupBy(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).agg(F.max("first").alias("_first"))
    on = docs["doc_id"].eqNullSafe(linked["_doc"]) & (F.xxhash64(docs["text"]) == linked["_text"])
    marked = docs.join(linked, on, "left")
    once = marked.where("_first").dropDuplicates(["_doc", "_text"])
    return marked.where("_first is null").unionByName(once).drop("_doc", "_text", "_first")
