"""Passages that documents share, by content-defined chunks.

A gear rolling hash runs over the bytes of each text.  A chunk begins at each
word where the hash is the least among the neighbouring words, so the cuts
depend on the nearby text alone, and text inserted before a passage doesn't
move them.  Chunks with the same digest are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import BYTE_CODES, Block, Spans, Words, find_words, text_blocks

#: The gear hash spans 2**GEAR_STEPS bytes.
GEAR_STEPS = 4


def gear_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """At each byte the sum of the last bytes' random numbers, each shifted by its distance.

    Bytes before the text's start, one of ``starts``, don't count.
    """
    rolled = (BYTE_CODES[data] >> np.uint64(32)).astype(np.uint32)
    for k in range(GEAR_STEPS):
        width = 1 << k
        earlier = rolled[:-width] << np.uint32(width)
        first = (starts[:, None] + np.arange(width)).ravel() - width
        earlier[first[(first >= 0) & (first < len(earlier))]] = 0
        rolled[width:] += earlier
    return rolled


def chunk_starts(block: Block, words: Words, reach: int) -> np.ndarray:
    """The words at which chunks begin: each text's first, and those whose hash is least within ``reach`` words."""
    hashes = gear_hashes(block.data, block.offsets)[words.end - 1]
    cut = np.ones(len(hashes), bool)
    for k in range(1, reach + 1):
        near = words.row[k:] == words.row[:-k]
        cut[k:] &= ~near | (hashes[k:] < hashes[:-k])
        cut[:-k] &= ~near | (hashes[:-k] <= hashes[k:])
    cut[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(cut)


def chunks(docs: DataFrame, reach: int) -> DataFrame:
    """digest, doc_id, n (place in the text), start and end (code points) and words of each chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                words = find_words(block)
                if not len(words.start):
                    continue
                first = chunk_starts(block, words, reach)
                last = np.append(first[1:], len(words.start)) - 1
                row = words.row[first]
                letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                base = letters[block.offsets[row]]
                start, end = words.start[first], words.end[last]
                columns = {"digest": Spans(block).hash(start, end).view(np.int64), "doc_id": ids[block.first + row],
                           "n": np.arange(len(row)) - np.searchsorted(row, row), "start": letters[start] - base,
                           "end": letters[end] - base, "words": last - first + 1}
                yield pa.RecordBatch.from_pydict({
                    name: pa.array(x.astype(np.int64 if name in ("digest", "doc_id") else np.int32))
                    for name, x in columns.items()})

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "digest long, doc_id long, n int, start int, end int, words int")


def repeated_passages(docs: DataFrame, least_words: int = 34, reach: int = 3) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that stand in other documents too.

    One row per passage: doc_id, start and end (code points, the end excluded),
    n_words, first_doc_id (the least doc_id that has the passage) and removed
    (false in that document).  Neighbouring copied chunks make one stretch.  The
    words at a passage's ends that lie in chunks with other text are not part of
    it: with ``reach`` words between cuts at least, up to three times as many at
    either end.  So a stretch counts if a passage of ``least_words`` words can be
    behind it; of such passages nine in ten are found, of those with ten words
    more nearly all.  ASCII letters count
    in any case.  Rows without a doc_id or a word have no passages, and rows that
    share a doc_id are one document.  Other columns are not read.
    """
    cut = stored(chunks(docs, reach), "chunks")
    shared = (cut.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
              .where("first_doc_id <> last").drop("last"))
    copied = cut.join(shared, "digest").withColumn("removed", F.col("first_doc_id") != F.col("doc_id"))
    doc = Window.partitionBy("doc_id")
    copied = copied.withColumn("stretch", F.col("n") - F.dense_rank().over(doc.orderBy("n")))
    copied = copied.withColumn("total", F.sum("words").over(Window.partitionBy("doc_id", "stretch")))
    copied = copied.where(F.col("total") >= least_words - 6 * reach).withColumn("part", F.col("n") - F.dense_rank().over(
        Window.partitionBy("doc_id", "stretch", "removed").orderBy("n")))
    return copied.groupBy("doc_id", "stretch", "removed", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id")).select(
        "doc_id", "start", "end", "n_words", "first_doc_id", "removed")
