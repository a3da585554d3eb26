"""Finding and removing passages of benchmark items in documents.

Each shard of the documents gets an FM-index; the windows of all items are
searched in it at once by backward search, and their places are marked in the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fm_index import FMIndex
from .words import Block, Spans, Words, find_words, text_blocks

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("runs", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("kept_text", T.StringType())])


class Phrases:
    """The windows of a block of benchmark items.

    A window is ``window`` consecutive words of an item; an item of fewer
    words, but not none, is one window.
    """

    def __init__(self, items: list, texts: list[str | None], window: int):
        rows, owners = [], []
        self.items = [str(item) for item in items]
        for block in text_blocks(pa.array(texts, pa.string())):
            words = find_words(block)
            hashes = Spans(block).hash(words.start, words.end)
            for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                size = min(window, b - a)
                for start in range(a, b - size + 1) if size else ():
                    rows.append(np.concatenate([np.zeros(window - size, np.uint64), hashes[start:start + size]]))
                    owners.append(block.first + k)
        table = np.array(rows, np.uint64).reshape(len(rows), window)
        self.vocabulary = np.setdiff1d(table, [np.uint64(0)])
        numbers = np.where(table > 0, np.searchsorted(self.vocabulary, table) + 1, 0)
        self.windows, which = np.unique(numbers, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        order = np.argsort(which.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.first_owner = np.searchsorted(which.ravel()[order], np.arange(len(self.windows) + 1))


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for counts[0] numbers, then the same for the next."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def mark(words: Words, hashes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words lie in a window's occurrence, and the (text, item) pairs with one.

    Words that no item has end a stretch, and stretches shorter than the
    shortest window hold none, so the index leaves both out.
    """
    nothing = np.zeros(len(hashes), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.windows) or not len(hashes):
        return nothing
    number = np.searchsorted(phrases.vocabulary, hashes)
    number[number == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[number] == hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1] | (words.row[1:] != words.row[:-1])
    stretch = np.cumsum(begins)
    long_enough = np.bincount(stretch[known], minlength=stretch[-1] + 1) >= phrases.lengths.min()
    origin = np.flatnonzero(known & long_enough[stretch])
    if not len(origin):
        return nothing
    place = np.arange(len(origin)) + np.cumsum(begins[origin]) - 1  # a 0 goes before each later stretch
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = number[origin] + 1
    index = FMIndex(text)
    low, high = index.count(phrases.windows)
    counts = high - low
    at = np.searchsorted(place, index.locate(expand(low, counts)))
    window = np.repeat(np.arange(len(counts)), counts)
    start = origin[at]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + phrases.lengths[window], -1)
    owners = np.diff(phrases.first_owner)[window]
    item = phrases.owners[expand(phrases.first_owner[window], owners)]
    pairs = np.unique(np.repeat(words.row[start], owners) * len(phrases.items) + item)
    return np.cumsum(edges[:-1]) > 0, pairs // len(phrases.items), pairs % len(phrases.items)


def _found(block: Block, words: Words, hit: np.ndarray, k: int, items: set[str]) -> dict:
    """What is known of text ``k`` of a block; its kept text loses the hit words and what stands between them."""
    a, b = int(words.first[k]), int(words.first[k + 1])
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))).tolist()
    kept, at = [], block.offsets[k]
    for first, last in zip(runs[::2], runs[1::2], strict=True):
        kept.append(block.data[at:words.start[a + first]].tobytes())
        at = words.end[a + last - 1]
    kept.append(block.data[at:block.offsets[k + 1]].tobytes())
    return {"n_words": b - a, "n_hit": sum(runs[1::2]) - sum(runs[::2]), "runs": runs, "items": sorted(items),
            "kept_text": b"".join(kept).decode() if runs else None}


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 20_000) -> DataFrame:
    """``docs`` with a column ``found``: what each text shares with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and other non-ASCII characters, ASCII
    letters in any case.  ``found`` has n_words, n_hit (words inside an
    occurrence of an item's window), runs (the numbers of each run's first word
    and of the word after it), items (item_ids as strings, sorted) and kept_text (the text without those words; null if none is hit).  Null texts
    have no words; items without words occur nowhere; items that repeat an
    item_id count once.  All columns of ``docs`` stay, but for one named
    ``found``.

    The items are the search phrases.  They go to the executors in blocks of
    ``block_items``; each further block is a further pass over the texts in
    the same tasks.
    """
    columns = [c for c in docs.columns if c.lower() != "found"]
    docs = docs.select(*columns, F.lit(None).cast(FOUND).alias("found"))
    place = [c.lower() for c in columns].index("text")
    schema = docs.schema
    spark = docs.sparkSession

    def searcher(phrases):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column(len(columns)).to_pylist()
                found: list[dict] = []
                for block in text_blocks(batch.column(place)):
                    words = find_words(block)
                    hit, row, item = mark(words, Spans(block).hash(words.start, words.end), phrases.value)
                    names = np.array(phrases.value.items, object)[item].tolist()
                    cuts = np.searchsorted(row, np.arange(block.last - block.first + 1))
                    for k in range(block.last - block.first):
                        items, earlier = set(names[cuts[k]:cuts[k + 1]]), known[block.first + k]
                        if earlier:
                            items.update(earlier["items"])
                            for first, last in zip(earlier["runs"][::2], earlier["runs"][1::2], strict=True):
                                hit[words.first[k] + first:words.first[k] + last] = True
                        found.append(_found(block, words, hit, k, items))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(found, batch.schema.field("found").type)], schema=batch.schema)
        return search

    for part in _blocks(benchmark, block_items):
        phrases = spark.sparkContext.broadcast(Phrases(part["item_id"].tolist(), part["text"].tolist(), window))
        docs = docs.mapInArrow(searcher(phrases), schema)
    return docs


def _blocks(benchmark: DataFrame, size: int) -> Iterator[pd.DataFrame]:
    items: list = []
    for item in benchmark.select("item_id", "text").toLocalIterator():
        items.append(item)
        if len(items) == size:
            yield pd.DataFrame(items, columns=["item_id", "text"], dtype=object)
            items = []
    yield pd.DataFrame(items, columns=["item_id", "text"], dtype=object)
