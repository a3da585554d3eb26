"""Token ids in binary shards, with keyed access to each document.

A shard is a row of a Parquet table, so Spark's writers commit it whole or not
at all.  It holds the raw ids of neighbouring documents, in ascending order of
doc_id, and a minimal perfect hash from doc_id to the place of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .perfect_hash import PerfectHash
from .tokens import Encoder

#: part, number: place of the shard in the order of documents; keys: doc_id of
#: each document; ends: little-endian 64-bit ends of their ids in payload;
#: payload: the ids, little-endian unsigned 32-bit; level_sizes, level_bits,
#: prints: the perfect hash; entries: by slot, the key's first document.
SHARD = ("part int, number int, first_key long, last_key long, n_ids long, keys array<long>, ends binary, "
         "payload binary, level_sizes array<int>, level_bits binary, prints binary, entries binary")


def _shard(part: int, number: int, keys: list[int | None], ids: list[np.ndarray]) -> dict:
    known = np.array([k for k in keys if k is not None], np.int64)
    distinct, first = np.unique(known, return_index=True)
    index = PerfectHash.build(distinct)
    entries = np.zeros(len(distinct), np.int32)
    entries[index.find(distinct)] = first + len(keys) - len(known)  # documents without a key come first
    return {
        "part": part, "number": number, "n_ids": sum(map(len, ids)), "keys": keys,
        "first_key": int(known[0]) if len(known) else None, "last_key": int(known[-1]) if len(known) else None,
        "ends": np.cumsum([len(x) for x in ids]).astype("<i8").tobytes(), "payload": np.concatenate(ids).tobytes(),
        "level_sizes": index.sizes, "level_bits": np.packbits(index.bits).tobytes(),
        "prints": index.prints.tobytes(), "entries": entries.tobytes(),
    }


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_ids: int = 3_000_000) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to a new folder ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Documents without a doc_id come first and have no key; documents that share
    one follow each other in the order of their texts.  Other columns are not
    read.  A shard is closed at ``shard_ids`` ids, so it holds at most one
    document beyond them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        number, keys, ids, held = 0, [], [], 0
        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("first_key", pa.int64()),
                            ("last_key", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())),
                            ("ends", pa.binary()), ("payload", pa.binary()), ("level_sizes", pa.list_(pa.int32())),
                            ("level_bits", pa.binary()), ("prints", pa.binary()), ("entries", pa.binary())])
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                ids.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4"))
                held += len(ids[-1])
                if held >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard(part, number, keys, ids)], schema)
                    number, keys, ids, held = number + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, number, keys, ids)], schema)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SHARD).write.parquet(path))


class Shard:
    """One shard, read from its row."""

    def __init__(self, row: dict):
        self.keys = row["keys"]
        self._ends = np.frombuffer(row["ends"], "<i8")
        self._payload = memoryview(row["payload"])
        sizes = row["level_sizes"]
        bits = np.unpackbits(np.frombuffer(row["level_bits"], np.uint8), count=sum(sizes)).astype(bool)
        self._index = PerfectHash(sizes, bits, np.frombuffer(row["prints"], np.uint32))
        self._entries = np.frombuffer(row["entries"], np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or -1."""
        slots = self._index.find(keys)
        found = np.full(len(keys), -1, np.int64)
        found[slots >= 0] = self._entries[slots[slots >= 0]]
        return found

    def span(self, k: int) -> tuple[int, int]:
        """Where the ids of document ``k`` begin and end among those of the shard."""
        return (int(self._ends[k - 1]) if k else 0), int(self._ends[k])

    def ids(self, k: int) -> memoryview:
        start, end = self.span(k)
        return self._payload[4 * start:4 * end]


def describe_documents(spark: SparkSession, path: str) -> DataFrame:
    """For each stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Every key goes through its shard's index; documents that share a key
    follow its first one.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                known = np.array([k for k in shard.keys if k is not None], np.int64)
                without = len(shard.keys) - len(known)
                distinct, counts = np.unique(known, return_counts=True)
                places = [*range(without), *(int(p) + k for p, n in zip(shard.find(distinct), counts, strict=True)
                                             for k in range(n))]
                spans = np.array([shard.span(p) for p in places])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(places), pa.int32()),
                    "number": pa.array([row["number"]] * len(places), pa.int32()),
                    "doc_id": pa.array([None] * without + np.repeat(distinct, counts).tolist(), pa.int64()),
                    "within": pa.array(spans[:, 0]), "n_tokens": pa.array(spans[:, 1] - spans[:, 0]),
                    "ids_crc32": pa.array([zlib.crc32(shard.ids(p)) for p in places], pa.int64())})

    shards = spark.read.schema(SHARD).parquet(path)
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    found = shards.mapInArrow(describe, "part int, number int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(bases, ["part", "number"]).select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of the documents with the given keys: (doc_id, ids).

    Only shards whose range of keys may hold one are read.  Unknown keys have
    no row; a key that documents share has a row for each.
    """
    wanted = np.unique(np.array(keys, np.int64))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, rows = Shard(row), []
                for key, k in zip(wanted.tolist(), shard.find(wanted).tolist(), strict=True):
                    while 0 <= k < len(shard.keys) and shard.keys[k] == key:
                        rows.append({"doc_id": key, "ids": np.frombuffer(shard.ids(k), "<u4").tolist()})
                        k += 1
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    held = F.exists(F.lit(wanted.tolist()).cast("array<long>"),
                    lambda k: k.between(F.col("first_key"), F.col("last_key")))
    return spark.read.schema(SHARD).parquet(path).where(held).mapInArrow(fetch, "doc_id long, ids array<long>")
