"""Packing documents into training sequences of a fixed length.

Best-fit decreasing: an overlong document is first cut into full windows; what
is left of each document goes, longest first, into the open sequence with the
least room that still holds it.  Documents never leave their partition, so
packing shuffles nothing, and a partition is packed in groups of a bounded
number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import Encoder

PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenSequences:
    """Sequences with room, in a segment tree over their remaining capacity."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._some = [0] * (2 * self._leaves)  # open sequences below each node
        self._by_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``need``; return it with its room."""
        node = need + self._leaves
        if not self._some[node]:
            while node > 1 and (node & 1 or not self._some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._some[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._some[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], length: int) -> tuple[list[int], list[int]]:
    """For each piece its sequence, numbered from 0, and its offset there."""
    opened, used = OpenSequences(length), 0
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = opened.take_tightest(lengths[k])
        if found is None:
            found, used = (used, length), used + 1
        sequence, room = found
        sequences[k], offsets[k] = sequence, length - room
        if room > lengths[k]:
            opened.put(sequence, room - lengths[k])
    return sequences, offsets


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   group_tokens: int = 6_000_000) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of at most ``length`` ids.

    One row per piece: its document, where it starts among the document's ids
    and how long it is, the ids (little-endian unsigned 32-bit), the number of
    ids of the document, and its place: sequence and offset there.  Each
    document ends with ``end_id``; a null or empty text is that id alone.
    Repeated and null doc_ids are documents of their own.  Other columns are
    not read.  ``group_tokens`` bounds what a task holds at a time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        next_sequence = TaskContext.get().partitionId() << 32
        full: list[tuple] = []
        rest: list[tuple] = []
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, full, rest, held
            sequences, offsets = best_fit_decreasing([len(piece[2]) for piece in rest], length)
            base = next_sequence + len(full)
            rows = [(*piece, next_sequence + k, 0) for k, piece in enumerate(full)]
            rows += [(*piece, base + s, o) for piece, s, o in zip(rest, sequences, offsets, strict=True)]
            next_sequence = base + max(sequences, default=-1) + 1
            full, rest, held = [], [], 0
            for k in range(0, len(rows), 4000):
                doc, start, ids, total, sequence, offset = zip(*rows[k:k + 4000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
                     pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                whole = len(ids) - len(ids) % length
                full += [(doc, k, ids[k:k + length], len(ids)) for k in range(0, whole, length)]
                if whole < len(ids):
                    rest.append((doc, whole, ids[whole:], len(ids)))
                held += len(ids)
                if held >= group_tokens:
                    yield from placed()
        if held:
            yield from placed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED)
