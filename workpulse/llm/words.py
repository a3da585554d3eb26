"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_table = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_lower = np.arange(256)
_lower[65:91] += 32
#: A random number for each byte; A-Z count as a-z.
BYTE_CODES = _table[_lower]
#: Digits, ASCII letters and every byte of a non-ASCII character.
WORD_BYTES = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Block(NamedTuple):
    """Neighbouring texts of a column: rows ``first`` up to ``last``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes; a longer text is a block of its own.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """The words of a block in reading order."""

    start: np.ndarray  # first byte in the block
    end: np.ndarray  # byte after the last
    row: np.ndarray  # text of the block
    first: np.ndarray  # for each text, its first word; one more entry closes the last text


def find_words(block: Block, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    inside = word_bytes[block.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, block.offsets)
    return Words(start, end, np.repeat(np.arange(len(first) - 1), np.diff(first)), first)


class Spans:
    """Hashes of any byte spans of a block, each in constant time."""

    def __init__(self, block: Block, codes: np.ndarray = BYTE_CODES):
        n = len(block.data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[block.data] * powers(_BASE, n), out=self._sums[1:])
        self._back = powers(_INVERSE, n + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def shingles(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the text of each.

    A text of fewer words, but not none, has one run: all its words.
    """
    total = np.zeros(len(hashes), np.uint64)
    full = np.ones(len(hashes), bool)
    for k in range(n):
        same = np.zeros(len(hashes), bool)
        same[:len(hashes) - k] = words.row[k:] == words.row[:len(hashes) - k]
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[:len(hashes) - k] = hashes[k:]
        total += np.where(same, shifted * powers(_BASE, n + 1)[k + 1], np.uint64(0))
        full &= same
    starts = words.first[:-1][np.diff(words.first) > 0]
    full[starts] = True
    return mix(total[full]), words.row[full]
