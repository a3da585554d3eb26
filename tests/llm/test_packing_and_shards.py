"""Packing and token shards give back exactly the ids of the tokenizers library."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from workpulse.llm import packing, token_shards
from workpulse.llm.perfect_hash import PerfectHash
from workpulse.llm.tokens import Encoder, default_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")


def ids_of(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizers_library():
    encoder = Encoder(default_tokenizer())
    for text in ["", "  ", "a  b", "a\n \nb", " x", "don't 's", "a<|endoftext|>b", "日本 語² ³4", "é\x1cq", " " * 5000]:
        assert encoder.encode(text).tolist() == ids_of(text), text


def test_best_fit_decreasing():
    sequences, offsets = packing.best_fit_decreasing([5, 5, 3, 2, 8, 7], 10)
    used = defaultdict(int)
    for s, n in zip(sequences, [5, 5, 3, 2, 8, 7]):
        used[s] += n
    assert sorted(used.values()) == [10, 10, 10]
    assert sequences[4] == sequences[3] and sequences[5] == sequences[2]  # the tightest open window
    assert len(set(zip(sequences, offsets))) == 6


def test_packing_loses_no_id(odd_docs, odd_texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    rows = packing.pack_documents(odd_docs, default_tokenizer(), length=64).collect()
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 64
        pieces[r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in rows) == sum(len(ids_of(t)) + 1 for _, t in odd_texts)
    assert sum((x for _, x in sorted(pieces[4, len(ids_of(odd_texts[3][1])) + 1])), []) == ids_of(odd_texts[3][1]) + [1]
    assert packing.pack_documents(odd_docs.limit(0), default_tokenizer()).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    index = PerfectHash.build(keys)
    assert sorted(index.find(keys)) == list(range(5000))
    assert (index.find(keys + 1) == -1).all()
    assert PerfectHash.build(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_shards_give_documents_back(spark, odd_docs, odd_texts, scratch):
    path = os.path.join(scratch, "shards")
    token_shards.write_shards(odd_docs, path, default_tokenizer(), shard_ids=500)
    rows = sorted(token_shards.describe_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in odd_texts), key=lambda i: (i is not None, i))
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    found = token_shards.read_documents(spark, path, [4, 6, 999]).collect()
    assert sorted(r.doc_id for r in found) == [4, 6, 6, 6]
    assert next(r.ids for r in found if r.doc_id == 4) == ids_of(odd_texts[3][1]) + [0]
    empty = os.path.join(scratch, "empty")
    token_shards.write_shards(odd_docs.limit(0), empty, default_tokenizer())
    assert token_shards.describe_documents(spark, empty).count() == 0
