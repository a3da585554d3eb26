"""Every column of the ready-made runs, worked out again in plain Python over the smallest tables."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from reference_check import data_dir
from test_scores import PATTERNS
from tokenizers import Tokenizer

from workpulse.llm import queries
from workpulse.llm.tokens import default_tokenizer

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
FOLDER = data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def ids_crc(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def part(doc_id, parts) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


@needs_tokenizer
def test_token_files_and_sequences(spark, docs):
    tokenizer, start, want, whole = Tokenizer.from_file(default_tokenizer()), 0, [], {}
    for i in sorted(docs):
        whole[i] = tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids
        want.append((i, start, len(whole[i]) + 1, ids_crc(whole[i] + [0])))
        start += len(whole[i]) + 1
    assert sorted(map(tuple, queries.token_files(spark, FOLDER).collect())) == want
    pieces, room = defaultdict(int), Counter()
    for r in queries.packed_sequences(spark, FOLDER).collect():
        ids = whole[r.doc_id] + [1]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == ids_crc(ids[r.start:r.start + r.length])
        pieces[r.doc_id] += r.length
        room[r.sequence_id] += r.length
    assert pieces == {i: len(ids) + 1 for i, ids in whole.items()} and max(room.values()) <= 2048


def test_benchmark_overlap(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{FOLDER}/benchmark.parquet").collect():
        w = words(item.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for r in queries.benchmark_overlap(spark, FOLDER).collect():
        w, hit, items = words(docs[r.doc_id].text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(w[k:k + n])]
        assert tuple(r)[1:] == (len(w), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))


def test_quality_columns(spark, docs):
    rows = queries.quality_verdicts(spark, FOLDER).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        text = docs[r.doc_id].text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_identifier_columns(spark, docs):
    for r in queries.personal_identifiers(spark, FOLDER).collect():
        spans = []
        for k, (kind, pattern) in enumerate(PATTERNS.items()):
            for m in re.finditer(pattern, docs[r.doc_id].text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
                if (kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                        or kind == "card" and 12 <= len(digits) <= 19 and luhn or kind == "phone" and 9 <= len(digits) <= 15):
                    spans.append((m.start(), k, m.end(), kind))
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s[3] == kind for s in spans) for kind in PATTERNS]
        assert r.base_sha256 == sha256(",".join(base).encode()).hexdigest() and set(base) <= set(r.spans.split(",")) | {""}


def test_scores_and_shards(spark, docs):
    rows = queries.toxicity_scores(spark, FOLDER).collect()
    assert {r.doc_id for r in rows} == set(docs) and all(
        r.held_out == (part(r.doc_id, 3) == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    rows = queries.document_languages(spark, FOLDER).collect()
    assert {r.doc_id for r in rows} == set(docs) and all(
        r.held_out == (part(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == docs[r.doc_id].lang for r in rows if r.held_out and re.search("[a-z]", docs[r.doc_id].text or "")]
    assert sum(right) >= 0.9 * len(right)
    slots = defaultdict(list)
    for r in queries.mixed_shards(spark, FOLDER).collect():
        text = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
