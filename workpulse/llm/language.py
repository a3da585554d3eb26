"""The language of each word, and so of each text, by a linear-chain conditional random field.

Every word has features: the word itself, its beginnings and endings, and the
three-byte n-grams inside.  Weights for these and for the change from one
word's language to the next are learned together.  Forward-backward then gives
each word the probability of each language, given the whole text around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import Block, Spans, Words, find_words, text_blocks

TABLE_BITS = 18
AFFIXES = (2, 3, 4)
STRETCH = 256  # words of a long text that are walked one by one


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # by place in the feature table and language
    changes: np.ndarray  # scores of a language after another


def word_features(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a block: the number of each word's, and (distinct word, place) pairs."""
    spans = Spans(block)
    _, sample, number = np.unique(spans.hash(words.start, words.end), return_index=True, return_inverse=True)
    start, end = words.start[sample], words.end[sample]
    every, size = np.arange(len(start)), end - start
    parts = [(every, start, end, 0)]
    for k in AFFIXES:
        long_enough = size >= k
        parts.append((every[long_enough], start[long_enough], start[long_enough] + k, 2 * k))
        parts.append((every[long_enough], end[long_enough] - k, end[long_enough], 2 * k + 1))
    grams = np.maximum(0, size - 2)
    inside = np.repeat(start - np.cumsum(grams) + grams, grams) + np.arange(grams.sum())
    parts.append((np.repeat(every, grams), inside, inside + 3, 1))
    places = [(spans.hash(a, b) + np.uint64(kind * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(64 - TABLE_BITS)
              for _, a, b, kind in parts]
    return number, np.concatenate([p[0] for p in parts]), np.concatenate(places).astype(np.int64)


def emissions(weights: np.ndarray, word: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    """For each distinct word the score of each language."""
    return np.stack([np.bincount(word, weights[place, k], minlength=n) for k in range(weights.shape[1])], axis=1)


def step_order(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How texts take their steps together, the longest first.

    Gives the order of the texts, how many of them take each step, and all
    words in the order of these steps: the first word of each text, then the second.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    begin = np.cumsum(active) - active
    text = np.arange(active.sum()) - np.repeat(begin, active)
    return order, active, first[:-1][order][text] + np.repeat(np.arange(len(active)), active)


def walk(chance: np.ndarray, moves: np.ndarray, active: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Take each text's ``state`` through its words; gives the state after each of them.

    The last axis of ``state`` is the text and the one before it the language.
    A state of three axes goes through several starts at once, and only its end counts.
    """
    passed = np.empty_like(chance if state.ndim == 2 else chance[:, :0])
    done = 0
    for step, n in enumerate(active):
        now = (moves.T @ state[..., :n] if step else state[..., :n]) * chance[:, done:done + n]
        now /= now.sum(axis=tuple(range(now.ndim - 1)))
        state[..., :n] = now
        if state.ndim == 2:
            passed[:, done:done + n] = now
        done += n
    return passed


def stretch_ends(chance: np.ndarray, moves: np.ndarray, steps: tuple[np.ndarray, np.ndarray, np.ndarray],
                 text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each stretch of a text say about its first and last word.

    Stretch k belongs to ``text[k]``.  The walk through a stretch is one
    matrix, whatever came before, so all stretches are walked together and
    then chained.
    """
    order, active, _ = steps
    languages = len(moves)
    before, after = np.ones((2, len(text), languages))
    joined = np.flatnonzero(text[1:] == text[:-1])
    if len(joined):
        state = np.repeat(np.eye(languages)[:, :, None], len(text), axis=2)
        walk(chance, moves, active, state)
        through = np.empty((len(text), languages, languages))
        through[order] = state.transpose(2, 0, 1)
        for k in joined:
            ahead = before[k] @ through[k] @ moves
            before[k + 1] = ahead / ahead.sum()
        for k in joined[::-1]:
            behind = moves @ (through[k + 1] @ after[k + 1])
            after[k] = behind / behind.sum()
    return before, after


def forward_backward(scores: np.ndarray, changes: np.ndarray, first: np.ndarray,
                     pairs: np.ndarray | None = None) -> np.ndarray:
    """The probability of each language for each word.

    ``scores``: by word and language; texts lie one after the other, and text k
    from ``first[k]`` up to ``first[k + 1]``.  All texts take their n-th step
    together; long ones do so in stretches.  ``pairs`` gathers the expected
    number of each change, and then texts are walked whole.
    """
    text = np.arange(len(first) - 1)
    if pairs is None:
        count = np.maximum(1, -(-np.diff(first) // STRETCH))
        text = np.repeat(text, count)
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        first = np.append(first[:-1][text] + place * STRETCH, first[-1])
    order, active, words = steps = step_order(first)
    chance = np.ascontiguousarray(scores.T)[:, words]
    chance = np.exp(chance - chance.max(axis=0))
    moves = np.exp(changes - changes.max())
    before, after = stretch_ends(chance, moves, steps, text) if pairs is None else np.ones((2, len(text), len(moves)))
    ahead = walk(chance, moves, active, before[order].T.copy())
    behind = np.empty_like(chance)
    end, after = after[order].T, np.ones((len(moves), 0))
    done = chance.shape[1]
    for n in active[::-1]:
        more = after.shape[1]  # texts with a word after this one
        later = after * chance[:, done:done + more]
        done -= n
        after = end[:, :n].copy()
        after[:, :more] = moves @ later
        if pairs is not None:
            here = ahead[:, done:done + more]
            pairs += moves * ((here / (here * after[:, :more]).sum(axis=0)) @ later.T)
        after /= after.sum(axis=0)
        behind[:, done:done + n] = after
    behind *= ahead
    behind /= behind.sum(axis=0)
    result = np.empty_like(behind)
    result[:, words] = behind
    return result.T


def fit_field(texts: list[str], names: list[str], steps: int = 40, ridge: float = 1e-3, seed: int = 5) -> Model:
    """Learn from texts in one language each.

    The texts are cut into stretches of 5 to 60 words, and stretches of all
    languages are joined at random, so that the field sees changes of language.
    """
    draw = np.random.default_rng(seed)
    languages = sorted(set(names))
    label = np.array([languages.index(x) for x in names])
    (block,) = text_blocks(pa.array(texts, pa.string()), limit=1 << 40)
    words = find_words(block)
    number, word, place = word_features(block, words)
    n, k = number.max() + 1, len(languages)

    cuts = np.unique(np.concatenate([words.first, np.cumsum(draw.integers(5, 61, len(number) // 5 + 1))]))
    cuts = cuts[cuts <= len(number)]
    stretch = draw.permutation(len(cuts) - 1)
    sizes = np.diff(cuts)[stretch]
    order = np.repeat(cuts[:-1][stretch] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(number))
    number, truth = number[order], label[words.row[order]]
    first = np.append(np.arange(0, len(number), 200), len(number))
    follows = np.ones(len(number), bool)
    follows[first[:-1]] = False
    seen = np.bincount(truth[:-1][follows[1:]] * k + truth[1:][follows[1:]], minlength=k * k).reshape(k, k)
    wanted = np.stack([np.bincount(number, truth == x, minlength=n) for x in range(k)], axis=1)

    weights, changes = np.zeros((1 << TABLE_BITS, k)), np.zeros((k, k))
    squares, change_squares = np.full_like(weights, 1e-8), np.full_like(changes, 1e-8)
    for _ in range(steps):
        expected_changes = np.zeros((k, k))
        chance = forward_backward(emissions(weights, word, place, n)[number], changes, first, expected_changes)
        excess = np.stack([np.bincount(number, chance[:, x], minlength=n) for x in range(k)], axis=1) - wanted
        slope = np.stack([np.bincount(place, excess[word, x], minlength=len(weights)) for x in range(k)], axis=1)
        slope = slope / len(number) + ridge * weights / len(weights)
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        slope = (expected_changes - seen) / len(number)
        change_squares += slope**2
        changes -= 0.3 * slope / np.sqrt(change_squares)
    return Model(languages, weights.astype(np.float32), changes)


def fit_languages(docs: DataFrame, per_language: int = 300) -> Model:
    """Fit a model to ``docs`` (doc_id, text, lang).

    It learns from at most ``per_language`` whole texts of each language, drawn by
    a hash of doc_id.  One task fits the model to them.  Rows with a null in one
    of these columns teach nothing.
    """
    drawn = (docs.where("doc_id is not null and text is not null and lang is not null")
             .select("doc_id", "lang", F.xxhash64("doc_id").alias("draw")))
    # First within 256 parts of a language, so that no task meets a common language whole.
    for keys in (["lang", F.pmod("draw", F.lit(256))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "doc_id"))
        drawn = drawn.withColumn("place", place).where(F.col("place") <= per_language)
    drawn = drawn.select("doc_id", "lang").distinct()
    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(drawn), ["doc_id", "lang"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        model = fit_field(group["text"].tolist(), group["lang"].tolist())
        return pd.DataFrame({"languages": [model.languages], "weights": [model.weights.tobytes()],
                             "changes": [model.changes.ravel()]})

    fitted = (sample.where(F.col("text").rlike(r"\p{L}")).groupBy()
              .applyInPandas(fit, "languages array<string>, weights binary, changes array<double>").first())
    if fitted is None:
        return Model([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((0, 0)))
    k = len(fitted.languages)
    return Model(list(fitted.languages), np.frombuffer(fitted.weights, np.float32).reshape(-1, k),
                 np.array(fitted.changes).reshape(k, k))


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``language``: name, score and, by language, the expected number of words.

    The name is that of the language with the most words, and the score its
    share of them; ``und`` and 0 for a null text, one without a letter, or a
    model that has learned nothing.  All columns stay; one named ``language``
    is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "language"]
    place_of_text = [c.lower() for c in columns].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<name:string,score:double,words:array<double>>"

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = []
            for block in text_blocks(batch.column(place_of_text)):
                words = find_words(block)
                share = np.zeros((block.last - block.first, max(1, len(model.languages))))
                if len(words.start) and model.languages:
                    number, word, place = word_features(block, words)
                    scores = emissions(model.weights, word, place, number.max() + 1)[number]
                    chance = forward_backward(scores, model.changes, words.first)
                    share = np.stack([np.bincount(words.row, x, minlength=len(share)) for x in chance.T], axis=1)
                best = share.argmax(axis=1)
                for row, k in zip(share, best, strict=True):
                    total = row.sum()
                    found.append({"name": model.languages[k] if total else "und",
                                  "score": min(1.0, float(row[k] / total)) if total else 0.0, "words": row.tolist()})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, batch.schema.types[-1])],
                                             schema=batch.schema)

    docs = docs.select(*columns, F.lit(None).cast(kind).alias("language"))
    found = docs.mapInArrow(identify, docs.schema)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit("und").alias("name"), F.lit(0.0).alias("score"), F.col("language.words").alias("words"))
    return found.withColumn("language", F.when(letters, F.col("language")).otherwise(unknown))
