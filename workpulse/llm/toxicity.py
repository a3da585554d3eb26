"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: few texts are confirmed as toxic,
and those that aren't may be toxic as well.  So a logistic classifier is fitted
to the risk over confirmed toxic texts and over all texts, corrected by the
share of toxic texts (the class prior); the corrected part for clean texts may
not fall below zero, which would reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Spans, find_words, text_blocks

#: Words and word beginnings are counted in 2**TABLE_BITS places.
TABLE_BITS = 22
PREFIXES = (3, 4, 5, 6)


class Model(NamedTuple):
    places: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of distinct (text, place) pairs: the words and word beginnings of each text.

    ``wanted``: for each place, whether it counts.
    """
    for block in text_blocks(texts):
        words, spans = find_words(block), Spans(block)
        rows, places = [], []
        for size in (*PREFIXES, None):
            use = slice(None) if size is None else words.end - words.start > size
            start, end, row = words.start[use], words.end[use], words.row[use]
            place = (spans.hash(start, end if size is None else start + size) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            if wanted is not None:
                row, place = row[wanted[place]], place[wanted[place]]
            rows.append(row)
            places.append(place)
        pairs = np.unique((np.concatenate(rows) + block.first << TABLE_BITS) + np.concatenate(places))
        yield pairs >> TABLE_BITS, pairs & (1 << TABLE_BITS) - 1


def fit_positive_unlabelled(row: np.ndarray, place: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray,
                            prior: float, max_features: int = 4096, steps: int = 800, ridge: float = 1e-5) -> Model:
    """Fit weights to distinct (text, place) pairs.

    ``positive`` and ``unlabelled`` say of each text whether it counts as a
    confirmed toxic and as an unlabelled one; it may be both.
    """
    size = 1 << TABLE_BITS
    in_positive = np.bincount(place[positive[row]], minlength=size) / max(1, positive.sum())
    in_all = np.bincount(place[unlabelled[row]], minlength=size) / max(1, unlabelled.sum())
    in_clean = np.maximum(0, in_all - prior * in_positive) / max(1e-9, 1 - prior)
    least = 5 / max(5, positive.sum())
    gain = np.where(in_positive >= least, (in_positive - in_clean) / np.sqrt(in_positive + in_clean + least), 0)
    places = np.sort(np.argsort(-gain)[:max_features])
    places = places[gain[places] > 0]
    number = np.full(size, -1)
    number[places] = np.arange(len(places))
    use = number[place] >= 0
    row, column = row[use], number[place[use]]

    weights, bias = np.zeros(len(places)), 0.0
    mean, square = np.zeros(len(places) + 1), np.zeros(len(places) + 1)
    at_positive, at_all = positive / max(1, positive.sum()), unlabelled / max(1, unlabelled.sum())
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], minlength=len(positive)) + bias
        chance = 1 / (1 + np.exp(-margin))
        loss_as_clean = np.logaddexp(0, margin)
        clean = at_all @ loss_as_clean - prior * (at_positive @ loss_as_clean)
        slope = (at_all - prior * at_positive) * chance
        if clean < 0:  # take the step back that overfitting made
            slope = -slope
        else:
            slope += prior * at_positive * (chance - 1)
        full = np.append(np.bincount(column, slope[row], minlength=len(places)) + ridge * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * full, 0.99 * square + 0.01 * full**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Model(places, weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_texts: int = 6000,
                 prior: float | None = None) -> Model:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0, 1 or null).

    At most ``max_toxic`` texts with label 1 are the confirmed ones.  At most
    ``max_texts`` texts with a label, whatever it is, are the unlabelled ones:
    the class prior, the share of label 1 among all labels, is theirs.  Where
    only toxic texts have a label, the unlabelled ones are drawn from all
    ``docs``; their ``prior`` should then be given, as the share of confirmed
    texts among ``docs`` is only the least it can be.  All are drawn by a hash
    of doc_id.  One task fits the model to them.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    seen = known.agg(F.avg("toxic").alias("share"), F.count(F.lit(1)).alias("n")).first()
    texts = known
    if seen.share == 1:
        texts = docs.where("doc_id is not null").select("doc_id")
    if prior is None:
        prior = min(1.0, seen.n / max(1, texts.count())) if seen.share == 1 else seen.share or 0.0
    order = [F.xxhash64("doc_id"), "doc_id"]
    drawn = (known.where("toxic = 1").orderBy(*order).limit(max_toxic).select("doc_id", F.lit(True).alias("confirmed"))
             .unionByName(texts.orderBy(*order).limit(max_texts).select("doc_id", F.lit(False).alias("confirmed")))
             .groupBy("doc_id").agg(F.max("confirmed").alias("confirmed"), F.min("confirmed").alias("not_drawn")))
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .select("doc_id", "text", "confirmed", "not_drawn"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"], na_position="first")
        found = features(pa.array(group["text"], pa.string()))
        pairs = [(row.astype(np.int32), place.astype(np.int32)) for row, place in found]
        model = fit_positive_unlabelled(np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs]),
                                        group["confirmed"].to_numpy(bool), ~group["not_drawn"].to_numpy(bool), prior)
        return pd.DataFrame({"places": [model.places], "weights": [model.weights], "bias": [model.bias]})

    fitted = sample.groupBy().applyInPandas(fit, "places array<long>, weights array<double>, bias double").first()
    if fitted is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), -10.0)
    return Model(np.array(fitted.places, np.int64), np.array(fitted.weights), fitted.bias)


def score_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each text (column text); a null or empty text gets that of no words.

    All columns stay; one named ``column`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != column.lower()]
    place_of_text = [c.lower() for c in columns].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = np.zeros(1 << TABLE_BITS)
        weights[model.places] = model.weights
        for batch in batches:
            margin = np.full(batch.num_rows, model.bias)
            for row, place in features(batch.column(place_of_text), weights != 0):
                margin += np.bincount(row, weights[place], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-margin)))],
                                             [*batch.schema.names, column])

    docs = docs.select(*columns)
    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)
