"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are exact integer inner products.  Several candidates share each
multiplication: their components, shifted to be non-negative, are packed into
separate fields of one wide integer, so one product with an anchor's component
scores all of them, and the sums are unpacked field by field.  The wide integers
stay below 2**53, where doubles hold them exactly and matrix products are fast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Rows in a block of candidates, and in a block of anchors.
BLOCK = 8192
ANCHOR_BLOCK = 1024
#: Anchors whose scores are in memory at a time.
AT_ONCE = 64
#: Bits of an integer that a double holds exactly.
EXACT_BITS = 53
#: Scores beyond this count as this, so that their multiples fit into 64 bits.
MOST_SCORE = 2**55

#: A block of rows: width is the number of components, vectors has them row by row.
BLOCKS = "block long, width int, ids array<long>, labels array<long>, vectors array<double>"


def pack(rows: np.ndarray, bits: int, fields: int) -> np.ndarray:
    """Non-negative integer vectors, ``fields`` of them side by side in each wide one."""
    rows = np.pad(rows, ((0, -len(rows) % fields), (0, 0))).reshape(-1, fields, rows.shape[1])
    return np.einsum("nfd,f->nd", rows, 2.0 ** (bits * np.arange(fields)))


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles: a row per anchor, a column for each of ``rows``."""
    low = min(rows.min(initial=0), 0)
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(rows.max(initial=0) - low)
    bits = (2 * most + 1).bit_length()
    fields = EXACT_BITS // bits
    if not fields:  # too large for doubles
        whole = [np.array([int(x) for x in v.flat], object).reshape(v.shape) for v in (anchors, rows)]
        return np.clip(whole[0] @ whole[1].T, -MOST_SCORE, MOST_SCORE).astype(np.int64)
    sums = (anchors @ pack(rows - low, bits, fields).T).astype(np.int64)
    sums += sum(most << bits * k for k in range(fields))  # now no field is negative
    scores = np.stack([(sums >> bits * k & (1 << bits) - 1) - most for k in range(fields)], axis=2)
    return scores.reshape(len(anchors), -1)[:, :len(rows)] + (low * anchors.sum(axis=1)[:, None]).astype(np.int64)


def leading(scores: np.ndarray, fit: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` highest fitting scores in each row; of equal ones, the first."""
    scores = np.where(fit, scores, -2 * MOST_SCORE)
    if scores.shape[1] > n:
        fit = fit & (scores >= np.partition(scores, -n, axis=1)[:, -n, None])
    row, column = np.nonzero(fit)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < n], column[place < n]


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, label, vector) to blocks of ``size`` rows in the order of their ids."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number, held = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            while held.num_rows >= size:
                yield one(held.slice(0, size), first + number)
                held, number = held.slice(size), number + 1
        if held:
            yield one(held, first + number)

    def one(rows: pa.Table, block: int) -> pa.RecordBatch:
        rows = rows.sort_by("id").combine_chunks()
        lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
        vectors = np.zeros((len(lengths), max(lengths.max(), 1)))
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(rows["vector"].combine_chunks().flatten().to_numpy())
        return pa.RecordBatch.from_pydict({
            "block": [block], "width": pa.array([vectors.shape[1]], pa.int32()), "ids": [rows["id"].to_numpy()],
            "labels": [rows["label"].to_numpy()], "vectors": [vectors.ravel()]})

    return build


def _matrix(row: dict[str, pa.Scalar], prefix: str, width: int) -> np.ndarray:
    """The vectors of a block, with zeros up to ``width`` components."""
    own = row[f"{prefix}width"].as_py()
    vectors = row[f"{prefix}vectors"].values.to_numpy().reshape(-1, own)
    return np.pad(vectors, ((0, 0), (0, width - own)))


def _search(same: bool, n: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For pairs of an anchor block and a block of rows: each anchor's ``n`` best rows in the block.

    These have the anchor's label or, once for each of its bounds, another label
    and a score from ``least`` percent of the bound up to the bound.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                width = max(row["a_width"].as_py(), row["width"].as_py())
                anchors, rows = _matrix(row, "a_", width), _matrix(row, "", width)
                ids, labels, a_ids, a_labels = (row[c].values.to_numpy() for c in ("ids", "labels", "a_ids", "a_labels"))
                of, bounds = (row[c].values.to_numpy() for c in ("asked", "bounds"))
                for start in range(0, len(anchors), AT_ONCE):
                    scores = inner_products(anchors[start:start + AT_ONCE], rows)
                    asked = slice(*np.searchsorted(of, [start, start + AT_ONCE]))
                    who, bound = of[asked], bounds[asked]
                    scores, alike = scores[who - start], a_labels[who, None] == labels
                    if same:
                        fit = alike & (a_ids[who, None] != ids)
                    else:
                        fit = ~alike & (scores <= bound[:, None]) & (100 * scores >= least * bound[:, None])
                    found, at = leading(scores, fit, n)
                    yield pa.RecordBatch.from_pydict({
                        "a_block": np.full(len(found), row["a_block"].as_py()), "anchor": who[found],
                        "anchor_id": a_ids[who[found]], "bound": bound[found], "id": ids[at], "score": scores[found, at]})

    return search


def _best(anchors: DataFrame, blocks: DataFrame, deals: int, same: bool, n: int, least: int) -> DataFrame:
    """The ``n`` best rows of all blocks for each anchor and bound, with their rank.

    The anchors go to every deal of blocks.  Tables of whole vectors are far larger
    than their files, so the join is a merge: none is ever collected to be broadcast.
    """
    dealt = anchors.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1)))).repartition(deals, "deal")
    pairs = dealt.hint("merge").join(
        blocks.withColumn("deal", F.pmod(F.xxhash64("block"), F.lit(deals)).cast("int")).repartition(deals, "deal"), "deal").drop("deal")
    found = pairs.mapInArrow(_search(same, n, least),
                             "a_block long, anchor long, anchor_id long, bound long, id long, score long")
    order = Window.partitionBy("a_block", "anchor", "bound").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                        scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` marks.

    Each component counts as the whole number below ``scale`` times itself; a
    score is the inner product with the anchor.  An anchor's positives are the
    ``positives`` rows of its label with the highest scores, and a positive's
    negatives the ``negatives`` rows of other labels with the highest scores from
    ``least`` percent of the positive's score up to that score.  The smaller key
    wins a tie.  A positive without negatives has no row.

    Rows without a label (a whole number), a key or a vector, and those with a
    null or non-finite component, take no part.  A short vector counts as if it
    ended in zeros.  Rows with an anchor's own key are never its positives.
    Scores beyond 2**55 count as 2**55.  Other columns are not read.

    Anchors meet the other rows block by block, so memory doesn't grow with
    either; of each pair of blocks only the leading rows are kept.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = rows.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), is_anchor.alias("is_anchor"),
        F.transform(vector, lambda x: x.cast("double") * scale).alias("vector"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)

    blocks = stored(known.select("id", "label", "vector").mapInArrow(_blocks(BLOCK), BLOCKS), "vector-blocks")
    asking = stored(known.where("is_anchor").select("id", "label", "vector"), "anchors")
    anchors = stored(asking.repartition(-(-asking.count() // ANCHOR_BLOCK) or 1)
                     .mapInArrow(_blocks(ANCHOR_BLOCK), BLOCKS), "anchor-blocks")
    anchors = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    deals = max(1, min(blocks.count(), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))

    everyone = anchors.withColumns({
        "asked": F.transform("a_ids", lambda _, k: k.cast("long")), "bounds": F.transform("a_ids", lambda _: F.lit(0).cast("long"))})
    alike = stored(_best(everyone, blocks, deals, True, positives, least), "positives")
    bounds = alike.groupBy("a_block").agg(F.sort_array(F.collect_set(F.struct("anchor", "score"))).alias("of"))
    bounded = anchors.hint("merge").join(bounds, "a_block").select(
        *anchors.columns, F.col("of.anchor").alias("asked"), F.col("of.score").alias("bounds"))
    unlike = _best(bounded, blocks, deals, False, negatives, least).select(
        "a_block", "anchor", F.col("bound").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return alike.select("a_block", "anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        unlike, ["a_block", "anchor", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
