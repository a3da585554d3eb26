"""Shards that all have the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import positions


def interleave(docs: DataFrame, shards: int = 16, by: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the gapless place in the shard from 0.

    Rows are shuffled within their source by a seeded hash of ``key`` and get a
    fractional rank: how far down their source they stand, from 0 to 1.  In the
    order of that rank every stretch holds all sources in proportion, so cutting
    it into ``shards`` stretches gives each the mixture of the whole table: the
    rows of a source differ from their even share by no more than the number of
    sources and two, and all rows of two shards by one at most.  Both orders are
    range partitioned, so a source of any size is spread over all tasks.

    A null source is a source of its own; null keys and rows that share a key
    stand side by side in their source.  An empty table gives no rows.  Other
    columns stay; a ``shard`` or ``slot`` that was there is replaced.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                       F.col(by).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranked = positions(rows, ["source"], [F.col("draw")], "rank", kind="long")
    spread = ranked.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", ((F.col("rank") - 0.5) / F.col("size")).alias("fraction"), "source", "draw")
    placed = positions(spread, [], [F.col("fraction"), F.col("source"), F.col("draw")], "place", kind="long")
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - 1 - first).alias("slot"))
