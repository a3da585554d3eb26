"""Distributed positions equal row_number() over the same order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from workpulse.operators.ranking import positions


def test_positions_with_a_hot_group(spark):
    # A third of the rows share one key; some keys are NULL.
    df = spark.range(0, 6000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string"))).alias("key"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 97).alias("v"))
    order = [F.col("v").asc_nulls_last(), F.col("seq").desc()]
    got = positions(df, ["key"], order, partitions=7).select("seq", "position")
    want = df.select("seq", F.row_number().over(Window.partitionBy("key").orderBy(*order)).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_positions(spark):
    df = spark.range(0, 500).select(F.col("id"), ((F.col("id") * 37) % 101).alias("v"))
    got = positions(df, [], [F.col("v").desc(), F.col("id").asc()], partitions=5)
    rows = sorted((r.position, r.v, r.id) for r in got.collect())
    assert [r[0] for r in rows] == list(range(1, 501))
    assert [(r[1], r[2]) for r in rows] == sorted(((r.v, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
