"""1-based positions within groups, without sending a group to one task.

``row_number()`` over ``Window.partitionBy(key)`` sorts each group in a single
task, and over an unpartitioned window the whole table lands in one task.  A
name that files a third of all task rows would then bottleneck the job.

:func:`positions` instead range-partitions on (group, order), so a hot group
is split over many tasks by its order key, and numbers rows as

    position = (rows of the group in earlier partitions)
             + (rank of the row inside its partition) + 1

The partition id and a per-partition counter are frozen by a reliable
``checkpoint()`` in the shared checkpoint folder, so recomputation after an
executor loss cannot reshuffle rows and shift their numbers.  The only
aggregate that reaches a window holds one row per (partition, group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def positions(df: DataFrame, by: list[str], order: list[Column], name: str = "position",
              partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` within ``by``, an int or a ``kind``.

    ``order`` should be total (end it with a unique column) for a
    deterministic result; ties otherwise get distinct, arbitrary places.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_cols = [F.col(c) for c in by]
    staged = (df.repartitionByRange(n, *by_cols, *order)
              .sortWithinPartitions(*by_cols, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = staged.groupBy("_pid", *by).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *[F.col(c).alias(f"_k_{c}") for c in by], "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = staged["_pid"] == offsets["_pid"]
    for c in by:
        cond = cond & staged[c].eqNullSafe(offsets[f"_k_{c}"])
    joined = staged.join(offsets, cond, "inner")
    out_cols = [staged[c] for c in df.columns]
    return joined.select(
        *out_cols,
        (staged["_mid"] - offsets["_first"] + offsets["_before"] + F.lit(1)).cast(kind).alias(name))


def bounded_positions(df: DataFrame, by: list[str], order: list[Column],
                      name: str = "position") -> DataFrame:
    """``row_number()`` within ``by``; for groups bounded by construction
    (one employee's day, one report, one issue)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
