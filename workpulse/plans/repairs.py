"""Repairing the task store after reports were submitted twice."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import schemas
from ..sources.clean import TASK_COLUMNS
from ..sources.stores import gathered


def remove_double_submissions(tasks: DataFrame, out_dir: str) -> DataFrame:
    """Keep each task once and set its repeats aside, below the new folder ``out_dir``.

    Tasks are repeats when they agree in every column but ``seq``; the
    smallest ``seq`` stays.  ``tasks`` gets the repaired store, ``quarantine``
    the removed rows with the seq ``kept_seq`` that stays in their place.
    Returns the kept tasks with the number of copies each had.
    """
    spark = tasks.sparkSession
    content = [c for c in TASK_COLUMNS if c != "seq"]
    store, quarantine = os.path.join(out_dir, "tasks"), os.path.join(out_dir, "quarantine")
    # Only tasks that share a hash of all their columns can be repeats; few rows are compared in full.
    hashed = tasks.select(*TASK_COLUMNS, F.xxhash64(*content).alias("hash"))
    shared = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    alike = hashed.join(shared, "hash", "left_semi").select(*TASK_COLUMNS)
    repeated = alike.groupBy(*content).agg(F.min("seq").alias("kept_seq"), F.count(F.lit(1)).alias("copies")).where(
        "copies > 1").select(F.struct(*content).alias("kept"), "kept_seq")
    same = F.struct(*content).eqNullSafe(F.col("kept"))
    alike.join(repeated, same & (F.col("seq") != F.col("kept_seq"))).select(*TASK_COLUMNS, "kept_seq").write.parquet(quarantine)
    removed = spark.read.parquet(quarantine).select("seq", "kept_seq")
    once = tasks.select(*TASK_COLUMNS).join(removed.select("seq"), "seq", "left_anti").select(*TASK_COLUMNS)
    gathered(once, "report_date").write.partitionBy("report_date").parquet(store)
    copies = removed.groupBy(F.col("kept_seq").alias("seq")).agg((F.count(F.lit(1)) + 1).alias("copies"))
    kept = spark.read.schema(schemas.TASKS).parquet(store).select("seq", "emp_id", "report_date", "title")
    return kept.join(copies, "seq", "left").select(*kept.columns, F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))
