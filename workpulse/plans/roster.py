"""Onboarding: merge candidate employees into the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_blank, strip_ws
from ..sources.clean import roster_key

ROSTER_COLUMNS = ["emp_id", "name", "email", "department", "role"]


def merge_roster(roster: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged roster, rejected candidates with a reason).

    A candidate's key is its ID trimmed and upper-cased.  It is inserted
    when key and trimmed name are present, the key is new to the roster and
    no candidate with the same key comes earlier (smaller position).
    Existing rows are never updated.
    """
    c = candidates.withColumn("key", F.upper(strip_ws("emp_id")))
    known = roster.select(roster_key("emp_id").alias("rkey")).distinct()
    first = c.groupBy("key").agg(F.min("position").alias("first_position"))
    checked = (c.join(known, c["key"] == known["rkey"], "left").join(first, "key", "left")
               .withColumn("reason",
                           F.when(is_blank("key"), F.lit("missing employee ID"))
                           .when(is_blank("name"), F.lit("missing name"))
                           .when(F.col("rkey").isNotNull(), F.lit("employee ID already exists"))
                           .when(F.col("position") > F.col("first_position"), F.lit("duplicate candidate ID"))))
    accepted = checked.where(F.col("reason").isNull()).select(
        F.col("key").alias("emp_id"), "name", "email", "department", "role")
    rejected = checked.where(F.col("reason").isNotNull()).select("emp_id", "key", "position", "reason")
    merged = roster.select(*ROSTER_COLUMNS).unionByName(accepted)
    return merged, rejected


def onboard_staff(roster: DataFrame, candidates: DataFrame, out_dir: str) -> DataFrame:
    """Write the merged roster and the rejected candidates into a new run
    folder below ``out_dir``; return the merged roster as written."""
    import os
    from ..session import run_dir
    run = run_dir(out_dir)
    merged, rejected = merge_roster(roster, candidates)
    merged.write.parquet(os.path.join(run, "roster"))
    rejected.write.parquet(os.path.join(run, "rejects"))
    return roster.sparkSession.read.parquet(os.path.join(run, "roster")).select(*ROSTER_COLUMNS)
