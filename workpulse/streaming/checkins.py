"""Check-in streams: one admitted check-in per employee and day, and live
counts per day and status.

Watermarks need a TimestampType column, so event time is the check-in's day
(midnight) as a timestamp.  The watermark trails the newest day seen by the
lateness allowance and one day more, because a check-in may be most of a day
later than its midnight.  State for older days is dropped, and rows for days
behind the watermark are late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import clean_checkins
from ..sources.stores import read_store, touched_partitions
from .common import keep_current, run_available

ADMITTED = T.StructType([
    T.StructField("emp_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("line_no", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("ts", T.TimestampNTZType())])

COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("events", T.LongType())])


def _with_event_day(raw_stream: DataFrame, delay_days: int) -> DataFrame:
    clean = clean_checkins(raw_stream)
    return (clean.withColumn("day_start", F.col("day").cast("timestamp"))
            .withWatermark("day_start", f"{int(delay_days) + 1} days"))


def admission_updates(raw_stream: DataFrame, delay_days: int = 2) -> DataFrame:
    """Per (emp_id, day) the check-in with the smallest line_no seen so far."""
    ev = _with_event_day(raw_stream, delay_days)
    best = ev.groupBy("emp_id", "day_start").agg(
        F.min_by(F.struct("day", "line_no", "status", "ts"), "line_no").alias("r"))
    return best.select("emp_id", "r.day", "r.line_no", "r.status", "r.ts")


def _first(rows: DataFrame) -> DataFrame:
    """One row per (emp_id, day): the one with the smallest line_no."""
    first = rows.groupBy("emp_id", "day").agg(F.min_by(F.struct("line_no", "status", "ts"), "line_no").alias("r"))
    return first.select("emp_id", "day", "r.line_no", "r.status", "r.ts")


def _admit(batch: DataFrame, store: str) -> None:
    """Append pairs that are new or come earlier in the log than the stored row.

    A replayed batch adds nothing.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    existing = read_store(spark, store, ADMITTED)
    new = batch
    if existing is not None:
        stored = _first(touched_partitions(batch, "day", existing)).select("emp_id", "day", F.col("line_no").alias("stored"))
        new = batch.join(stored, ["emp_id", "day"], "left").where("stored is null or line_no < stored")
    new.select(*[f.name for f in ADMITTED.fields]).write.mode("append").partitionBy("day").parquet(store)
    batch.unpersist()


def stream_checkin_admission(raw_stream: DataFrame, store: str, checkpoint: str, delay_days: int = 2) -> DataFrame:
    """Run admission over everything available and return the admitted check-ins.

    Files can arrive in any order: the store only grows, and of the rows it has
    for an employee and day the one with the smallest line_no counts.
    """
    spark = raw_stream.sparkSession
    updates = admission_updates(raw_stream, delay_days)
    run_available(updates.writeStream.outputMode("update").foreachBatch(lambda df, _: _admit(df, store)),
                  checkpoint)
    stored = read_store(spark, store, ADMITTED)
    return _first(stored) if stored is not None else spark.createDataFrame([], ADMITTED)


def attendance_count_updates(raw_stream: DataFrame, delay_days: int = 2) -> DataFrame:
    ev = _with_event_day(raw_stream, delay_days)
    return (ev.groupBy("day_start", "status").agg(F.count(F.lit(1)).alias("events"))
            .select(F.to_date("day_start").alias("day"), "status", "events"))


def stream_attendance_counts(raw_stream: DataFrame, state: str, checkpoint: str, delay_days: int = 2) -> DataFrame:
    """Keep counts per (day, status) current; returns the latest counts."""
    return keep_current(attendance_count_updates(raw_stream, delay_days), state, checkpoint, ["day", "status"], COUNTS)
