"""Check-ins from forms and branch offices into the attendance store, and stored daily attendance."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import strip_ws, work_mode_code
from ..operators.attendance import attendance_parts, rolling_from_parts
from ..operators.ranking import positions
from ..session import shared_dir
from ..sources import clean_checkins, schemas
from ..sources.csv_text import parse_checkin_logs
from ..sources.stores import append_new, gathered, read_store

PARTS = ("emp_id string, day date, events long, wfo long, wfh long, on_leave long, "
         "last struct<line_no: long, status: string>")
PEOPLE = "emp_id string, first_day date"
#: Line numbers in the store for check-ins that are in no central log: forms
#: from 2^40 on, branch offices after 2^61, in the order in which they are stored.
FORM_LINES = 2**40
BRANCH_LINES = 2**61


def current_rolling_attendance(raw_checkins: DataFrame, store: str, as_of) -> DataFrame:
    """rolling_attendance from stored daily parts, after adding those of new lines of the check-in log.

    The log only grows, so lines up to the last one taken in are not read again,
    and late lines add to their day.  Reading takes the parts of 31 days and one
    row per employee and run.
    """
    spark = raw_checkins.sparkSession
    parts, people = f"{store}/parts", f"{store}/people"
    known = read_store(spark, parts, T.StructType.fromDDL(PARTS))
    last = known.agg(F.max("last.line_no")).first()[0] if known is not None else None
    new = attendance_parts(clean_checkins(raw_checkins if last is None else raw_checkins.where(F.col("line_no") > last)))
    shared_dir(spark)
    new = new.checkpoint()
    if known is None or not new.isEmpty():
        # Employees first: if writing the parts fails, the lines are taken again and name nobody twice.
        new.groupBy("emp_id").agg(F.min("day").alias("first_day")).write.mode("append").parquet(people)
        gathered(new, "day").write.mode("append").partitionBy("day").parquet(parts)
    seen = spark.read.schema(PEOPLE).parquet(people).where(F.col("first_day") <= F.lit(str(as_of)).cast("date")).select("emp_id").distinct()
    return rolling_from_parts(spark.read.schema(PARTS).parquet(parts), seen, as_of)


def _written(ts: Column) -> Column:
    """yyyy-mm-ddTHH:MM:SS, and six digits of the second where it has any."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_trunc("second", ts).cast("timestamp_ntz") == ts, whole).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def review_forms(forms: DataFrame, checkins: DataFrame) -> DataFrame:
    """Each check-in form as a check-in, and whether it is accepted.

    An employee checks in once a day: a form is refused if the employee has a
    check-in on that day already or filed an earlier form.
    """
    read = forms.select(
        "form_id", F.upper(strip_ws("emp_id")).alias("emp_id"), F.to_date("submitted_at").alias("day"),
        work_mode_code("choice").alias("status"),
        F.coalesce(F.when(F.col("device_time") != "", F.col("device_time")), _written(F.col("submitted_at"))).alias("check_in_time"),
        F.coalesce("notes", F.lit("")).alias("notes"), F.col("submitted_at").alias("ts"))
    first = read.groupBy("emp_id", "day").agg(F.min("form_id").alias("form_id"))
    accepted = first.join(checkins.select("emp_id", "day"), ["emp_id", "day"], "left_anti").select(
        "form_id", F.lit(True).alias("accepted"))
    return read.join(accepted, "form_id", "left").select(
        "form_id", "emp_id", "day", F.coalesce("accepted", F.lit(False)).alias("accepted"), "status", "check_in_time", "notes", "ts")


def record_checkins(forms: DataFrame, checkins: DataFrame, store: str) -> DataFrame:
    """Append the accepted forms to the attendance store; return what became of every form.

    A rerun stores no form twice.
    """
    reviewed = review_forms(forms, checkins)
    append_new(reviewed.where("accepted").select((F.col("form_id") + FORM_LINES).alias("line_no"), *schemas.CHECKINS.names[1:]),
               store, schemas.CHECKINS, "line_no", "day")
    return reviewed.drop("ts")


def merge_branch_checkins(logs: DataFrame, checkins: DataFrame, store: str, set_aside: str) -> DataFrame:
    """Append what the branch offices' logs add to ``checkins`` to the attendance store.

    Lines without an employee or a readable time are written to the new folder
    ``set_aside``, with the reason.  Equal lines count as one check-in, also
    across logs, under the first log and line; ``copies`` says how many there
    were.  A check-in whose employee and time the store has is left out, so
    running again on the result adds nothing.

    The logs are parsed once and the merged check-ins kept, as both are read again.
    """
    spark = logs.sparkSession
    shared_dir(spark)
    rows = parse_checkin_logs(logs).checkpoint()
    reason = F.when(F.col("emp_id") == "", "no employee").when(F.col("ts").isNull(), "no readable time")
    rows.withColumn("reason", reason).where("reason is not null").write.parquet(set_aside)
    content = ["emp_id", "status", "ts", "day", "check_in_time", "notes"]
    merged = (rows.where(reason.isNull()).groupBy(*content)
              .agg(F.min(F.struct("log_id", "line_no")).alias("at"), F.count(F.lit(1)).alias("copies"))
              .join(checkins.select("emp_id", "ts"), ["emp_id", "ts"], "left_anti")
              .select("at.log_id", "at.line_no", "copies", *content).checkpoint())
    new, last = merged, BRANCH_LINES
    stored = read_store(spark, store, schemas.CHECKINS)
    if stored is not None:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in content]
        new = merged.alias("new").join(stored.alias("stored"), reduce(and_, same), "left_anti")
        last = max(last, stored.agg(F.max("line_no")).first()[0] or 0)
    numbered = positions(new, [], [F.col("log_id"), F.col("line_no")], name="place", kind="long")
    append_new(numbered.withColumn("line_no", F.col("place") + last).select(*schemas.CHECKINS.names),
               store, schemas.CHECKINS, "line_no", "day")
    return merged.select("log_id", "line_no", "emp_id", "status", "ts", "day", "copies")
