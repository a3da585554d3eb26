"""Canonical forms of the three core tables.

The cleaning is pure projection, so it fuses into the scan's codegen stage
and runs identically on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import blank_to_null, iso_date, strip_ws

# Demo accounts shipped with the roster file; they never report.
DEMO_IDS = ("EMP001", "EMP002", "EMP003", "EMP004", "EMP005")

TASK_COLUMNS = ["seq", "report_date", "work_mode", "emp_id", "name", "project", "title",
                "assigned_by", "priority", "status", "next_plan", "support_request",
                "availability", "effort_hours", "performance"]


def clean_emp_id(col) -> F.Column:
    """Trimmed, upper-cased ID; NULL when blank."""
    return F.upper(blank_to_null(col))


def clean_tasks(raw: DataFrame) -> DataFrame:
    """Coerce raw task rows into canonical tasks.

    report_date: stripped text read as yyyy-mm-dd, otherwise NULL.  emp_id:
    stripped and upper-cased, blank as NULL.  Missing effort and performance
    become 0.0.  Repeated submissions stay.
    """
    return raw.select(
        F.col("seq"),
        iso_date("report_date").alias("report_date"),
        F.col("work_mode"),
        clean_emp_id(F.col("emp_id")).alias("emp_id"),
        *[F.col(c) for c in ("name", "project", "title", "assigned_by", "priority", "status",
                             "next_plan", "support_request", "availability")],
        F.coalesce(F.col("effort_hours"), F.lit(0.0)).alias("effort_hours"),
        F.coalesce(F.col("performance"), F.lit(0.0)).alias("performance"),
    )


def clean_checkins(raw: DataFrame) -> DataFrame:
    """Canonical check-ins: upper-cased IDs, stripped status, blank check-in
    time as NULL, missing notes as '', and the calendar day of ``ts``."""
    return raw.select(
        F.col("line_no"),
        F.upper(strip_ws("emp_id")).alias("emp_id"),
        strip_ws("status").alias("status"),
        F.col("ts"),
        F.to_date(F.col("ts")).alias("day"),
        F.when(strip_ws("check_in_time") != F.lit(""), F.col("check_in_time")).alias("check_in_time"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
    )


def load_roster(staff: DataFrame) -> DataFrame:
    """The employee dimension: every staff row but the demo accounts."""
    return (staff.where(~F.col("emp_id").isin(*DEMO_IDS))
            .select("emp_id", "name", "email", "department", "role", "position"))


def roster_key(col="emp_id") -> F.Column:
    """Roster IDs as check-ins and tasks store them: trimmed, upper-cased."""
    return F.upper(strip_ws(col))
