"""Daily report submission: validate reports as whole units, fill work
modes, score, append to the task store and refresh the dashboards."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import is_blank
from ..operators import attendance as att
from ..operators import tasks as task_ops
from ..operators.ranking import positions
from ..sources import schemas
from ..session import run_dir
from ..sources.stores import append_new

REPORT_KEY = ["emp_id", "report_date"]


def _reasons() -> Column:
    """Why a single task row makes its report invalid (empty when it does not)."""
    checks = [
        (F.col("report_date").isNull(), "missing date"),
        (F.col("emp_id").isNull(), "missing employee ID"),
        (is_blank("name"), "missing name"),
        (is_blank("next_plan"), "missing plan for next day"),
        (is_blank("project"), "missing project"),
        (is_blank("title"), "missing task title"),
        (is_blank("assigned_by"), "missing assigner"),
        (is_blank("priority"), "missing priority"),
        (is_blank("status"), "missing status"),
        (~F.coalesce(F.col("effort_hours") > 0, F.lit(False)), "effort must be positive"),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(msg)) for c, msg in checks]), lambda x: x.isNotNull())


def check_reports(tasks: DataFrame) -> DataFrame:
    """Task rows with their reasons, ``bad``: whether their report fails, and the ``report_score``.

    A report is every task with the same emp_id and report_date (NULL being
    a value).  Verdict and score of a report are aggregates joined back, so a
    large report never has to fit one window partition.  One join brings both,
    as it moves whole rows.
    """
    checked = tasks.withColumn("reasons", _reasons())
    verdict = task_ops.report_performance(checked, bad=F.bool_or(F.size("reasons") > 0))
    v = verdict.select(*[F.col(c).alias(f"_{c}") for c in REPORT_KEY], "bad", F.col("performance").alias("report_score"))
    cond = None
    for c in REPORT_KEY:
        part = checked[c].eqNullSafe(v[f"_{c}"])
        cond = part if cond is None else cond & part
    return checked.join(v, cond).drop(*[f"_{c}" for c in REPORT_KEY])


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with their report's score, rejected rows with reasons and 1-based positions in seq order)."""
    accepted = checked.where(~F.col("bad")).drop("bad", "reasons")
    rejected_rows = checked.where(F.col("bad")).select("emp_id", "report_date", "seq", "reasons")
    rejected = positions(rejected_rows, REPORT_KEY, [F.col("seq").asc()]).select(
        "emp_id", "report_date", "position", "seq", "reasons")
    return accepted, rejected


def validate_submissions(tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted task rows, rejected task rows with reasons and positions)."""
    accepted, rejected = split_checked(check_reports(tasks))
    return accepted.drop("report_score"), rejected


def score_accepted(accepted: DataFrame, checkins: DataFrame) -> DataFrame:
    """Canonical rows of accepted reports with work mode filled and the
    report's score as performance."""
    out = att.fill_work_mode(accepted, checkins).withColumn("performance", F.col("report_score"))
    return out.select(*[f.name for f in schemas.TASKS.fields])


def submit_daily_reports(tasks: DataFrame, checkins: DataFrame, store: str, rejects_dir: str,
                         dashboards_dir: str | None = None, as_of=None) -> DataFrame:
    """Validate, write rejects (new run folder below ``rejects_dir``), append
    accepted rows to the task store and,
    when ``dashboards_dir`` is given, republish the dashboards from the
    store.  Returns the batch's accepted rows as stored.

    The checked batch is read by the rejects, the scores and the store
    append, so it is persisted for the run and released at the end.
    """
    from .dashboards import publish_dashboards
    checked = check_reports(tasks).persist()
    accepted, rejected = split_checked(checked)
    rejected.write.parquet(run_dir(rejects_dir))
    stored = append_new(score_accepted(accepted, checkins), store, schemas.TASKS, "seq", "report_date")
    checked.unpersist()
    if dashboards_dir is not None and as_of is not None:
        publish_dashboards(stored, as_of, dashboards_dir).collect()
    batch = tasks.select("seq")
    return stored.join(batch, "seq", "left_semi").select(
        "seq", "emp_id", "report_date", "work_mode", "priority", "status", "effort_hours", "performance")
