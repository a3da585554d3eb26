"""Ingestion into the canonical stores and the roster dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources import clean_checkins, clean_tasks, load_roster, schemas
from ..sources.stores import append_new, latest_run
from ..sources.tables import files_version, read_raw


def ingest_task_workbooks(raw_tasks: DataFrame, store: str) -> DataFrame:
    """Clean raw task rows and append them to the task store (partitioned by
    report date, NULL dates in their own partition); seq values already
    stored are skipped.  Returns the whole store."""
    return append_new(clean_tasks(raw_tasks), store, schemas.TASKS, "seq", "report_date")


def current_task_store(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The task store at ``store``, after taking in what is new in ``folder``.

    Whoever needs a few days of tasks reads only their partitions, where the raw
    table would have to be read and cleaned as a whole.  As long as the table's
    files stay as they were at the last ingestion, nothing is ingested.
    """
    seen = f"{store}-taken/{files_version(spark, folder, 'tasks')}"
    if latest_run(spark, seen, "done") is None:
        ingest_task_workbooks(read_raw(spark, folder, "tasks", spread_scan=False), store)
        spark.range(1).write.parquet(f"{run_dir(seen)}/done")
    return spark.read.schema(schemas.TASKS).parquet(store).select(*schemas.TASKS.names)


def ingest_checkin_log(raw_checkins: DataFrame, store: str) -> DataFrame:
    """Clean the check-in log and append it to the attendance store
    (partitioned by day); line numbers already stored are skipped."""
    return append_new(clean_checkins(raw_checkins), store, schemas.CHECKINS, "line_no", "day")


def load_staff_roster(raw_staff: DataFrame, out_dir: str) -> DataFrame:
    """Write the roster dimension (no password hashes, no demo accounts) into
    a new run folder below ``out_dir`` and return it as written."""
    path = run_dir(out_dir)
    load_roster(raw_staff).write.parquet(path)
    return raw_staff.sparkSession.read.schema(schemas.ROSTER).parquet(path)


CANONICAL_TEXT = ["work_mode", "emp_id", "name", "project", "title", "assigned_by", "priority", "status",
                  "next_plan", "support_request", "availability"]


def union_task_versions(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union a store of an older column layout with new rows by column name.

    Rows of the existing store whose data columns are all NULL are dropped,
    columns outside the current layout (such as an old 'comments' column)
    are dropped, and absent columns become '' (text) or 0.0 (measures).
    Both sides are then cleaned like fresh reports.
    """
    def align(df: DataFrame) -> DataFrame:
        cols = []
        for f in schemas.RAW_TASKS.fields:
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.name in ("effort_hours", "performance"):
                cols.append(F.lit(0.0).alias(f.name))
            else:
                cols.append(F.lit("").cast(f.dataType).alias(f.name))
        return df.select(*cols)

    data_cols = [c for c in existing.columns if c != "seq"]
    kept = existing.dropna(how="all", subset=data_cols) if data_cols else existing
    return clean_tasks(align(kept).unionByName(align(new)))
