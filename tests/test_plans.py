"""Physical plans: no Python workers, filters reach the scan, no Cartesian products."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import re

import pytest

from reference_check import data_dir
from workpulse import reports
from workpulse.operators.issues import issue_payloads
from workpulse.plans import ingest
from workpulse.plans.ingest import current_task_store
from workpulse.plans.submissions import check_reports, score_accepted, split_checked
from workpulse.sources import Tables
from workpulse.sources.stores import gathered

READ_ONLY = ["leaderboard", "employee_summary", "weekly_summary", "employee_scorecard", "performance_profile",
             "daily_attendance_stats", "attendance_board", "attendance_digest", "rolling_attendance",
             "missing_by_email", "missing_reporters", "link_employees", "classify_questions",
             "overall_metrics", "search_issues", "plan_transitions", "attach_work_mode", "answer_chat_questions"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert marker not in text, marker


def test_day_filter_reaches_the_scan(spark):
    text = plan_text(reports.daily_attendance_stats(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text


def test_password_hash_is_never_read(spark):
    text = plan_text(reports.load_staff_roster(spark, data_dir("sf0.001")))
    assert "password_hash" not in text


def test_column_pruning(spark):
    text = plan_text(reports.daily_submissions(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<report_date:string>" in text


@pytest.mark.parametrize("name", ["filter_tasks", "weekly_totals", "missing_reporters", "missing_by_email", "submission_rate",
                                  "reminder_outbox"])
def test_dated_reports_read_their_days_only(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert re.search(r"PartitionFilters: \[isnotnull\(report_date", text)


def test_payloads_of_a_week_read_that_week(spark):
    tasks = reports._dated_tasks(spark, data_dir("sf0.001"))
    assert re.search(r"PartitionFilters: \[isnotnull\(report_date", plan_text(issue_payloads(tasks, "2024-03-08", "2024-03-15", "OPS")))


def test_the_store_moves_each_row_once(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(ingest, "ingest_task_workbooks", lambda raw, store: (plans.append(plan_text(raw)), raw.write.parquet(store)))
    current_task_store(spark, data_dir("sf0.001"), os.path.join(scratch, "store"))
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_rows_go_to_the_store_without_being_held_in_memory(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "2000")
    text = plan_text(gathered(Tables(other, data_dir("sf0.001"), spread_scan=False).tasks(), "report_date"))
    assert re.search(r"hashpartitioning\(report_date#\d+, 200\), REBALANCE_PARTITIONS_BY_COL", text)


def test_a_submitted_task_is_joined_to_its_report_and_its_checkin_only(spark):
    t = Tables(spark, data_dir("sf0.001"))
    accepted, _ = split_checked(check_reports(t.tasks()))
    assert score_accepted(accepted, t.checkins())._jdf.queryExecution().analyzed().toString().count("Join ") == 3  # the check stands in both branches


def test_the_store_takes_in_new_files_only(spark, scratch):
    folder, store = os.path.join(scratch, "tables"), os.path.join(scratch, "store")
    raw = spark.read.parquet(data_dir("sf0.001") + "/tasks.parquet")
    raw.where("seq < 100").write.parquet(folder + "/tasks.parquet")
    assert current_task_store(spark, folder, store).count() == 100
    written = set(glob.glob(store + "/*/*.parquet"))
    assert current_task_store(spark, folder, store).count() == 100 and set(glob.glob(store + "/*/*.parquet")) == written
    raw.where("seq between 100 and 149").write.mode("append").parquet(folder + "/tasks.parquet")
    assert current_task_store(spark, folder, store).count() == 150 and set(glob.glob(store + "/*/*.parquet")) > written
