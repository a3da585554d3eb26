"""A hand-worked fixture pins the formulas and the documented decisions.

All rows are made up for the test.  as_of is 2024-01-30 (a Tuesday).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workpulse.operators import attendance as att
from workpulse.operators import compliance, profiles, retrieval, uploads
from workpulse.operators import tasks as t
from workpulse.sources import clean_checkins, clean_tasks, load_roster, schemas

AS_OF = "2024-01-30"


@pytest.fixture(scope="module")
def roster(spark):
    rows = [("E1", "Ada Lane", "ada@example.com", "Eng", "Developer", 1),
            ("E2", "Bo Chen", "bo@example.com", "Eng", "Developer", 2),
            ("E3", "Cy Diaz", "cy@example.com", "Ops", "Analyst", 3),
            ("E4", "Di Egan", "di@example.com", "Ops", "Analyst", 4),
            ("ADMIN", "Root User", "root@example.com", "Ops", "Admin", 5)]
    return load_roster(spark.createDataFrame(rows, schemas.RAW_STAFF))


@pytest.fixture(scope="module")
def tasks(spark):
    def row(seq, date, emp, name, project, priority, status, avail, effort, perf):
        return (seq, date, "WFO", emp, name, project, f"task {seq}", "Lead", priority, status, "plan", None,
                avail, effort, perf)
    rows = [row(1, "2024-01-29", "E1", "Ada Lane", "Alpha", "High", "Completed", "Fully Busy", 4.0, 50.0),
            row(2, "2024-01-29", "E1", "Ada Lane", "Alpha", "Low", "In Progress", "Fully Busy", 4.0, 50.0),
            row(3, "2024-01-30", "E1", "Ada Lane", "Beta", "Critical", "Completed", "Underutilized", 2.0, 100.0),
            row(4, "2024-01-23", "E2", "Bo Chen", "Alpha", "Medium", "Completed", None, 2.5, 80.0),
            row(5, "2024-01-30", "e2", "Bo Chen", "Beta", "Medium", "Not Started", "Partially Busy", 8.0, 25.0),
            row(6, "2024-01-10", "E3", "Cy Diaz", "Beta", "Low", "Pending", None, 1.0, 100.0)]
    return clean_tasks(spark.createDataFrame(rows, schemas.RAW_TASKS))


@pytest.fixture(scope="module")
def checkins(spark):
    ts = dt.datetime
    rows = [(1, "E1", "WFO", ts(2024, 1, 29, 9, 0), "09:00 AM", ""),
            (2, "X9", "WFO", ts(2024, 1, 30, 8, 0), None, ""),
            (3, "E1", "WFO", ts(2024, 1, 30, 10, 30), "10:30 AM", ""),
            (4, "E2", "WFH", ts(2024, 1, 30, 10, 31), "10:31 AM", ""),
            (5, "E3", "On Leave", ts(2024, 1, 30, 11, 0), "2024-01-30T11:00:00", ""),
            (6, "E2", "WFO", ts(2024, 1, 30, 13, 0), "01:00 PM", "")]
    return clean_checkins(spark.createDataFrame(rows, schemas.RAW_CHECKINS))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_report_score_is_capped(tasks):
    got = {(r.emp_id, str(r.report_date)): r.performance for r in t.report_performance(tasks).collect()}
    assert got == {("E1", "2024-01-29"): 50.0, ("E1", "2024-01-30"): 100.0, ("E2", "2024-01-23"): 80.0,
                   ("E2", "2024-01-30"): 25.0, ("E3", "2024-01-10"): 100.0}


def test_task_scores_not_started_is_in_progress(tasks):
    got = {r.seq: (r.status_class, r.task_score) for r in t.task_scores(tasks).collect()}
    assert [got[i][1] for i in range(1, 7)] == [75.0, 16.25, 100.0, 50.0, 32.5, 7.5]
    assert got[5][0] == "in_progress"


def test_weighted_performance_uses_half_for_in_progress(tasks):
    got = by(t.weighted_performance(tasks), "name_key")
    assert (got["ada lane"].score, got["bo chen"].score, got["cy diaz"].score) == (93.75, 75.0, 30.0)


def test_task_kpis(tasks):
    r = t.task_kpis(tasks, AS_OF).first()
    assert (r.total_rows, r.rows_today, r.distinct_names, r.completed, r.mean_performance) == (6, 2, 3, 3, 67.5)


def test_leaderboard_ranks_mean_before_rate(tasks):
    rows = t.leaderboard(tasks).orderBy("rank").collect()
    assert [(r.rank, r.name, r.mean_performance, r.completion_rate) for r in rows] == [
        (1, "Cy Diaz", 100.0, 0.0), (2, "Ada Lane", 66.67, 66.67), (3, "Bo Chen", 52.5, 50.0)]


def test_weekly_summary_keeps_idle_employees(tasks):
    got = by(t.weekly_summary(tasks, AS_OF), "name")
    assert (got["Ada Lane"].tasks, got["Ada Lane"].mean_performance, got["Ada Lane"].effort,
            got["Ada Lane"].availability) == (3, 66.67, 10.0, "Fully Busy")
    assert (got["Bo Chen"].tasks, got["Bo Chen"].mean_performance, got["Bo Chen"].effort,
            got["Bo Chen"].availability) == (1, 25.0, 8.0, "Partially Busy")
    assert (got["Cy Diaz"].tasks, got["Cy Diaz"].mean_performance, got["Cy Diaz"].effort,
            got["Cy Diaz"].availability) == (0, None, 0.0, "Unknown")


def test_modal_versus_latest_project(roster, tasks):
    assert by(t.employee_scorecard(tasks), "name_key")["ada lane"].project == "Alpha"
    prof = by(profiles.performance_profile(roster, tasks, AS_OF), "emp_id")
    assert prof["E1"].latest_project == "Beta"
    assert prof["E2"].weekly_mean == 52.5


def test_missing_reporters_and_rate(roster, tasks):
    missing = compliance.missing_reporters(roster, tasks, AS_OF)
    assert sorted(r.emp_id for r in missing.collect()) == ["E3", "E4"]
    expected = compliance.reporting_roster(roster).count()
    assert expected == 4 and expected - missing.count() == 2


def test_empty_task_table_means_everybody_is_missing(spark, roster, tasks):
    empty = tasks.where(F.lit(False))
    assert compliance.missing_reporters(roster, empty, AS_OF).count() == 4


def test_blank_emails_do_not_collapse(spark):
    rows = [("A1", "One", "", "D", "Dev", 1), ("A2", "Two", None, "D", "Dev", 2),
            ("A3", "Three", "x@example.com", "D", "Dev", 3), ("A4", "Four", "X@example.com", "D", "Dev", 4)]
    rr = compliance.reporting_roster(load_roster(spark.createDataFrame(rows, schemas.RAW_STAFF)))
    got = sorted((r.email_key, r.emp_id) for r in rr.collect())
    assert got == [("A1", "A1"), ("A2", "A2"), ("x@example.com", "A4")]


def test_daily_attendance_counts_events(roster, checkins):
    r = att.daily_attendance_stats(checkins, roster, AS_OF).first()
    assert (r.present, r.wfo, r.wfh, r.on_leave, r.absent, r.ratio) == (4, 3, 1, 1, 0, 80.0)


def test_board_uses_latest_event(roster, checkins):
    rows = by(att.attendance_board(checkins, roster, AS_OF), "emp_id")
    assert {k: v.status for k, v in rows.items()} == {"E1": "WFO", "E2": "WFO", "X9": "WFO", "E3": "On Leave"}
    assert rows["E1"].checked_in == 4 and rows["E1"].rate == 100.0


def test_digest_uses_first_event(roster, checkins):
    r = att.attendance_digest(checkins, roster, AS_OF).first()
    assert r.wfo == ["X9 (X9)", "Ada Lane (E1)"] and r.wfh == ["Bo Chen (E2)"]
    assert r.on_leave == ["Cy Diaz (E3)"] and r.absent == 1
    assert r.absent_list == ["Di Egan (E4)", "Root User (ADMIN)"]
    assert sorted(r.emp_id for r in att.absentees(roster, checkins, AS_OF).collect()) == ["ADMIN", "E4"]


def test_late_arrivals_read_every_format(roster, checkins):
    assert sorted(r.emp_id for r in att.late_arrivals(checkins, roster, AS_OF).collect()) == ["E2", "E3"]
    legacy = att.late_arrivals(checkins, roster, AS_OF, legacy=True)
    assert [r.emp_id for r in legacy.collect()] == ["E2"]


def test_attendance_rate_by_events(roster, checkins):
    got = by(att.attendance_by_employee(checkins, roster, "2024-01-29", AS_OF), "emp_id")
    assert got["E1"].rate == 100.0
    legacy = by(att.attendance_by_employee(checkins, roster, "2024-01-29", AS_OF, legacy=True), "emp_id")
    assert legacy["E1"].rate == 50.0


def test_rolling_attendance_counts_distinct_days(checkins):
    r = by(att.rolling_attendance(checkins, AS_OF), "emp_id")["E2"]
    assert (r.w7_records, r.w7_days, r.w7_present_days, r.w7_rate) == (2, 1, 1, 100.0)


def test_cosine_search_keeps_zero_scores(spark):
    docs = spark.createDataFrame([("d1", "wfh wfh today", 1), ("d2", "leave today", 2), ("d3", "other", 3)],
                                 "doc_id string, text string, ord long")
    questions = spark.createDataFrame([("wfh today xyz",)], "question string")
    rows = retrieval.search_documents(questions, docs, k=5).orderBy("rank").collect()
    assert [r.doc_id for r in rows] == ["d1", "d2", "d3"]
    assert [round(r.score, 4) for r in rows] == [0.9487, 0.5, 0.0]


def test_upload_metrics(spark):
    headers = ["Name", "Task Status", "Employee Performance (%)", "Date"]
    files = spark.createDataFrame([(1, "week.csv", "csv", dt.datetime(2024, 2, 1), headers)], schemas.RAW_UPLOAD_FILES)
    cells = [["Ada Lane", "Completed", "50", "2024-01-29"], ["Ada Lane", "In Progress", "50", "2024-01-29"],
             ["Ada Lane", "Completed", "100", "2024-01-30"], ["Bo Chen", "Completed", "80", "2024-01-23"],
             ["Bo Chen", "Not Started", "25", "2024-01-30"], ["Cy Diaz", "Pending", "100", "2024-01-10"]]
    rows = spark.createDataFrame([(1, i + 1, c) for i, c in enumerate(cells)], schemas.RAW_UPLOAD_ROWS)
    imports = uploads.import_rows(files, rows)
    o = uploads.overall_metrics(imports).first()
    assert (o.mean, o.min, o.max, o.median, o.completion_rate) == (67.5, 25.0, 100.0, 65.0, 50.0)
    d = uploads.performance_distribution(imports).first()
    assert (d.excellent, d.good, d.needs_improvement) == (2, 1, 3)
    assert (d.excellent_pct, d.good_pct, d.needs_improvement_pct) == (33.33, 16.67, 50.0)
    p = uploads.productivity_rates(imports).first()
    assert (p.completion_rate, p.in_progress_rate) == (50.0, 16.67)
    w = uploads.workload_balance(imports).first()
    assert (w.mean, w.std_dev, w.balance) == (2.0, 1.0, "Unbalanced")
    assert uploads.utilization_score(imports).first().score == 47.0


def test_backfill_only_when_a_file_has_no_scores(spark):
    headers = ["name", "status", "perf"]
    files = spark.createDataFrame([(1, "a.csv", "csv", dt.datetime(2024, 2, 1), headers),
                                   (2, "b.csv", "csv", dt.datetime(2024, 2, 1), headers)], schemas.RAW_UPLOAD_FILES)
    rows = spark.createDataFrame([(1, 1, ["a", "Completed", "n/a"]), (1, 2, ["b", "Pending", None]),
                                  (2, 1, ["a", "Completed", "85%"]), (2, 2, ["b", "Pending", "70.5"])],
                                 schemas.RAW_UPLOAD_ROWS)
    got = {(r.file_id, r.row_no): (r.performance, r.backfilled)
           for r in uploads.backfill_performance(files, rows).collect()}
    assert got == {(1, 1): (50.0, True), (1, 2): (15.0, True), (2, 1): (None, False), (2, 2): (70.5, False)}


def test_one_bad_task_rejects_the_whole_report(spark, tasks, checkins):
    from workpulse.plans.submissions import validate_submissions
    broken = tasks.withColumn("effort_hours", F.when(F.col("seq") == 2, F.lit(0.0)).otherwise(F.col("effort_hours")))
    accepted, rejected = validate_submissions(broken)
    assert sorted(r.seq for r in accepted.collect()) == [3, 4, 5, 6]
    rej = sorted((r.seq, r.position, tuple(r.reasons)) for r in rejected.collect())
    assert rej == [(1, 1, ()), (2, 2, ("effort must be positive",))]


def test_both_id_and_name_headers_keep_the_name(spark):
    files = spark.createDataFrame([(1, "x.csv", "csv", dt.datetime(2024, 2, 1), ["emp_id", "Name"])],
                                  schemas.RAW_UPLOAD_FILES)
    rows = spark.createDataFrame([(1, 1, ["E1", " o'neil mary-jane "])], schemas.RAW_UPLOAD_ROWS)
    r = uploads.import_rows(files, rows).first()
    assert (r.name, r.emp_id) == ("O'Neil Mary-Jane", "E1")
