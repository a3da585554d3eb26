"""CSV texts, exports, repairs, chat history and dashboards, on rows made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reference_check import data_dir
from workpulse.operators import assistant, attendance
from workpulse.operators import tasks as task_ops
from workpulse.plans.dashboards import employee_history, publish_dashboards, read_dashboard, read_search_index, rebuild_search_index
from workpulse.plans.exports import export_csv
from workpulse.plans.repairs import remove_double_submissions
from workpulse.sources import Tables, clean_tasks, schemas
from workpulse.sources.csv_text import land_csv_uploads, parse_checkin_logs

TASK = dict(report_date="2024-03-15", work_mode="WFO", emp_id="E1", name="Ann", title="Plan", status="Completed",
            priority="High", effort_hours=1.0, performance=80.0, availability="Fully Busy")


def _tasks(spark, *changes):
    rows = [{f.name: None for f in schemas.RAW_TASKS.fields} | TASK | {"seq": i} | c for i, c in enumerate(changes)]
    return clean_tasks(spark.createDataFrame(rows, schemas.RAW_TASKS))


def _checkins(spark, *rows):
    made = [(i, emp, status, ts, ts.date(), "09:00 AM", notes) for i, (emp, status, ts, notes) in enumerate(rows)]
    return spark.createDataFrame(made, schemas.CHECKINS)


def _roster(spark, *people):
    return spark.createDataFrame([(e, n, "", "Ops", "Dev", i) for i, (e, n) in enumerate(people)], schemas.ROSTER)


NINE = dt.datetime(2024, 3, 15, 9, 0, 0, 123456)


def test_checkin_log_text(spark):
    text = ('emp_id,status,timestamp,check_in_time,notes\n e1 ,WFO,2024-03-15T09:00:00.5+05:30,09:00 AM,"a, ""b""\n\nc\\"\r\n\n'
            'E2,WFH,2024-02-30T09:00:00\n')
    rows = parse_checkin_logs(spark.createDataFrame([(1, text), (2, ""), (3, None)], "log_id long, content string")).collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, "E1", "WFO", dt.datetime(2024, 3, 15, 9, 0, 0, 500000), dt.date(2024, 3, 15), "09:00 AM", 'a, "b"\n\nc\\'),
        (1, 2, "E2", "WFH", None, None, None, "")]


def test_uploads_of_both_encodings(spark, scratch):
    files = {1: "\ufeffName, Note \r\nZoë,\r\n,\r\n".encode(), 2: "Name\nZoë\n".encode("latin-1"), 3: b"a\n1,2\n", 4: b"a,b\n",
             5: b"", 6: b'a,b\n""\n'}
    uploads = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "upload_id long, content binary")
    out = os.path.join(scratch, "uploads")
    rows = sorted(tuple(r) for r in land_csv_uploads(uploads, out).collect())
    assert rows == [(1, 1, ["Name", " Note "], ["Zoë", None]), (1, 2, ["Name", " Note "], [None, None]),
                    (2, 1, ["Name"], ["Zoë"]), (6, 1, ["a", "b"], [None, None])]
    assert sorted(r.upload_id for r in spark.read.parquet(out + "/rejects").collect()) == [3, 4, 5]


def test_logs_agree_with_a_csv_reader(spark):
    logs = Tables(spark, data_dir("sf0.01")).raw("checkin_logs")
    expected = sum(len([r for r in csv.reader(row.content.splitlines(keepends=True)) if r]) - 1 for row in logs.collect())
    notes = {(row.log_id, i): (r + [""] * 5)[4] for row in logs.collect()
             for i, r in enumerate(r for r in csv.reader(row.content.splitlines(keepends=True)) if r) if i}
    found = {(r.log_id, r.line_no): r.notes for r in parse_checkin_logs(logs).collect()}
    assert len(found) == expected and found == notes


def test_attendance_csv_round_trip(spark, scratch):
    odd = ['say "hi", then\nleave', "C:\\logs\\", "  spaces  ", "", '"']
    sheet = attendance.attendance_sheet(_checkins(spark, *[("E1", "WFO", NINE, n) for n in odd]),
                                        _roster(spark, ("E1", "Ann")), "2024-03-15", "2024-03-15")
    rows = export_csv(sheet, os.path.join(scratch, "csv")).collect()
    back = []
    for path in glob.glob(os.path.join(scratch, "csv", "*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            back += list(csv.DictReader(file))
    assert sorted((int(r["line_no"]), r["notes"], r["name"], r["ts"]) for r in back) == \
        sorted((r.line_no, r.notes, "Ann", NINE.isoformat()) for r in rows)
    assert len(rows) == len(odd)


def test_reports_against_attendance(spark):
    checkins = _checkins(spark, ("E1", "WFH", NINE, ""), ("E1", "WFO", NINE, ""), ("E2", "WFO", NINE, ""), ("", "WFO", NINE, ""))
    tasks = _tasks(spark, {}, {"work_mode": " WFH "}, {"work_mode": None}, {"emp_id": "E3"}, {"emp_id": None})
    found = attendance.reconcile_reports(checkins, tasks, "2024-03-15", "2024-03-15").drop("day").collect()
    assert sorted(map(tuple, found), key=str) == [("E1", 2, 3, "WFO", 1), ("E2", 1, 0, "WFO", 0), ("E3", 0, 1, None, 0)]


def test_double_submissions(spark, scratch):
    tasks = _tasks(spark, {}, {}, {"title": "plan"}, {"report_date": None}, {"report_date": None}, {})
    out = os.path.join(scratch, "repaired")
    kept = remove_double_submissions(tasks, out)
    assert sorted((r.seq, r.copies) for r in kept.collect()) == [(0, 3), (2, 1), (3, 2)]
    removed = spark.read.parquet(out + "/quarantine")
    assert sorted((r.seq, r.kept_seq) for r in removed.collect()) == [(1, 0), (4, 3), (5, 0)]
    store = spark.read.schema(schemas.TASKS).parquet(out + "/tasks")
    assert remove_double_submissions(store, os.path.join(scratch, "again")).where("copies > 1").count() == 0


@pytest.mark.parametrize("question, answer", [
    ("What is the RATIO?", "Attendance ratio today: 50.0%"),
    ("who checked in", "Today's check-ins: 1, WFO=1, WFH=0, Leave=0"),
    ("performance and status", "Average performance (%): 80.0"),
    ("on leave?", "Work mode counts (Fully Busy/WFO=1, Partially Busy/WFH=0, Underutilized=0)"),
    ("hello", "Please specify: overall stats or a specific employee (name/ID)."),
])
def test_company_answers(spark, question, answer):
    chat = spark.createDataFrame([(1, 1, "user", question)] * 2, "session_id long, turn long, role string, content string")
    found = assistant.answer_company_questions(chat, _roster(spark, ("E1", "Ann"), ("E2", "Bo")), _tasks(spark, {}),
                                               _checkins(spark, ("E1", "WFO", NINE, "")), "2024-03-15")
    assert [tuple(r) for r in found.collect()] == [(1, 1, question, answer)]


def test_employee_answer_is_logged(spark, scratch):
    chat = spark.createDataFrame([("user", "How is employee Ann Lee doing?")], "role string, content string")
    tables = _roster(spark, ("E1", "Ann Lee")), _tasks(spark, {"name": "Ann Lee"}), _checkins(spark, ("E1", "WFO", NINE, ""))
    rebuild_search_index(*tables, "2024-03-15", os.path.join(scratch, "index"))
    answers = assistant.answer_questions(chat, *tables, "2024-03-15", read_search_index(spark, os.path.join(scratch, "index")))
    (row,) = assistant.log_answers(answers, os.path.join(scratch, "history")).collect()
    assert row.emp_id == "E1" and "Today: WFO." in row.answer and "Tasks: 1 total, 1 completed" in row.answer
    turns = spark.read.parquet(os.path.join(scratch, "history")).orderBy("part").collect()
    assert [(t.role, t.content) for t in turns] == [("user", row.question), ("assistant", row.answer)]


def test_half_written_dashboards_are_ignored(spark, scratch):
    publish_dashboards(_tasks(spark, {}), "2024-03-15", scratch)
    publish_dashboards(_tasks(spark, {}, {"name": "Bo"}), "2024-03-15", scratch)
    broken = os.path.join(scratch, "run-999999999999999-broken")
    spark.range(1).select(F.lit("Cy").alias("name")).write.parquet(os.path.join(broken, "summary"))
    assert sorted(r.name for r in read_dashboard(spark, scratch, "summary").collect()) == ["Ann", "Bo"]


def test_dashboards_from_stored_parts_equal_those_from_all_tasks(spark, scratch):
    tasks = Tables(spark, data_dir("sf0.001")).tasks()
    middle = tasks.approxQuantile("seq", [0.5], 0.0)[0]
    rows = {}
    for part in (tasks.where(F.col("seq") <= middle), tasks, tasks):
        listing = publish_dashboards(part, "2024-03-15", scratch).collect()
        rows[len(rows)] = sum(r.rows for r in listing if r.table == "history")
        want = {"summary": task_ops.employee_summary(part), "ranking": task_ops.leaderboard(part),
                "weekly": task_ops.weekly_summary(part, "2024-03-15"), "weekly_totals": task_ops.weekly_totals(part, "2024-03-15")}
        for name, table in want.items():
            got = read_dashboard(spark, scratch, name)
            assert got.columns == table.columns
            assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, table.collect()), key=str), name
    # The third run had nothing to add; the second only added the later half.
    assert rows[0] < rows[1] == rows[2] and len([r for r in listing if r.table == "history"]) == 2
    history = task_ops.task_history(tasks)
    busiest = history.groupBy("name").count().orderBy(F.desc("count")).first().name
    got = employee_history(spark, scratch, busiest)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, history.where(F.col("name") == busiest).collect()))


def test_search_index_of_profiles_and_digests(spark, scratch):
    roster = _roster(spark, ("E1", "Ann Lee"), ("E2", "Bob"), ("E3", "Cy"), ("E4", "Di"))
    tasks = _tasks(spark, {}, {"performance": 20.0, "status": "Pending"})
    checkins = _checkins(spark, ("E2", "WFO", NINE, ""), ("E1", "WFO", NINE, ""), ("X9", "On Leave", NINE, ""))
    out = os.path.join(scratch, "index")
    for _ in range(2):
        rows = rebuild_search_index(roster, tasks, checkins, "2024-03-15", out).collect()
    texts = {
        "E1": "employee Ann Lee E1 performance 50.0 rating Fair availability Fully Busy tasks 2 completed 1 in_progress 0 "
              "pending 1 attendance weekly 1/1 monthly 1/1 status WFO checkin 09:00 AM",
        "E3": "employee Cy E3 performance 0.0 rating Needs Improvement availability Unknown tasks 0 completed 0 in_progress 0 "
              "pending 0 attendance weekly 0/0 monthly 0/0 status Unknown checkin",
        "agg_checked_in_today": "checked in today 3 employees: Ann Lee; Bob; X9",
        "agg_on_leave_today": "on leave today 1 employees: X9 (X9)",
        "agg_wfo_today": "in office WFO today 2 employees: Bob (E2); Ann Lee (E1)",
        "agg_wfh_today": "working from home WFH today 0 employees:",
        "agg_attendance_ratio_today": "attendance ratio today 75.0% present 3 absent 1 total 4"}
    assert {r.doc_id for r in rows} == {*texts, "E2", "E4"}
    for doc, text in texts.items():
        want = Counter(text.lower().split())
        length = sum(n * n for n in want.values()) ** 0.5
        assert {r.term: r["count"] for r in rows if r.doc_id == doc} == want
        assert {r.term: r.weight for r in rows if r.doc_id == doc} == pytest.approx({t: n / length for t, n in want.items()})
