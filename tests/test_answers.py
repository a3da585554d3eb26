"""Missing reporters by loose headers, fact lines and daily chat answers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from workpulse.operators import assistant, compliance, retrieval, uploads
from workpulse.operators.search_index import digest_answers
from workpulse.plans.dashboards import read_search_index, rebuild_search_index
from workpulse.sources import clean_tasks, schemas

DAY = "2024-03-15"


def _roster(spark, *people):
    return spark.createDataFrame([(e, n, "", "Ops", "Dev", i) for i, (e, n) in enumerate(people)], schemas.ROSTER)


def _checkins(spark, *rows):
    ts = dt.datetime(2024, 3, 15, 9)
    return spark.createDataFrame([(i, e, s, ts, ts.date(), "09:00 AM", "") for i, (e, s) in enumerate(rows)], schemas.CHECKINS)


def test_names_count_only_where_no_id_matches(spark):
    roster = _roster(spark, ("E1", "Ann Lee"), ("E2", "Bob Ray"), ("E3", "Cy Fox"), ("E4", "Di Orr"))
    files = spark.createDataFrame([(1, ["Emp ID", "Name", "Date"]), (2, ["ID", "Employee Name", "Date"]), (3, ["Name", "Date"])],
                                  "file_id long, headers array<string>")
    rows = spark.createDataFrame([
        (1, 1, ["e1", "Bob Ray", DAY]),  # the ID matches, so this file's names don't count
        (2, 1, ["Z9", " cy ", DAY]),  # no ID matches, and the name is part of one on the roster
        (2, 2, ["Z8", "  ", DAY]),
        (3, 1, ["Di Orr", "2024-03-14"])], schemas.RAW_UPLOAD_ROWS)
    missing = uploads.missing_reporters_fallback(compliance.reporting_roster(roster), files, rows, DAY)
    assert sorted(r.emp_id for r in missing.collect()) == ["E2", "E4"]


def test_fact_lines_and_daily_answers(spark, scratch):
    roster = _roster(spark, ("E1", "Ann Lee"), ("E2", "Bob Ray"), ("E3", "Cy Fox"), ("E4", "Di Orr"))
    checkins = _checkins(spark, ("E2", "WFO"), ("E1", "WFH"), ("E3", "On Leave"))
    blank = {f.name: None for f in schemas.RAW_TASKS.fields}
    tasks = clean_tasks(spark.createDataFrame([
        blank | dict(seq=1, report_date=DAY, emp_id="E1", name="Ann Lee", status="Completed", performance=80.0),
        blank | dict(seq=2, report_date="2024-03-01", emp_id="E2", name="Bob Ray", status="Pending", performance=40.0)],
        schemas.RAW_TASKS))
    lines = {r.line_no: r.text for r in assistant.work_context(tasks, checkins, roster, DAY).collect()}
    assert sorted(lines) == [1, 2, 3, 4, 5, 6, 7]
    assert lines[2] == "Task reports: 2 rows, 1 dated 2024-03-15, from 2 employees."
    assert lines[4] == "Average performance: 60.0%."
    assert lines[6] == "Attendance: 3 of 4 employees present, 1 absent, ratio 75.0%."
    assert lines[7] == "Work modes today: 1 office, 1 home, 1 on leave."

    asked = {"Who is on leave?": ("agg_on_leave_today", "Employees on leave today (1):\nCy Fox (E3)"),
             "who checked-in today": ("agg_checked_in_today", "Checked-in today (3):\nAnn Lee\nBob Ray\nCy Fox"),
             "attendance ratio": ("agg_attendance_ratio_today", "Attendance ratio today: 75.0% (3/4 present)"),
             "list wfh": ("agg_wfh_today", "Working from home (WFH) today (1):\nAnn Lee (E1)"),
             "list wfo": ("agg_wfo_today", "In office (WFO) today (1):\nBob Ray (E2)"),
             "who was absent": (None, "Absent today: 1\nDi Orr (E4)")}
    chat = spark.createDataFrame([(1, i, "user", q) for i, q in enumerate([*asked, "employee dashboard orr", "tell me a joke"])],
                                 "session_id long, turn long, role string, content string")
    rebuild_search_index(roster, tasks, checkins, DAY, scratch)
    index = read_search_index(spark, scratch)
    answers = {r.question: r for r in assistant.answer_questions(chat, roster, tasks, checkins, DAY, index).collect()}
    assert {q: answers[q].answer for q in asked} == {q: answer for q, (_, answer) in asked.items()}
    assert answers["employee dashboard orr"].emp_id == "E4" and answers["tell me a joke"].answer == retrieval.CLARIFY_ANSWER
    intents = retrieval.classify_questions(retrieval.user_questions(chat), roster)
    daily = assistant.answer_daily_questions(intents, index.answers)
    assert {r.question: (r.doc_id, r.answer) for r in daily.collect()} == asked


def test_a_day_without_checkins(spark):
    roster = _roster(spark, ("E1", "Ann Lee"), ("E2", " "))
    answers = {r.intent: r.answer for r in digest_answers(roster, _checkins(spark, ("E1", "WFO")), "2024-03-16").collect()}
    nothing = "No matching information found."
    assert answers == {"leave": nothing, "checked_in": nothing, "wfh": nothing, "wfo": nothing,
                       "ratio": "Attendance ratio today: 0.0% (0/2 present)", "absent": "Absent today: 2\nAnn Lee (E1)\n  (E2)"}


def test_only_the_words_of_the_questions_are_read(spark, scratch):
    roster = _roster(spark, *[(f"E{i}", f"Ann{i} Lee") for i in range(50)])
    blank = {f.name: None for f in schemas.RAW_TASKS.fields} | dict(seq=1, name="Bo")
    rebuild_search_index(roster, clean_tasks(spark.createDataFrame([blank], schemas.RAW_TASKS)), _checkins(spark, ("E1", "WFO")), DAY, scratch)
    index = read_search_index(spark, scratch)
    asked = spark.createDataFrame([("ann7",)], "question string")
    found = retrieval.search_postings(asked, index.postings, index.documents, 1)
    assert [r.doc_id for r in found.collect()] == ["E7"]
    assert "dynamicpruning" in found._jdf.queryExecution().toString()
