"""File readers: check-in CSV, roster JSON and issue export JSON round trips.

All file contents are made up for the test.
"""

from __future__ import annotations

import json
import os

from workpulse.operators.issues import load_tracker_issues
from workpulse.sources import clean_checkins
from workpulse.sources.files import read_checkin_csv, read_issue_json, read_roster_json


def test_checkin_csv_with_quoted_line_breaks(spark, scratch):
    path = os.path.join(scratch, "attendance.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("emp_id,status,timestamp,check_in_time,notes\n")
        fh.write('e1,WFO,2024-01-30T09:05:00,09:05 AM,"doctor, then ""office""\nsecond line"\n')
        fh.write("E2,WFH,2024-01-30T10:40:00,,\n")
    rows = clean_checkins(read_checkin_csv(spark, path)).orderBy("line_no").collect()
    assert [(r.line_no, r.emp_id, r.status) for r in rows] == [(1, "E1", "WFO"), (2, "E2", "WFH")]
    assert rows[0].notes == 'doctor, then "office"\nsecond line'
    assert rows[1].check_in_time is None and rows[1].notes == ""
    assert str(rows[0].day) == "2024-01-30"


def test_roster_json_drops_demo_accounts_and_hashes(spark, scratch):
    path = os.path.join(scratch, "employees.json")
    roster = {"E1": {"password": "made-up-hash", "name": "Ada", "email": "a@example.com", "department": "X",
                     "role": "Developer"},
              "EMP001": {"password": "x", "name": "Demo", "email": "d@example.com", "department": "Demo",
                         "role": "Developer"},
              "e2": {"password": "y", "name": "Bo", "email": "", "department": None, "role": "admin"}}
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(roster, fh)
    rows = read_roster_json(spark, path).orderBy("position").collect()
    assert [(r.emp_id, r.name, r.position) for r in rows] == [("E1", "Ada", 0), ("E2", "Bo", 2)]
    assert "password" not in read_roster_json(spark, path).columns


def test_malformed_roster_gives_no_rows(spark, scratch):
    path = os.path.join(scratch, "broken.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("{not json")
    assert read_roster_json(spark, path).count() == 0


def test_issue_json_flattens(spark, scratch):
    path = os.path.join(scratch, "issues.json")
    issue = {"key": "OPS-7", "exported_at": "2024-02-01T10:00:00",
             "fields": {"summary": "s", "description": None, "status": {"name": "To Do"}, "priority": None,
                        "assignee": None, "reporter": {"displayName": "Ann"},
                        "created": "2024-01-15T10:22:31.000+0530", "updated": "2024-01-16T10:22:31.000+0530",
                        "issuetype": {"name": "Task"}, "labels": ["a"]}}
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps(issue) + "\n")
    r = load_tracker_issues(read_issue_json(spark, path), "https://tracker.example.com").first()
    assert (r.project, r.assignee, r.reporter, r.priority) == ("OPS", "Unassigned", "Ann", None)
    assert r.url == "https://tracker.example.com/browse/OPS-7"
