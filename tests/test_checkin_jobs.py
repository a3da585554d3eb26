"""Check-in forms, branch logs and uploads by name, on rows made up for the tests or against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import defaultdict

from reference_check import data_dir
from workpulse import reports
from workpulse.operators.staff_match import match_uploads_to_staff
from workpulse.plans.checkins import merge_branch_checkins, record_checkins
from workpulse.sources import Tables, schemas
from workpulse.sources.csv_text import parse_checkin_logs


def test_forms_are_stored_once(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    for _ in range(2):
        rows = record_checkins(t.raw("checkin_forms"), t.checkins(), os.path.join(scratch, "store")).collect()
        stored = spark.read.schema(schemas.CHECKINS).parquet(os.path.join(scratch, "store"))
        assert stored.count() == sum(r.accepted for r in rows) > 0
    assert stored.select("emp_id", "day").distinct().count() == stored.count()


def test_branch_checkins(spark, scratch):
    for scale in ("sf0.001", "sf0.01"):
        t = Tables(spark, data_dir(scale))
        out = os.path.join(scratch, scale)
        rows = merge_branch_checkins(t.raw("checkin_logs"), t.checkins(), f"{out}/store", f"{out}/aside").collect()
        known = {(r.emp_id, r.ts) for r in t.checkins().select("emp_id", "ts").collect()}
        groups, aside, present = defaultdict(list), 0, 0
        for r in parse_checkin_logs(t.raw("checkin_logs")).collect():
            if r.emp_id == "" or r.ts is None:
                aside += 1
            elif (r.emp_id, r.ts) in known:
                present += 1
            else:
                groups[r.emp_id, r.status, r.ts, r.check_in_time, r.notes].append((r.log_id, r.line_no))
        assert sorted((r.log_id, r.line_no, r.copies) for r in rows) == sorted((*min(g), len(g)) for g in groups.values())
        assert spark.read.parquet(f"{out}/aside").count() == aside
        store = spark.read.schema(schemas.CHECKINS).parquet(f"{out}/store")
        assert store.select("line_no").distinct().count() == len(rows)
        again = merge_branch_checkins(t.raw("checkin_logs"), t.checkins().unionByName(store), f"{out}/store", f"{out}/aside2")
        assert again.count() == 0


def test_branch_logs_with_large_numbers_are_stored_once(spark, scratch):
    # Made up for the test: two logs that share a line, with numbers that leave no room for more digits.
    head = "emp_id,status,timestamp,check_in_time,notes\r\n"
    lines = [f"E0000{k},WFO,2024-03-0{k}T09:00:00,,note" for k in (1, 2, 3)]
    logs = spark.createDataFrame([(2**63 - 1, "A", head + "\r\n".join(lines[:2])), (2**40, "B", head + "\r\n".join(lines[1:]))],
                                 schemas.RAW_CHECKIN_LOGS)
    none = spark.createDataFrame([], schemas.CHECKINS)
    store = os.path.join(scratch, "store")
    for run in range(2):
        rows = merge_branch_checkins(logs, none, store, f"{scratch}/aside{run}").collect()
        assert sorted((r.log_id, r.line_no, r.copies) for r in rows) == [(2**40, 1, 2), (2**40, 2, 1), (2**63 - 1, 1, 1)]
        stored = spark.read.schema(schemas.CHECKINS).parquet(store)
        assert stored.count() == stored.select("line_no").distinct().count() == 3


def test_names_match_however_they_are_typed(spark):
    roster = spark.createDataFrame([("e1", "Óriel  Tamsk", None, None, None, 1), ("E1", "Ann Lee", None, None, None, 2), ("E3", "Bo Ray", None, None, None, 3),
                                    ("E4", "Ray, Bo", None, None, None, 4), ("E5", "--", None, None, None, 5)], schemas.ROSTER)
    headers = ["employee name", "Emp_ID", "Name"]
    cells = [["tamsk, ÓRIEL", None, "Ann Lee"], ["Nobody", " e1 ", None], ["bo ray", "E9", None], ["--", "", None], [None, None, None], ["LEE ann", None, None]]
    rows = spark.createDataFrame([(1, k, headers, c) for k, c in enumerate(cells)] + [(2, 1, ["status"], ["done"])],
                                 "upload_id long, row_no long, headers array<string>, cells array<string>")
    found = {r.row_no: (r.emp_id, r.via) for r in match_uploads_to_staff(rows, roster).collect()}
    assert found == {0: ("e1", "name"), 1: ("e1", "id"), 2: (None, "ambiguous"), 3: (None, "unknown"), 4: (None, "unknown"), 5: ("E1", "name")}


def test_rows_to_review_are_written(spark):
    rows = reports.match_uploads_to_staff(spark, data_dir("sf0.01"))
    doubtful = rows.where("emp_id is null").count()
    newest = max(glob.glob(spark.conf.get("spark.checkpoint.dir").removeprefix("file:") + "/workpulse/uploads_to_review/*/*"), key=os.path.getmtime)
    assert 0 < doubtful == spark.read.parquet(newest).count()


def test_a_refused_form_and_an_unwritten_time(spark, scratch):
    ts = dt.datetime(2024, 3, 15, 9, 0, 0)
    forms = [(1, "e1", "Work from Home", None, None, ts), (2, "E1 ", "Work in Office", "09:00 AM", "n", ts),
             (3, "E2", "home", "", "n", ts.replace(microsecond=50)), (4, "E3", "On Leave", " ", "n", ts)]
    checkins = spark.createDataFrame([(1, "E3", "", ts, ts.date(), None, "")], schemas.CHECKINS)
    rows = record_checkins(spark.createDataFrame(forms, schemas.RAW_CHECKIN_FORMS), checkins, os.path.join(scratch, "s")).collect()
    assert {r.form_id: (r.accepted, r.status, r.check_in_time) for r in rows} == {
        1: (True, "WFH", "2024-03-15T09:00:00"), 2: (False, "WFO", "09:00 AM"), 3: (True, "No Status", "2024-03-15T09:00:00.000050"),
        4: (False, "On Leave", " ")}
