"""Streams equal their batch twins, survive restarts and drop late data.

Check-in rows are made up for the test and arrive as several files.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reference_check import data_dir
from workpulse.operators import attendance as att
from workpulse.operators import tasks as task_ops
from workpulse.sources import clean_checkins, clean_tasks, read_raw, schemas
from workpulse.streaming import checkins as stream_checkins
from workpulse.streaming import tasks as stream_tasks
from workpulse.streaming.common import read_stream

CHECKIN_TYPE = pa.schema([("line_no", pa.int64()), ("emp_id", pa.string()), ("status", pa.string()),
                          ("ts", pa.timestamp("us")), ("check_in_time", pa.string()), ("notes", pa.string())])


def d(day, hour=9):
    return dt.datetime(2024, 1, day, hour, 0)


FILES = [
    [(1, "E1", "WFO", d(1), "09:00 AM", ""), (2, "E2", "WFH", d(1, 8), None, "note, with comma"),
     (3, "E1", "WFH", d(1, 7), "07:00 AM", ""), (4, "e1 ", "WFO", d(2), "", None)],
    [(5, "E2", "WFO", d(3), None, ""), (6, "E1", "WFO", d(5), None, ""), (7, "E3", " WFH ", d(6), None, ""),
     (8, "E3", "On Leave", d(6, 8), None, "")],
    # Arrives after a restart: a new pair far behind the newest day (late),
    # a repeat of a stored pair and a new pair within the allowance.
    [(9, "E9", "WFO", d(1, 10), None, ""), (10, "E1", "WFH", d(5, 11), None, ""), (11, "E2", "WFO", d(6, 7), None, "")],
]


def write_file(folder, i, rows, arrives=None):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, type=f.type) for f, c in zip(CHECKIN_TYPE, cols)}, schema=CHECKIN_TYPE)
    path = os.path.join(folder, f"checkins-{i:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + (i if arrives is None else arrives),) * 2)  # streams take files by their time


def run_admission(spark, folder, base, delay):
    return stream_checkins.stream_checkin_admission(read_stream(spark, folder, "checkins", 1),
                                                    base + "/store", base + "/cp", delay)


def all_rows(spark):
    rows = [r for f in FILES for r in f]
    return clean_checkins(spark.createDataFrame(
        rows, "line_no long, emp_id string, status string, ts timestamp_ntz, check_in_time string, notes string"))


def test_admission_restart_and_late_rows(spark):
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, rows in enumerate(FILES[:2]):
        write_file(folder, i, rows)
    first = {(r.emp_id, str(r.day)): r.line_no for r in run_admission(spark, folder, base, 2).collect()}
    assert first == {("E1", "2024-01-01"): 1, ("E2", "2024-01-01"): 2, ("E1", "2024-01-02"): 4,
                     ("E2", "2024-01-03"): 5, ("E1", "2024-01-05"): 6, ("E3", "2024-01-06"): 7}
    write_file(folder, 2, FILES[2])
    second = {(r.emp_id, str(r.day)): r.line_no for r in run_admission(spark, folder, base, 2).collect()}
    assert second == {**first, ("E2", "2024-01-06"): 11}


@pytest.mark.parametrize("order", [*itertools.permutations(range(3)), (0, 0, 0)])
def test_admission_with_long_allowance_equals_batch(spark, order):
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, rows in enumerate(FILES):
        write_file(folder, i, rows, order[i])
    got = sorted(tuple(r) for r in run_admission(spark, folder, base, 1000)
                 .select("emp_id", "day", "line_no").collect())
    want = sorted(tuple(r) for r in att.dedupe_checkins(all_rows(spark), "first")
                  .select("emp_id", "day", "line_no").collect())
    assert got == want


def test_counts_restart_without_double_counting(spark):
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_file(folder, 0, FILES[0])
    def run():
        return stream_checkins.stream_attendance_counts(read_stream(spark, folder, "checkins", 1),
                                                        base + "/log", base + "/cp", 1000)

    run()
    write_file(folder, 1, FILES[1])
    write_file(folder, 2, FILES[2])
    got = sorted(tuple(r) for r in run().collect())
    want = sorted(tuple(r) for r in all_rows(spark).groupBy("day", "status").agg(F.count(F.lit(1)).alias("events"))
                  .collect())
    assert got == want


def test_summary_stream_equals_batch_after_restart(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "tasks")
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    cuts = [(None, 800), (800, 1600), (1600, None)]
    pieces = []
    for lo, hi in cuts:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") >= lo)
        if hi is not None:
            cond = cond & (F.col("seq") < hi)
        pieces.append(raw.where(cond).toPandas())

    def write(i):
        pq.write_table(pa.Table.from_pandas(pieces[i], preserve_index=False), os.path.join(folder, f"tasks-{i}.parquet"))

    def run():
        return stream_tasks.stream_employee_summary(read_stream(spark, folder, "tasks", 1), base + "/log", base + "/cp")

    write(0)
    run()
    write(1)
    write(2)
    got = sorted(tuple(r) for r in run().collect())
    want = sorted(tuple(r) for r in task_ops.employee_summary(clean_tasks(raw)).collect())
    assert got == want


def test_rows_within_the_allowance_are_admitted_and_others_dropped(spark):
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    # After a check-in on day 10 at 06:00: one 36 hours behind it, one five days.
    files = [[(1, "E1", "WFO", d(10, 6), None, "")], [(2, "E1", "WFH", d(10, 7), None, "")],
             [(3, "E2", "WFO", d(8, 18), None, ""), (4, "E3", "WFO", d(5, 6), None, "")]]
    for i, rows in enumerate(files):
        write_file(folder, i, rows)
    assert {r.emp_id for r in run_admission(spark, folder, base, 2).collect()} == {"E1", "E2"}


def test_reading_state_takes_the_snapshot_and_newer_updates(spark):
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run():
        return stream_checkins.stream_attendance_counts(read_stream(spark, folder, "checkins", 1), base + "/state",
                                                        base + "/cp", 1000)

    for i, rows in enumerate(FILES):
        write_file(folder, i, rows)
        read = run().inputFiles()
        assert len({os.path.dirname(f) for f in read}) == 1  # one snapshot, none of the earlier batches
    assert run().inputFiles() == read  # nothing new, nothing written


def test_a_mean_keeps_all_decimals(spark):
    folder, base = tempfile.mkdtemp(), tempfile.mkdtemp()
    row = {f.name: None for f in schemas.RAW_TASKS.fields} | {"seq": 1, "name": "Ann", "performance": 50.01499999}
    raw = spark.createDataFrame([row], schemas.RAW_TASKS)
    pq.write_table(raw.toArrow(), os.path.join(folder, "tasks-0.parquet"))
    (want,) = task_ops.employee_summary(clean_tasks(raw)).collect()
    (got,) = stream_tasks.stream_employee_summary(read_stream(spark, folder, "tasks", 1), base + "/state", base + "/cp").collect()
    assert got.mean_performance == want.mean_performance == 50.01
