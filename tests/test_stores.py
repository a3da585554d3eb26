"""Stores and exports: idempotent appends, partition layout, file round trips."""

from __future__ import annotations

import csv
import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from reference_check import data_dir
from workpulse.operators import attendance
from workpulse.operators import tasks as task_ops
from workpulse.plans import exports, ingest, tracker
from workpulse.plans.checkins import current_rolling_attendance
from workpulse.plans.imports import import_uploaded_reports
from workpulse.sources import clean_checkins, clean_tasks, read_raw, schemas


def test_task_ingestion_is_idempotent(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "tasks")
    store = os.path.join(scratch, "tasks")
    first = ingest.ingest_task_workbooks(raw, store).count()
    second = ingest.ingest_task_workbooks(raw, store).count()
    assert first == second == raw.count()
    assert os.path.isdir(os.path.join(store, "report_date=__HIVE_DEFAULT_PARTITION__"))
    again = ingest.ingest_task_workbooks(raw.where(F.col("seq") < 10), store)
    assert again.select("seq").distinct().count() == raw.select("seq").distinct().count()


def test_checkin_ingestion_is_idempotent(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "checkins")
    store = os.path.join(scratch, "att")
    assert ingest.ingest_checkin_log(raw, store).count() == raw.count()
    stored = ingest.ingest_checkin_log(raw, store)
    assert stored.count() == raw.count()
    # Quotes, commas and line breaks in notes survive the store.
    assert stored.where(F.col("notes").contains("\n")).count() == raw.where(F.col("notes").contains("\n")).count()


def test_employee_files_round_trip(spark, scratch):
    tasks = clean_tasks(read_raw(spark, data_dir("sf0.001"), "tasks"))
    out = os.path.join(scratch, "files")
    labels = {r.file_label: r.rows for r in exports.export_employee_files(tasks, out).collect()}
    for label, rows in labels.items():
        files = glob.glob(os.path.join(out, f"file_label={label}", "*.csv"))
        assert len(files) == 1, label
        frame = pd.read_csv(files[0])
        assert len(frame) == rows
        assert set(frame["availability"].dropna()) <= {"🟢 Underutilized", "🟡 Partially Busy", "🔴 Fully Busy",
                                                       "⚪ Unknown"}


def test_employee_files_keep_every_cell(spark, scratch):
    # Texts made up for the test, with all that a CSV reader can trip over.
    odd = ['say "hi", now', "C:\\logs\\", "  spaces  ", "two\nlines", '"', "\\\"", "", None]
    rows = [{f.name: None for f in schemas.TASKS.fields} | {"seq": k, "name": "Ann", "title": text, "next_plan": text}
            for k, text in enumerate(odd)]
    out = os.path.join(scratch, "files")
    exports.export_employee_files(spark.createDataFrame(rows, schemas.TASKS), out)
    (file,) = glob.glob(os.path.join(out, "file_label=Ann", "*.csv"))
    with open(file, newline="", encoding="utf-8") as text:
        back = list(csv.DictReader(text))
    assert [r["title"] for r in back] == [r["next_plan"] for r in back] == [text or "" for text in odd]
    assert [r["seq"] for r in back] == [str(k) for k in range(len(odd))]


def test_an_employee_folder_holds_the_file_alone(spark, scratch):
    tasks = clean_tasks(read_raw(spark, data_dir("sf0.001"), "tasks"))
    out = os.path.join(scratch, "files")
    labels = exports.export_employee_files(tasks, out).collect()
    assert sorted(os.listdir(out)) == sorted(["_SUCCESS", *[f"file_label={r.file_label}" for r in labels]])
    assert all(os.listdir(os.path.join(out, f"file_label={r.file_label}")) == ["tasks.csv"] for r in labels)


def test_version_union_drops_empty_rows_and_extra_columns(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "tasks")
    old = raw.drop("availability").withColumn("comments", F.lit("old note").cast("string"))
    empty = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in old.schema.fields])
    merged = ingest.union_task_versions(old.unionByName(empty), raw.limit(5))
    assert merged.count() == raw.count() + 5
    assert "comments" not in merged.columns
    assert merged.where(F.col("seq").isNull()).count() == 0


def test_issue_upsert_keeps_newest_version(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "tracker_issues")
    store = os.path.join(scratch, "issues")
    first = tracker.upsert_issues(raw, store, "https://tracker.example.com")
    second = tracker.upsert_issues(raw, store, "https://tracker.example.com")
    assert first.count() == second.count() == raw.select("key").distinct().count()
    assert sorted(map(tuple, first.select("key", "updated").collect())) == \
        sorted(map(tuple, second.select("key", "updated").collect()))


def test_upload_import_writes_rejects(spark, scratch):
    folder = data_dir("sf0.01")
    files, rows = read_raw(spark, folder, "upload_files"), read_raw(spark, folder, "upload_rows")
    accepted = import_uploaded_reports(files, rows, scratch)
    (run,) = glob.glob(os.path.join(scratch, "run-*"))
    rejects = spark.read.parquet(os.path.join(run, "rejects"))
    assert accepted.select("file_id").distinct().count() + rejects.count() == files.count()
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_summary_properties(spark):
    tasks = clean_tasks(read_raw(spark, data_dir("sf0.01"), "tasks"))
    s = task_ops.employee_summary(tasks)
    assert s.where(F.col("completed") + F.col("pending") != F.col("total")).count() == 0
    again = task_ops.employee_summary(tasks.repartition(13, "seq"))
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_large_employee_has_one_file(spark, scratch):
    tasks = clean_tasks(read_raw(spark, data_dir("sf0.001"), "tasks"))
    out = os.path.join(scratch, "files")
    labels = {r.file_label: r.rows for r in exports.export_employee_files(tasks, out).collect()}
    big = max(labels, key=labels.get)
    (file,) = glob.glob(os.path.join(out, f"file_label={big}", "*.csv"))
    assert len(pd.read_csv(file)) == labels[big]


def test_a_stored_key_with_another_date_is_not_stored_again(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "tasks").where("seq < 20")
    store = os.path.join(scratch, "tasks")
    ingest.ingest_task_workbooks(raw, store)
    moved = raw.withColumn("report_date", F.lit("2023-12-31"))
    assert ingest.ingest_task_workbooks(moved, store).count() == raw.count()
    checkins = read_raw(spark, data_dir("sf0.001"), "checkins").where("line_no < 20")
    log = os.path.join(scratch, "checkins")
    ingest.ingest_checkin_log(checkins, log)
    moved = checkins.withColumn("ts", F.col("ts") + F.expr("interval 3 days"))
    assert ingest.ingest_checkin_log(moved, log).count() == checkins.count()


def test_issue_urls_follow_a_new_address(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "tracker_issues")
    store = os.path.join(scratch, "issues")
    tracker.upsert_issues(raw, store, "https://old.example.com")
    moved = tracker.upsert_issues(raw, store, "https://new.example.com/")
    assert moved.where("url <> concat('https://new.example.com/browse/', key)").count() == 0


def test_an_export_rewrites_the_parts_of_its_issues_only(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "tracker_issues")
    store = os.path.join(scratch, "issues")
    before = tracker.upsert_issues(raw, store, "https://tracker.example.com")
    files = set(before.inputFiles())
    one = raw.where(F.col("key") == raw.first().key)
    after = tracker.upsert_issues(one, store, "https://tracker.example.com")
    assert len(files - set(after.inputFiles())) == 1 and len(set(after.inputFiles()) - files) == 1
    assert sorted(r.key for r in after.collect()) == sorted(r.key for r in before.collect())


def test_rolling_attendance_reads_new_lines_and_the_last_days(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "checkins")
    middle = raw.approxQuantile("line_no", [0.5], 0.0)[0]
    for part in (raw.where(F.col("line_no") <= middle), raw, raw):
        got = current_rolling_attendance(part, scratch, "2024-03-15")
        want = attendance.rolling_attendance(clean_checkins(part), "2024-03-15")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    days = {f.split("day=")[1][:10] for f in glob.glob(scratch + "/parts/*/*.parquet")}
    assert min(days) < "2024-02-14" and "PartitionFilters: [isnotnull(day" in got._jdf.queryExecution().toString()
