"""Uploaded report files: header mapping, validation, name standardization,
score backfill and per-file utilization metrics.

Uploads arrive as ``upload_files`` (one row per file with its header row)
and ``upload_rows`` (cells aligned with the headers).  Header mapping is a
small per-file table; cells are picked by position with ``get``, so no
upload is ever pivoted through Python.  Per-file switches ("this file has no
scores") are aggregates joined back by file_id, not driver-side decisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (exact_mean, is_blank, loose_date, percent, performance_tier, positive_zero, r2, strip_ws,
                         task_score, title_words)
from .textmatch import containment_pairs

CANONICAL = ("name", "emp_id", "performance", "status", "report_date")
RECOMMENDED = ("performance", "status", "report_date")
ACCEPTED_EXTENSIONS = ("csv", "xlsx")
# Cell texts that mean "no value" in an uploaded file.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def canonical_header(header: Column) -> Column:
    """The canonical field a header maps to, or NULL.

    Exact 'Name'/'name' or 'employee name'/'employee' (any case, trimmed) is
    name; 'emp_id'/'employee id' is emp_id; 'performance', 'performance (%)',
    'employee performance', 'perf' or exactly 'Employee Performance (%)' is
    performance; 'status', 'task_status', 'work status' or exactly 'Task
    Status' is status; 'date', 'submission date', 'report date' is report_date.
    """
    k = F.lower(strip_ws(header))
    return (F.when(header.isin("Name", "name") | k.isin("employee name", "employee"), F.lit("name"))
            .when(k.isin("emp_id", "employee id"), F.lit("emp_id"))
            .when(k.isin("performance", "performance (%)", "employee performance", "perf")
                  | (header == F.lit("Employee Performance (%)")), F.lit("performance"))
            .when(k.isin("status", "task_status", "work status") | (header == F.lit("Task Status")),
                  F.lit("status"))
            .when(k.isin("date", "submission date", "report date"), F.lit("report_date")))


def normalize_upload_columns(files: DataFrame) -> DataFrame:
    """One row per file and header position with its canonical field; ``used``
    marks the first header of each canonical field in the file."""
    h = files.select("file_id", F.posexplode("headers").alias("position", "header"))
    h = h.withColumn("canonical", canonical_header(F.col("header")))
    first = F.min("position").over(Window.partitionBy("file_id", "canonical"))
    return h.select("file_id", F.col("position").cast("int").alias("position"), "header", "canonical",
                    F.coalesce(F.col("canonical").isNotNull() & (F.col("position") == first),
                               F.lit(False)).alias("used"))


def file_layout(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: extension, row count and the 0-based position of the used
    header of each canonical field (NULL when absent)."""
    used = normalize_upload_columns(files).where("used")
    positions = used.groupBy("file_id").agg(
        *[F.max(F.when(F.col("canonical") == c, F.col("position"))).alias(f"{c}_pos") for c in CANONICAL])
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    layout = (files.select("file_id", "extension").join(positions, "file_id", "left")
              .join(counts, "file_id", "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0))))
    has_id = F.col("name_pos").isNotNull() | F.col("emp_id_pos").isNotNull()
    return layout.withColumn("has_identifier", has_id)


def validate_uploads(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Verdict per file: rows and an identifier column make it valid; absent
    recommended columns are listed as warnings."""
    layout = file_layout(files, rows)
    missing = F.filter(F.array(*[F.when(F.col(f"{c}_pos").isNull(), F.lit(c)) for c in RECOMMENDED]),
                       lambda x: x.isNotNull())
    return layout.select("file_id", "rows", "has_identifier",
                         ((F.col("rows") > 0) & F.col("has_identifier")).alias("valid"),
                         missing.alias("missing_recommended"))


def _cell(pos: str) -> Column:
    return F.get(F.col("cells"), F.col(pos))


def _raw_name() -> Column:
    """The used name cell, or the used emp_id cell in files without a name column."""
    return F.when(F.col("name_pos").isNotNull(), _cell("name_pos")).otherwise(_cell("emp_id_pos"))


def standardize_names(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct raw name cells with their standard spelling."""
    layout = file_layout(files, rows).select("file_id", "name_pos", "emp_id_pos")
    raw = rows.join(layout, "file_id").select(_raw_name().alias("raw_name")).distinct()
    return raw.select("raw_name", title_words("raw_name").alias("standard"))


def _missing_cell(cell: Column) -> Column:
    return cell.isNull() | strip_ws(cell).isin(*MISSING_TOKENS)


def _with_scores(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Rows of the given files with performance and backfilled."""
    joined = rows.join(layout, "file_id")
    perf_cell = F.when(F.col("performance_pos").isNotNull(), _cell("performance_pos"))
    status_cell = F.when(F.col("status_pos").isNotNull(), _cell("status_pos"))
    all_missing = (joined.groupBy("file_id")
                   .agg(F.bool_and(_missing_cell(perf_cell)).alias("all_missing")))
    scored = joined.join(all_missing, "file_id")
    backfill = F.col("performance_pos").isNull() | F.col("all_missing")
    text = strip_ws(perf_cell)
    given = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    computed = task_score(F.lit(None).cast("string"), status_cell)
    return scored.withColumn("performance", F.when(backfill, computed).otherwise(given)) \
        .withColumn("backfilled", backfill)


def backfill_performance(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Scores of valid files' rows: given where the file has any, else
    computed from the status cell with a NULL priority."""
    layout = file_layout(files, rows).where((F.col("rows") > 0) & F.col("has_identifier"))
    return _with_scores(rows, layout).select("file_id", "row_no", "performance", "backfilled")


def upload_rejects(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files that cannot be imported, with the first reason that applies."""
    layout = file_layout(files, rows)
    ext = F.lower(F.col("extension"))
    reason = (F.when(~F.coalesce(ext.isin(*ACCEPTED_EXTENSIONS), F.lit(False)),
                     F.concat(F.lit("unsupported file type: "), F.coalesce(F.col("extension"), F.lit(""))))
              .when(F.col("rows") == 0, F.lit("file has no rows"))
              .when(~F.col("has_identifier"), F.lit("no employee name or ID column")))
    return layout.select("file_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def import_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of accepted files with named fields: standardized name, emp_id,
    performance (backfilled per file), status and report date."""
    layout = file_layout(files, rows)
    accepted = layout.where(F.lower(F.col("extension")).isin(*ACCEPTED_EXTENSIONS)
                            & (F.col("rows") > 0) & F.col("has_identifier"))
    scored = _with_scores(rows, accepted)

    def cell(c: str) -> Column:
        return F.when(F.col(f"{c}_pos").isNotNull(), _cell(f"{c}_pos"))

    return scored.select("file_id", "row_no", title_words(_raw_name()).alias("name"),
                         cell("emp_id").alias("emp_id"), "performance", cell("status").alias("status"),
                         loose_date(cell("report_date")).alias("report_date"))


def _completed(col: str = "status") -> Column:
    return F.coalesce(F.lower(F.col(col)).contains("complet"), F.lit(False))


def overall_metrics(imports: DataFrame) -> DataFrame:
    """Per accepted file: employees, rows, score statistics, completions, dates.

    A file without any score has NULL statistics.
    """
    agg = imports.groupBy("file_id").agg(
        F.count_distinct("name").alias("employees"), F.count(F.lit(1)).alias("rows"),
        exact_mean("performance").alias("mean"), F.min("performance").alias("min"),
        F.max("performance").alias("max"), F.median("performance").alias("median"),
        F.count_if(_completed()).alias("completed"),
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"))
    return agg.select(
        "file_id", "employees", "rows",
        *[r2(F.col(c)).alias(c) for c in ("mean", "min", "max", "median")],
        "completed", percent(F.col("completed"), F.col("rows"), 2).alias("completion_rate"),
        "first_date", "last_date")


def employee_metrics(imports: DataFrame) -> DataFrame:
    """Per file and name: score statistics, completions, tier and difference
    from the file's unrounded mean."""
    file_mean = imports.groupBy("file_id").agg(exact_mean("performance").alias("file_mean"))
    agg = imports.where(F.col("name").isNotNull()).groupBy("file_id", "name").agg(
        exact_mean("performance").alias("mean"), F.max("performance").alias("max"),
        F.min("performance").alias("min"), F.count(F.lit(1)).alias("tasks"),
        F.count_if(_completed()).alias("completed"))
    mean = r2(F.col("mean"))
    return agg.join(file_mean, "file_id").select(
        "file_id", "name", mean.alias("mean"), r2(F.col("max")).alias("max"), r2(F.col("min")).alias("min"),
        "tasks", "completed", percent(F.col("completed"), F.col("tasks"), 2).alias("completion_rate"),
        performance_tier(mean).alias("tier"),
        positive_zero(r2(mean - F.col("file_mean"))).alias("diff"))


def performance_distribution(imports: DataFrame) -> DataFrame:
    """Per file: rows scoring >= 90, 70..<90 and < 70, and their shares."""
    p = F.col("performance")
    agg = imports.groupBy("file_id").agg(
        F.count_if(p >= 90).alias("excellent"), F.count_if((p >= 70) & (p < 90)).alias("good"),
        F.count_if(p < 70).alias("needs_improvement"), F.count(p).alias("scored"))
    return agg.select("file_id", "excellent", "good", "needs_improvement",
                      *[percent(F.col(c), F.col("scored"), 2).alias(f"{c}_pct")
                        for c in ("excellent", "good", "needs_improvement")])


def productivity_rates(imports: DataFrame) -> DataFrame:
    """Per file: shares of rows whose status contains 'complet' and 'progress'."""
    lowered = F.lower(F.col("status"))
    agg = imports.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(lowered.contains("complet"), F.lit(False))).alias("done"),
        F.count_if(F.coalesce(lowered.contains("progress"), F.lit(False))).alias("moving"))
    return agg.select("file_id", percent(F.col("done"), F.col("rows"), 2).alias("completion_rate"),
                      percent(F.col("moving"), F.col("rows"), 2).alias("in_progress_rate"))


def workload_balance(imports: DataFrame) -> DataFrame:
    """Per file: spread of rows per employee and whether the load is balanced."""
    per_name = (imports.where(F.col("name").isNotNull()).groupBy("file_id", "name")
                .agg(F.count(F.lit(1)).alias("n")))
    stats = per_name.groupBy("file_id").agg(
        F.avg("n").alias("mean"), F.max("n").alias("max"), F.min("n").alias("min"),
        F.stddev_samp("n").alias("sd"), F.count(F.lit(1)).alias("names"))
    files = imports.select("file_id").distinct()
    s = files.join(stats, "file_id", "left")
    none = F.col("names").isNull()
    balance = (F.when(none, F.lit("Unknown"))
               .when(F.coalesce(F.col("sd") < F.col("mean") / F.lit(2.0), F.lit(False)), F.lit("Balanced"))
               .otherwise(F.lit("Unbalanced")))
    return s.select("file_id", F.when(none, F.lit(0.0)).otherwise(r2(F.col("mean"))).alias("mean"),
                    F.coalesce(F.col("max"), F.lit(0)).alias("max"), F.coalesce(F.col("min"), F.lit(0)).alias("min"),
                    F.when(none, F.lit(0.0)).otherwise(r2(F.col("sd"))).alias("std_dev"), balance.alias("balance"))


def utilization_score(imports: DataFrame) -> DataFrame:
    """Per file: 0.6 x (excellent% + 0.7 x good%) + 0.4 x completion%, on the
    rounded shares, rounded and clamped to 0..100."""
    d = performance_distribution(imports)
    p = productivity_rates(imports)
    raw = (F.lit(0.6) * (F.col("excellent_pct") + F.lit(0.7) * F.col("good_pct"))
           + F.lit(0.4) * F.col("completion_rate"))
    return d.join(p, "file_id").select(
        "file_id", F.greatest(F.least(r2(raw), F.lit(100.0)), F.lit(0.0)).alias("score"))


# Header names a loosely headed report may use, tried in this order.
ID_HEADERS = ["Emp Id", "Employee ID", "Emp ID", "ID", "EmpID", "emp_id", "EmployeeID"]
NAME_HEADERS = ["Name", "Employee Name", "Employee", "Emp Name", "EmployeeName"]
DATE_HEADER = "Date"


def missing_reporters_fallback(expected: DataFrame, files: DataFrame, rows: DataFrame, as_of) -> DataFrame:
    """Expected reporters with no row dated as_of in any uploaded report.

    Each file is read through its first ID header (in :data:`ID_HEADERS`
    order).  Only when that matches nobody in the file, its name headers are
    tried in order and the first that matches anyone is used; trimmed,
    lower-cased names match when either contains the other, blank names
    never.  ``expected`` is the reporting roster.
    """
    as_of_c = F.lit(dt.date.fromisoformat(str(as_of))).cast("date")
    h = files.select("file_id", "headers",
                     (F.array_position("headers", DATE_HEADER) - 1).alias("date_pos"),
                     F.coalesce(*[F.when(F.array_position("headers", c) > 0, F.array_position("headers", c) - 1)
                                  for c in ID_HEADERS]).alias("id_pos"))
    today = (rows.join(h.where(F.col("date_pos") >= 0), "file_id")
             .where(loose_date(F.get(F.col("cells"), F.col("date_pos"))) == as_of_c))
    roster = expected.select("emp_id", "name", "email", "department", "role",
                             F.upper("emp_id").alias("rid"),
                             F.lower(strip_ws("name")).alias("rname"))
    ids = (today.where(F.col("id_pos").isNotNull())
           .select("file_id", F.upper(F.get(F.col("cells"), F.col("id_pos"))).alias("sid")).distinct())
    by_id = ids.join(roster, ids["sid"] == roster["rid"]).select("file_id", "emp_id").distinct()
    id_hit_files = by_id.select("file_id").distinct()
    # Name fallback for files whose ID column matched nobody (or that have none).
    names = today.join(id_hit_files, "file_id", "left_anti").select(
        "file_id", F.posexplode(F.array(*[F.array_position("headers", c) - 1 for c in NAME_HEADERS]))
        .alias("rank", "pos"), "cells")
    names = (names.where(F.col("pos") >= 0)
             .select("file_id", "rank", F.lower(strip_ws(F.get(F.col("cells"), F.col("pos")))).alias("sname"))
             .where(~is_blank("sname")).distinct())
    candidates = roster.where(~is_blank("rname")).select("emp_id", "rname")
    keyed = names.select(F.struct("file_id", "rank").alias("fr"), "sname")
    pairs = (containment_pairs(keyed, ["fr"], "sname", candidates, ["emp_id"], "rname")
             .unionByName(containment_pairs(candidates, ["emp_id"], "rname", keyed, ["fr"], "sname"))
             .select(F.col("fr.file_id").alias("file_id"), F.col("fr.rank").alias("rank"), "emp_id"))
    first_rank = pairs.groupBy("file_id").agg(F.min("rank").alias("rank"))
    by_name = pairs.join(first_rank, ["file_id", "rank"]).select("file_id", "emp_id")
    reported = by_id.unionByName(by_name).select("emp_id").distinct()
    return roster.join(reported, "emp_id", "left_anti").select("emp_id", "name", "email", "department", "role")
