"""Ready-to-run reports over a folder of raw tables.

Each function takes a session and a folder holding ``<table>.parquet`` files
and returns the report as a lazy DataFrame, with the documented default
parameters.  They are thin: read with declared schemas, clean, call the
operator.  Jobs that write stores use the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import attendance as att_ops
from .operators import compliance as comp_ops
from .operators import issues as issue_ops
from .operators import assistant as assistant_ops
from .operators import profiles as profile_ops
from .operators import retrieval as retrieval_ops
from .operators import tasks as task_ops
from .operators import uploads as upload_ops
from .sources import Tables

# Reporting day used when none is given (the reference clock of the reports).
DEFAULT_AS_OF = "2024-03-15"
# An employee name for the single-employee views.
DEFAULT_EMPLOYEE = "Oriel Tamsk"
# Pattern for the free-text row search.
DEFAULT_SEARCH = "block|urgent|waiting"
# Column selections for the column filter.
DEFAULT_SELECTIONS = {"status": "Completed", "priority": "High"}


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _dated_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks from the store by report date, for reports that need a few days only."""
    from .plans.ingest import current_task_store
    from .session import job_dir
    return current_task_store(spark, folder, job_dir(spark, "task_store", _folder_id(folder)))


# ------------------------------------------------------------------ task dashboards

def employee_summary(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.employee_summary(_t(spark, folder).tasks())


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.leaderboard(_t(spark, folder).tasks())


def task_kpis(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return task_ops.task_kpis(_t(spark, folder).tasks(), as_of)


def weekly_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return task_ops.weekly_summary(_t(spark, folder).tasks(), as_of)


def weekly_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return task_ops.weekly_totals(_dated_tasks(spark, folder), as_of)


def task_scores(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.task_scores(_t(spark, folder).tasks())


def report_performance(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.report_performance(_t(spark, folder).tasks())


def weighted_performance(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.weighted_performance(_t(spark, folder).tasks())


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.value_distribution(_t(spark, folder).tasks())


def daily_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.daily_submissions(_t(spark, folder).tasks())


def performance_overview(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.performance_overview(_t(spark, folder).tasks())


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.employee_scorecard(_t(spark, folder).tasks())


def latest_performance(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.latest_performance(_t(spark, folder).tasks())


def latest_availability(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.latest_availability(_t(spark, folder).tasks())


def availability_labels(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.availability_labels(_t(spark, folder).tasks())


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.facet_values(_t(spark, folder).tasks())


def task_history(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.task_history(_t(spark, folder).tasks())


def arrival_preview(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return task_ops.arrival_preview(_t(spark, folder).tasks(), n)


def flag_support_requests(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.flag_support_requests(_t(spark, folder).tasks())


def filter_tasks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, **filters) -> DataFrame:
    return task_ops.filter_tasks(_dated_tasks(spark, folder), as_of, **filters)


def search_rows(spark: SparkSession, folder: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    return task_ops.search_rows(_t(spark, folder).tasks(), pattern)


def filter_by_columns(spark: SparkSession, folder: str, selections=None) -> DataFrame:
    return task_ops.filter_by_columns(_t(spark, folder).tasks(),
                                      DEFAULT_SELECTIONS if selections is None else selections)


def employee_tasks(spark: SparkSession, folder: str, name: str = DEFAULT_EMPLOYEE) -> DataFrame:
    return task_ops.employee_tasks(_t(spark, folder).tasks(), name)


# ------------------------------------------------------------------ attendance

# Time the check-in history looks back from when none is given.
DEFAULT_NOW = "2024-03-15 18:00:00"


def _range(as_of, days: int = 14):
    import datetime as dt
    end = dt.date.fromisoformat(str(as_of))
    return end - dt.timedelta(days=days), end


def enrich_attendance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.enrich_attendance(t.checkins(), t.roster())


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.current_status(t.roster(), t.checkins())


def absentees(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.absentees(t.roster(), t.checkins(), as_of)


def already_checked_in(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.already_checked_in(t.roster(), t.raw("checkins"), as_of)


def attach_work_mode(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.attach_work_mode(t.tasks(), t.checkins())


def dedupe_checkins(spark: SparkSession, folder: str, keep: str = "first") -> DataFrame:
    return att_ops.dedupe_checkins(_t(spark, folder).checkins(), keep)


def filter_attendance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.filter_attendance(t.checkins(), t.roster(), as_of, **kw)


def attendance_history(spark: SparkSession, folder: str, now=DEFAULT_NOW, days: int = 30,
                       emp_id=None) -> DataFrame:
    return att_ops.attendance_history(_t(spark, folder).checkins(), now, days, emp_id)


def late_arrivals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, threshold="10:30") -> DataFrame:
    t = _t(spark, folder)
    return att_ops.late_arrivals(t.checkins(), t.roster(), as_of, threshold)


def checkin_display(spark: SparkSession, folder: str) -> DataFrame:
    return att_ops.checkin_display(_t(spark, folder).checkins())


def daily_attendance_stats(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.daily_attendance_stats(t.checkins(), t.roster(), as_of)


def attendance_board(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.attendance_board(t.checkins(), t.roster(), as_of)


def attendance_digest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.attendance_digest(t.checkins(), t.roster(), as_of)


def attendance_trend(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    start, end = _range(as_of)
    return att_ops.attendance_trend(_t(spark, folder).checkins(), start, end)


def attendance_by_employee(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    start, end = _range(as_of)
    return att_ops.attendance_by_employee(t.checkins(), t.roster(), start, end)


def rolling_attendance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """7- and 30-day attendance per employee, from stored daily parts and the check-ins since."""
    from .plans.checkins import current_rolling_attendance
    from .session import job_dir
    return current_rolling_attendance(_t(spark, folder).raw("checkins"), job_dir(spark, "attendance_parts", _folder_id(folder)), as_of)


# ------------------------------------------------------------------ reporting compliance

def load_staff_roster(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.ingest import load_staff_roster as run
    from .session import job_dir
    return run(_t(spark, folder).raw("staff"), job_dir(spark, "roster", _folder_id(folder)))


def reporting_roster(spark: SparkSession, folder: str) -> DataFrame:
    return comp_ops.reporting_roster(_t(spark, folder).roster())


def missing_reporters(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return comp_ops.missing_reporters(t.roster(), _dated_tasks(spark, folder), as_of)


def contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    return comp_ops.contact_directory(_t(spark, folder).raw("contact_lists"))


def missing_by_email(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return comp_ops.missing_by_email(comp_ops.contact_directory(t.raw("contact_lists")), _dated_tasks(spark, folder), as_of)


def submission_rate(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    directory = comp_ops.contact_directory(t.raw("contact_lists"))
    return comp_ops.submission_rate(directory, comp_ops.missing_by_email(directory, _dated_tasks(spark, folder), as_of))


def reminder_outbox(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, channels=("email",),
                    admin_address: str = "admin@corp.example") -> DataFrame:
    t = _t(spark, folder)
    directory = comp_ops.contact_directory(t.raw("contact_lists"))
    missing = comp_ops.missing_by_email(directory, _dated_tasks(spark, folder), as_of)
    return comp_ops.reminder_outbox(missing, directory, as_of, channels, admin_address)


def daily_reminder_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    from .plans.reminders import daily_reminder_run as run
    from .session import job_dir
    t = _t(spark, folder)
    out = job_dir(spark, "outbox", _folder_id(folder), f"report_date={as_of}")
    return run(_dated_tasks(spark, folder), t.raw("contact_lists"), as_of, out_dir=out, **kw)


# ------------------------------------------------------------------ tracker exchange

# Browse address of the tracker the issue links point at.
DEFAULT_TRACKER_URL = "https://tracker.example.com"


def _folder_id(folder: str) -> str:
    import hashlib
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]


def load_tracker_issues(spark: SparkSession, folder: str, base_url: str = DEFAULT_TRACKER_URL) -> DataFrame:
    from .plans.tracker import upsert_issues
    from .session import job_dir
    return upsert_issues(_t(spark, folder).raw("tracker_issues"), job_dir(spark, "issues", _folder_id(folder)),
                         base_url)


def search_issues(spark: SparkSession, folder: str, base_url: str = DEFAULT_TRACKER_URL, **filters) -> DataFrame:
    issues = issue_ops.load_tracker_issues(_t(spark, folder).raw("tracker_issues"), base_url)
    return issue_ops.search_issues(issues, **filters)


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return issue_ops.plan_transitions(t.raw("transition_requests"), t.raw("issue_transitions"))


def sync_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return issue_ops.sync_outcomes(_t(spark, folder).raw("sync_results"))


def issue_field_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return issue_ops.issue_field_mapping(_t(spark, folder).tasks())


def export_issue_payloads(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, project_key: str = "OPS",
                          issue_type: str = "Task", app_label: str = "daily-report",
                          template: str = "single") -> DataFrame:
    from .plans.tracker import export_issue_payloads as export
    from .session import job_dir
    start, end = _range(as_of, 7)
    out = job_dir(spark, "payloads", _folder_id(folder), f"{start}_{end}_{template}")
    return export(_dated_tasks(spark, folder), out, start=start, end=end, project_key=project_key,
                  issue_type=issue_type, app_label=app_label, template=template)


# ------------------------------------------------------------------ uploaded reports

def _uploads(spark: SparkSession, folder: str):
    t = _t(spark, folder)
    return t.raw("upload_files"), t.raw("upload_rows")


def _imports(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.import_rows(*_uploads(spark, folder))


def normalize_upload_columns(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.normalize_upload_columns(_t(spark, folder).raw("upload_files"))


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.validate_uploads(*_uploads(spark, folder))


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.standardize_names(*_uploads(spark, folder))


def backfill_performance(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.backfill_performance(*_uploads(spark, folder))


def import_uploaded_reports(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.imports import import_uploaded_reports as run
    from .session import job_dir
    return run(*_uploads(spark, folder), job_dir(spark, "imports", _folder_id(folder)))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.overall_metrics(_imports(spark, folder))


def employee_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.employee_metrics(_imports(spark, folder))


def performance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.performance_distribution(_imports(spark, folder))


def productivity_rates(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.productivity_rates(_imports(spark, folder))


def workload_balance(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.workload_balance(_imports(spark, folder))


def utilization_score(spark: SparkSession, folder: str) -> DataFrame:
    return upload_ops.utilization_score(_imports(spark, folder))


def missing_reporters_fallback(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    expected = comp_ops.reporting_roster(t.roster())
    return upload_ops.missing_reporters_fallback(expected, t.raw("upload_files"), t.raw("upload_rows"), as_of)


# ------------------------------------------------------------------ profiles

def resolve_employee_tasks(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return profile_ops.resolve_employee_tasks(t.roster(), t.tasks())


def performance_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return profile_ops.performance_profile(t.roster(), t.tasks(), as_of)


def performance_rating(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return profile_ops.performance_rating(t.roster(), t.tasks(), as_of)


# ------------------------------------------------------------------ profiles as text and chat

def link_employees(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return retrieval_ops.link_employees(retrieval_ops.user_questions(t.raw("chat_log")), t.roster())


def classify_questions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return retrieval_ops.classify_questions(retrieval_ops.user_questions(t.raw("chat_log")), t.roster())


def employee_documents(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return assistant_ops.employee_documents(t.roster(), t.tasks(), t.checkins(), as_of)


def aggregate_documents(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's digests as the search index takes them in: for each its heading, then a row per entry."""
    from .operators.search_index import digest_texts
    t = _t(spark, folder)
    return digest_texts(t.roster(), t.checkins(), as_of)


def employee_dossier(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return assistant_ops.employee_dossier(t.roster(), t.tasks(), t.checkins(), as_of)


def work_context(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return assistant_ops.work_context(t.tasks(), t.checkins(), t.roster(), as_of)


def _index_dir(spark: SparkSession, folder: str, as_of) -> str:
    """Where the search index of a day over the present tables is stored."""
    from .session import job_dir
    from .sources.tables import files_version
    return job_dir(spark, "search_index", _folder_id(folder), f"as_of={as_of}",
                   files_version(spark, folder, "staff", "tasks", "checkins"))


def _search_index(spark: SparkSession, folder: str, as_of):
    """The stored search index of a day; built only if the tables have changed since."""
    from .plans.dashboards import read_search_index
    from .sources.stores import latest_run
    path = _index_dir(spark, folder, as_of)
    if latest_run(spark, path, "listing") is None:
        rebuild_search_index(spark, folder, as_of)
    return read_search_index(spark, path)


def rebuild_search_index(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The terms of all staff profiles and daily digests, stored in place of the earlier index."""
    from .plans.dashboards import rebuild_search_index as run
    t = _t(spark, folder)
    return run(t.roster(), t.tasks(), t.checkins(), as_of, _index_dir(spark, folder, as_of))


def answer_daily_questions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Answers to the logged questions about the day, from the digests in the search index."""
    t = _t(spark, folder)
    intents = retrieval_ops.classify_questions(retrieval_ops.user_questions(t.raw("chat_log")), t.roster())
    return assistant_ops.answer_daily_questions(intents, _search_index(spark, folder, as_of).answers)


def answer_chat_questions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Answers to the logged questions; each question and answer also goes to the chat history."""
    from .session import fresh_dir
    t = _t(spark, folder)
    answers = assistant_ops.answer_questions(t.raw("chat_log"), t.roster(), t.tasks(), t.checkins(), as_of,
                                             _search_index(spark, folder, as_of))
    return assistant_ops.log_answers(answers, fresh_dir(spark, "chat_history", _folder_id(folder)))


def answer_company_questions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Company-wide answers to the logged questions; each question and answer also goes to the chat history."""
    from .session import fresh_dir
    t = _t(spark, folder)
    answers = assistant_ops.answer_company_questions(t.raw("chat_log"), t.roster(), t.tasks(), t.checkins(), as_of)
    return assistant_ops.log_answers(answers, fresh_dir(spark, "company_chat_history", _folder_id(folder)))


# ------------------------------------------------------------------ stores, submissions and exports

def ingest_task_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.ingest import ingest_task_workbooks as run
    from .session import job_dir
    return run(Tables(spark, folder, spread_scan=False).raw("tasks"), job_dir(spark, "task_store", _folder_id(folder)))


def ingest_checkin_log(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.ingest import ingest_checkin_log as run
    from .session import job_dir
    return run(Tables(spark, folder, spread_scan=False).raw("checkins"), job_dir(spark, "attendance_store", _folder_id(folder)))


def submit_daily_reports(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from .plans.submissions import submit_daily_reports as run
    from .session import job_dir
    t = Tables(spark, folder, spread_scan=False)
    base = job_dir(spark, "submissions", _folder_id(folder))
    return run(t.tasks(), t.checkins(), base + "/task_store", base + "/rejects", base + "/dashboards", as_of)


def publish_dashboards(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from .plans.dashboards import publish_dashboards as run
    from .session import job_dir
    return run(_t(spark, folder).tasks(), as_of, job_dir(spark, "dashboards", _folder_id(folder)))


def export_employee_files(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.exports import export_employee_files as run
    from .session import fresh_dir
    return run(_t(spark, folder).tasks(), fresh_dir(spark, "employee_files", _folder_id(folder)))


def attendance_export(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, name: str | None = None) -> DataFrame:
    """The enriched check-ins of the last 14 days, also written as CSV."""
    from .plans.exports import export_csv
    from .session import fresh_dir
    t = _t(spark, folder)
    sheet = att_ops.attendance_sheet(t.checkins(), t.roster(), *_range(as_of), name)
    return export_csv(sheet, fresh_dir(spark, "attendance_export", _folder_id(folder)))


def reconcile_reports_with_attendance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Check-ins against filed tasks, per employee and day of the last 14 days."""
    t = _t(spark, folder)
    return att_ops.reconcile_reports(t.checkins(), t.tasks(), *_range(as_of))


def remove_double_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """The tasks without repeats, and how many copies each had."""
    from .plans.repairs import remove_double_submissions as run
    from .session import fresh_dir
    return run(_t(spark, folder).tasks(), fresh_dir(spark, "repaired_tasks", _folder_id(folder)))


def read_checkin_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean check-ins from the branch offices' CSV logs."""
    from .sources.csv_text import parse_checkin_logs
    return parse_checkin_logs(_t(spark, folder).raw("checkin_logs"))


def land_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Header-and-cell rows of the usable uploaded CSV files."""
    from .session import fresh_dir
    from .sources.csv_text import land_csv_uploads as run
    return run(_t(spark, folder).raw("csv_uploads"), fresh_dir(spark, "csv_uploads", _folder_id(folder)))


def unique_export_labels(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.labels import unique_export_labels as labels
    return labels(_t(spark, folder).tasks())


# ------------------------------------------------------------------ streams

def stream_checkin_admission(spark: SparkSession, folder: str, delay_days: int = 2) -> DataFrame:
    from .session import job_dir
    from .streaming import checkins as stream_ops
    from .streaming.common import read_stream
    base = job_dir(spark, "streams", "admission", _folder_id(folder), f"delay={delay_days}")
    stored = stream_ops.stream_checkin_admission(read_stream(spark, folder, "checkins", 1), base + "/store",
                                                 base + "/checkpoint", delay_days)
    return stored.select("emp_id", "day", "line_no", "status", "ts")


def stream_attendance_counts(spark: SparkSession, folder: str, delay_days: int = 2) -> DataFrame:
    from .session import job_dir
    from .streaming import checkins as stream_ops
    from .streaming.common import read_stream
    base = job_dir(spark, "streams", "attendance_counts", _folder_id(folder), f"delay={delay_days}")
    return stream_ops.stream_attendance_counts(read_stream(spark, folder, "checkins", 1), base + "/state",
                                               base + "/state-progress", delay_days)


def stream_employee_summary(spark: SparkSession, folder: str) -> DataFrame:
    from .session import job_dir
    from .streaming import tasks as stream_ops
    from .streaming.common import read_stream
    base = job_dir(spark, "streams", "employee_summary", _folder_id(folder))
    return stream_ops.stream_employee_summary(read_stream(spark, folder, "tasks", 1), base + "/state",
                                              base + "/state-progress")


# ------------------------------------------------------------------ added reports

def value_distribution_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.value_distribution_by_employee(_t(spark, folder).tasks())


def attendance_digest_entries(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return att_ops.digest_entries(t.checkins(), t.roster(), as_of).select(
        F.col("list").alias("list_name"), F.col("ord").alias("list_order"), "entry")


def attendance_last_week(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Check-ins per day and status of the last 168 hours."""
    return att_ops.attendance_of_hours(_t(spark, folder).checkins(), now)


def record_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each check-in form; accepted ones go to the attendance store."""
    from .plans.checkins import record_checkins as run
    from .session import job_dir
    t = _t(spark, folder)
    return run(t.raw("checkin_forms"), t.checkins(), job_dir(spark, "form_checkins", _folder_id(folder)))


def merge_branch_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """The check-ins that the branch offices' logs add to the attendance store."""
    from .plans.checkins import merge_branch_checkins as run
    from .session import fresh_dir, job_dir
    t = _t(spark, folder)
    return run(t.raw("checkin_logs"), t.checkins(), job_dir(spark, "branch_checkins", _folder_id(folder)),
               fresh_dir(spark, "branch_checkins_set_aside", _folder_id(folder)))


def match_uploads_to_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Whose report each uploaded row is; rows that nobody or several could have filed are also written for review."""
    from .operators.staff_match import match_uploads_to_staff as match
    from .session import fresh_dir
    path = fresh_dir(spark, "matched_uploads", _folder_id(folder))
    match(land_csv_uploads(spark, folder), _t(spark, folder).roster()).write.partitionBy("via").parquet(path)
    matched = spark.read.schema("upload_id long, row_no long, emp_id string, via string").parquet(path)
    matched.where("via in ('ambiguous', 'unknown')").write.parquet(fresh_dir(spark, "uploads_to_review", _folder_id(folder)))
    return matched


def issue_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each tracker issue kept its status and assignee."""
    return issue_ops.issue_history(_t(spark, folder).raw("tracker_issues")).select(
        "key", "period", "status", "assignee", "valid_from", "valid_to", "versions")


def reporting_gaps(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 29) -> DataFrame:
    """Days without a report, per expected reporter, from ``days`` before ``as_of`` on."""
    t = _t(spark, folder)
    return comp_ops.reporting_gaps(t.roster(), _dated_tasks(spark, folder), t.checkins(), *_range(as_of, days))


def project_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Reported hours per project, month and employee, with subtotals."""
    return task_ops.project_hours(_t(spark, folder).tasks())
