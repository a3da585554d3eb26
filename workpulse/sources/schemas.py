"""Declared schemas of the raw tables and of the canonical stores."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS_NTZ, TS, DATE = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_TASKS = _struct(
    ("seq", L), ("report_date", S), ("work_mode", S), ("emp_id", S), ("name", S),
    ("project", S), ("title", S), ("assigned_by", S), ("priority", S), ("status", S),
    ("next_plan", S), ("support_request", S), ("availability", S), ("effort_hours", D),
    ("performance", D))

TASKS = _struct(
    ("seq", L), ("report_date", DATE), ("work_mode", S), ("emp_id", S), ("name", S),
    ("project", S), ("title", S), ("assigned_by", S), ("priority", S), ("status", S),
    ("next_plan", S), ("support_request", S), ("availability", S), ("effort_hours", D),
    ("performance", D))

RAW_CHECKINS = _struct(
    ("line_no", L), ("emp_id", S), ("status", S), ("ts", TS_NTZ), ("check_in_time", S), ("notes", S))

CHECKINS = _struct(
    ("line_no", L), ("emp_id", S), ("status", S), ("ts", TS_NTZ), ("day", DATE),
    ("check_in_time", S), ("notes", S))

# The password hash is deliberately absent: it is never read.
RAW_STAFF = _struct(
    ("emp_id", S), ("name", S), ("email", S), ("department", S), ("role", S), ("position", L))

ROSTER = RAW_STAFF

RAW_CONTACT_LISTS = _struct(
    ("list_id", L), ("office", S), ("emails", T.ArrayType(S)), ("phones", T.ArrayType(S)),
    ("chat_ids", T.ArrayType(S)))

RAW_UPLOAD_FILES = _struct(
    ("file_id", L), ("file_name", S), ("extension", S), ("uploaded_at", TS_NTZ),
    ("headers", T.ArrayType(S)))

RAW_UPLOAD_ROWS = _struct(("file_id", L), ("row_no", L), ("cells", T.ArrayType(S)))

_NAME = _struct(("name", S))
_PERSON = _struct(("displayName", S))
RAW_TRACKER_ISSUES = _struct(
    ("key", S),
    ("fields", _struct(
        ("summary", S), ("description", S), ("status", _NAME), ("priority", _NAME),
        ("assignee", _PERSON), ("reporter", _PERSON), ("created", S), ("updated", S),
        ("issuetype", _NAME), ("labels", T.ArrayType(S)))),
    ("exported_at", TS_NTZ))

RAW_ISSUE_TRANSITIONS = _struct(("issue_key", S), ("transition_id", S), ("name", S))

RAW_TRANSITION_REQUESTS = _struct(
    ("request_id", L), ("issue_key", S), ("target_status", S), ("requested_at", TS_NTZ))

RAW_CHAT_LOG = _struct(
    ("session_id", L), ("turn", L), ("role", S), ("content", S), ("logged_at", TS_NTZ))

RAW_SYNC_RESULTS = _struct(
    ("result_id", L), ("success", B), ("issue_key", S), ("summary", S), ("message", S),
    ("synced_at", TS_NTZ))

RAW_CHECKIN_LOGS = _struct(("log_id", L), ("office", S), ("content", S))

RAW_CHECKIN_FORMS = _struct(
    ("form_id", L), ("emp_id", S), ("choice", S), ("device_time", S), ("notes", S), ("submitted_at", TS_NTZ))

RAW_CSV_UPLOADS = _struct(("upload_id", L), ("file_name", S), ("content", T.BinaryType()))

RAW = {
    "tasks": RAW_TASKS,
    "checkins": RAW_CHECKINS,
    "staff": RAW_STAFF,
    "contact_lists": RAW_CONTACT_LISTS,
    "upload_files": RAW_UPLOAD_FILES,
    "upload_rows": RAW_UPLOAD_ROWS,
    "tracker_issues": RAW_TRACKER_ISSUES,
    "issue_transitions": RAW_ISSUE_TRANSITIONS,
    "transition_requests": RAW_TRANSITION_REQUESTS,
    "chat_log": RAW_CHAT_LOG,
    "sync_results": RAW_SYNC_RESULTS,
    "checkin_logs": RAW_CHECKIN_LOGS,
    "csv_uploads": RAW_CSV_UPLOADS,
    "checkin_forms": RAW_CHECKIN_FORMS,
}
