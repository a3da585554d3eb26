"""Attendance: enrichment, daily boards and digests, trends and rolling windows.

Operators take *clean check-ins* (see :func:`workpulse.sources.clean_checkins`)
and the roster.  "First" and "latest" check-ins are ``min_by`` / ``max_by``
aggregates per employee and day, which combine map-side; no operator sorts an
employee's history in one task except :func:`attendance_history`, whose
groups are bounded by its look-back window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import percent, seconds_of_day, shown_time, strip_ws, threshold_seconds, work_mode_badge
from ..sources.clean import roster_key
from .ranking import positions

WFO, WFH, LEAVE = "WFO", "WFH", "On Leave"
KNOWN_STATUSES = (WFO, WFH, LEAVE)
ADMIN_ID = "ADMIN"


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _ts(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _between(start: Column, end: Column) -> Column:
    return ((F.col("ts") >= start.cast("timestamp_ntz"))
            & (F.col("ts") < F.date_add(end, 1).cast("timestamp_ntz")))


def days_between(start, end) -> Column:
    """Days start..end, stated on ``day`` and again as a ``ts`` range: the
    range reaches the Parquet scan as pushed filters (row-group skipping),
    which a predicate on the derived day cannot."""
    start_c, end_c = _date(start), _date(end)
    return _between(start_c, end_c) & F.col("day").between(start_c, end_c)


def on_day(as_of) -> Column:
    """Check-ins of one day, see :func:`days_between`."""
    return days_between(as_of, as_of)


def roster_lookup(roster: DataFrame) -> DataFrame:
    """One roster row per trimmed, upper-cased ID (earliest position wins)."""
    return (roster.groupBy(roster_key("emp_id").alias("rkey"))
            .agg(F.min_by(F.struct("name", "department", "role"), "position").alias("r"))
            .select("rkey", F.col("r.name").alias("r_name"), F.col("r.department").alias("r_department"),
                    F.col("r.role").alias("r_role")))


def _attach_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add name, department and role; unknown IDs get name = ID and blanks."""
    look = roster_lookup(roster)
    joined = df.join(look, df["emp_id"] == look["rkey"], "left")
    known = F.col("rkey").isNotNull()
    return joined.select(
        *[df[c] for c in df.columns],
        F.when(known, F.col("r_name")).otherwise(df["emp_id"]).alias("name"),
        F.when(known, F.col("r_department")).otherwise(F.lit("")).alias("department"),
        F.when(known, F.col("r_role")).otherwise(F.lit("")).alias("role"))


def enrich_attendance(checkins: DataFrame, roster: DataFrame) -> DataFrame:
    """Every check-in with roster name, department and role."""
    base = checkins.select("line_no", "emp_id", "status", "ts", "day")
    return _attach_roster(base, roster).select("line_no", "emp_id", "name", "department", "role",
                                               "status", "ts", "day")


def current_status(roster: DataFrame, checkins: DataFrame) -> DataFrame:
    """Each employee but ADMIN with their latest check-in of any day, or NULLs."""
    latest = checkins.groupBy("emp_id").agg(
        F.max_by(F.struct("status", "ts", "check_in_time"), F.struct(F.col("ts"), -F.col("line_no"))).alias("e"))
    people = roster.where(F.col("emp_id") != F.lit(ADMIN_ID)).select("emp_id", "name",
                                                                    roster_key("emp_id").alias("rkey"))
    joined = people.join(latest, people["rkey"] == latest["emp_id"], "left")
    return joined.select(people["emp_id"], people["name"], F.col("e.status").alias("status"),
                         F.col("e.ts").alias("ts"), F.col("e.check_in_time").alias("check_in_time"))


def absentees(roster: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """Roster members (admins included) with no check-in on as_of."""
    present = checkins.where(on_day(as_of)).select(F.col("emp_id").alias("cid"))
    people = roster.select("emp_id", "name")
    return people.join(present, F.upper(people["emp_id"]) == present["cid"], "left_anti")


def already_checked_in(roster: DataFrame, raw_checkins: DataFrame, as_of) -> DataFrame:
    """Roster IDs equal, exactly as typed, to a raw check-in ID on as_of."""
    today = raw_checkins.where(_between(_date(as_of), _date(as_of))).select(F.col("emp_id").alias("cid"))
    ids = roster.select("emp_id")
    return ids.join(today, ids["emp_id"] == today["cid"], "left_semi")


def fill_work_mode(tasks: DataFrame, checkins: DataFrame) -> DataFrame:
    """``tasks`` with blank work modes filled from the same-day check-in with the largest line_no.

    Only the blank rows are joined; the rest pass through without a shuffle.
    """
    filled = F.coalesce(strip_ws("work_mode") != F.lit(""), F.lit(False))
    blank = tasks.where(~filled)
    last = checkins.groupBy(F.col("emp_id").alias("cid"), F.col("day")).agg(
        F.max_by("status", "line_no").alias("mode"))
    looked = blank.join(last, (blank["emp_id"] == last["cid"]) & (blank["report_date"] == last["day"]), "left")
    return tasks.where(filled).unionByName(
        looked.withColumn("work_mode", F.coalesce(F.col("mode"), F.lit(""))).select(*tasks.columns))


def attach_work_mode(tasks: DataFrame, checkins: DataFrame) -> DataFrame:
    """(seq, work_mode) of :func:`fill_work_mode`."""
    return fill_work_mode(tasks.select("seq", "emp_id", "report_date", "work_mode"), checkins).select("seq", "work_mode")


def dedupe_checkins(checkins: DataFrame, keep: str = "first") -> DataFrame:
    """One check-in per (emp_id, day): the first arrival or the latest time."""
    row = F.struct("line_no", "status", "ts", "check_in_time")
    if keep == "first":
        pick = F.min_by(row, F.col("line_no"))
    elif keep == "last":
        pick = F.max_by(row, F.struct(F.col("ts"), F.col("line_no")))
    else:
        raise ValueError("keep must be 'first' or 'last'")
    return (checkins.groupBy("emp_id", "day").agg(pick.alias("r"))
            .select("emp_id", "day", "r.line_no", "r.status", "r.ts", "r.check_in_time"))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def filter_attendance(checkins: DataFrame, roster: DataFrame, as_of=None, start=None, end=None,
                      name: str | None = None, status: str | None = None) -> DataFrame:
    """Enriched check-ins in an inclusive day range (default as_of-14 .. as_of)."""
    start_d = _as_date(start) if start is not None else _as_date(as_of) - dt.timedelta(days=14)
    end_d = _as_date(end) if end is not None else _as_date(as_of)
    cond = F.lit(True)
    if name is not None:
        cond = cond & (F.col("name") == F.lit(name))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return enrich_attendance(checkins.where(days_between(start_d, end_d)), roster).where(cond).select(
        "line_no", "emp_id", "name", "status", "ts", "day")


def attendance_sheet(checkins: DataFrame, roster: DataFrame, start, end, name: str | None = None) -> DataFrame:
    """Enriched check-ins of the days ``start`` to ``end`` with badges and board times, optionally of one name."""
    rows = _attach_roster(checkins.where(days_between(start, end)), roster)
    if name is not None:
        rows = rows.where(F.col("name") == F.lit(name))
    return rows.select("line_no", "day", "emp_id", "name", "department", "role", "status",
                       work_mode_badge("status").alias("badge"), shown_time("check_in_time").alias("shown_time"),
                       "ts", "notes")


def reconcile_reports(checkins: DataFrame, tasks: DataFrame, start, end) -> DataFrame:
    """Check-ins set against filed tasks, per employee and day from ``start`` to ``end``.

    ``status`` is that of the day's last logged check-in; ``mode_conflicts``
    counts the tasks that state another work mode.  Tasks are counted per
    stated mode before the join, so a busy employee is a few rows there.
    """
    seen = (checkins.where(days_between(start, end) & (F.col("emp_id") != "")).groupBy("emp_id", "day")
            .agg(F.count(F.lit(1)).alias("checkins"), F.max_by("status", "line_no").alias("status")))
    filed = (tasks.where(F.col("report_date").between(_date(start), _date(end)) & (F.col("emp_id") != ""))
             .groupBy("emp_id", F.col("report_date").alias("day"), strip_ws("work_mode").alias("mode"))
             .agg(F.count(F.lit(1)).alias("tasks")))
    conflict = (F.col("mode") != "") & (F.col("status") != "") & (F.col("mode") != F.col("status"))
    return seen.join(filed, ["emp_id", "day"], "full").groupBy("emp_id", "day").agg(
        F.coalesce(F.max("checkins"), F.lit(0)).alias("checkins"), F.coalesce(F.sum("tasks"), F.lit(0)).alias("tasks"),
        F.max("status").alias("status"), F.coalesce(F.sum(F.when(conflict, F.col("tasks"))), F.lit(0)).alias("mode_conflicts"))


def attendance_history(checkins: DataFrame, now, days: int = 30, emp_id: str | None = None) -> DataFrame:
    """Check-ins in the ``days`` x 24 hours up to ``now``, newest first per employee."""
    now_c = _ts(now)
    cond = (F.col("ts") >= now_c - F.make_dt_interval(days=F.lit(days))) & (F.col("ts") <= now_c)
    if emp_id is not None:
        cond = cond & (F.col("emp_id") == F.lit(emp_id))
    recent = checkins.where(cond).select("line_no", "emp_id", "ts", "status")
    ranked = positions(recent, ["emp_id"], [F.col("ts").desc(), F.col("line_no").desc()])
    return ranked.select("line_no", "emp_id", "position", "ts", "status",
                         work_mode_badge("status").alias("badge"))


def first_checkins(checkins: DataFrame, as_of) -> DataFrame:
    """Each employee's first check-in of as_of (smallest line_no)."""
    return (checkins.where(on_day(as_of)).groupBy("emp_id")
            .agg(F.min_by(F.struct("line_no", "status", "check_in_time"), "line_no").alias("r"))
            .select("emp_id", "r.line_no", "r.status", "r.check_in_time"))


def _is_late(check_in_time: Column, threshold: str, legacy: bool) -> Column:
    secs = seconds_of_day(check_in_time)
    if legacy:
        from ..functions.clock import TWELVE_HOUR
        secs = F.when(strip_ws(check_in_time).rlike(TWELVE_HOUR), secs)
    return F.coalesce(secs > F.lit(float(threshold_seconds(threshold))), F.lit(False))


def late_arrivals(checkins: DataFrame, roster: DataFrame, as_of, threshold: str = "10:30",
                  legacy: bool = False) -> DataFrame:
    """Employees whose first check-in of as_of is strictly after ``threshold``.

    Reads 'hh:mm AM', 'HH:MM:SS' and ISO date-times; ``legacy`` reads only
    'hh:mm AM', the earlier digest rule.
    """
    first = first_checkins(checkins, as_of).where(_is_late(F.col("check_in_time"), threshold, legacy))
    look = roster_lookup(roster)
    joined = first.join(look, first["emp_id"] == look["rkey"], "left")
    return joined.select("emp_id", F.coalesce(F.col("r_name"), F.col("emp_id")).alias("name"),
                         "check_in_time")


def checkin_display(checkins: DataFrame) -> DataFrame:
    return checkins.select("line_no", work_mode_badge("status").alias("badge"),
                           shown_time("check_in_time").alias("shown_time"))


def daily_attendance_stats(checkins: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """One row of headline attendance for as_of; events per mode, people present."""
    day = checkins.where(on_day(as_of)).agg(
        F.count_distinct("emp_id").alias("present"),
        F.count_if(F.col("status") == WFO).alias("wfo"),
        F.count_if(F.col("status") == WFH).alias("wfh"),
        F.count_if(F.col("status") == LEAVE).alias("on_leave"))
    people = roster.agg(F.count_if(F.col("emp_id") != F.lit(ADMIN_ID)).alias("roster_total"),
                        F.count(F.lit(1)).alias("everyone"))
    return day.crossJoin(people).select(
        "present", "wfo", "wfh", "on_leave", "roster_total",
        (F.col("roster_total") - F.col("present")).alias("absent"),
        percent(F.col("present"), F.col("everyone"), 1).alias("ratio"))


def attendance_board(checkins: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Each employee's latest check-in of as_of, with the share of known statuses."""
    latest = (checkins.where(on_day(as_of)).groupBy("emp_id")
              .agg(F.max_by(F.struct("status", "notes", "check_in_time"),
                            F.struct(F.col("ts"), -F.col("line_no"))).alias("r"))
              .select("emp_id", "r.status", "r.notes", "r.check_in_time"))
    board = _attach_roster(latest, roster)
    counts = latest.agg(F.count(F.lit(1)).alias("checked_in"),
                        F.count_if(F.col("status").isin(*KNOWN_STATUSES)).alias("known"))
    return board.crossJoin(counts).select(
        "emp_id", "name", "department", "role", "status", shown_time("check_in_time").alias("shown_time"),
        "notes", "checked_in", percent(F.col("known"), F.col("checked_in"), 1).alias("rate"))


def digest_entries(checkins: DataFrame, roster: DataFrame, as_of, threshold: str = "10:30") -> DataFrame:
    """The digest's name lists as rows: (list, order, entry).

    Lists: wfo, wfh, on_leave (first check-in's line_no order), absent
    (roster position order) and late (line_no order).  This row form scales
    with the roster; :func:`attendance_digest` folds it into one row.
    """
    first = first_checkins(checkins, as_of)
    look = roster_lookup(roster)
    named = first.join(look, first["emp_id"] == look["rkey"], "left").select(
        "emp_id", "line_no", "status", "check_in_time",
        F.format_string("%s (%s)", F.coalesce(F.col("r_name"), F.col("emp_id")), F.col("emp_id")).alias("entry"))
    by_mode = named.where(F.col("status").isin(*KNOWN_STATUSES)).select(
        F.when(F.col("status") == WFO, "wfo").when(F.col("status") == WFH, "wfh").otherwise("on_leave").alias("list"),
        F.col("line_no").alias("ord"), "entry")
    late = named.where(_is_late(F.col("check_in_time"), threshold, False)).select(
        F.lit("late").alias("list"), F.col("line_no").alias("ord"),
        F.concat(F.col("entry"), F.lit(" - "), F.col("check_in_time")).alias("entry"))
    people = roster.select("emp_id", "name", "position")
    missing = people.join(first.select(F.col("emp_id").alias("cid")),
                          F.upper(people["emp_id"]) == F.col("cid"), "left_anti").select(
        F.lit("absent").alias("list"), F.col("position").alias("ord"),
        F.format_string("%s (%s)", F.coalesce(F.col("name"), F.col("emp_id")), F.col("emp_id")).alias("entry"))
    return by_mode.unionByName(late).unionByName(missing)


def attendance_digest(checkins: DataFrame, roster: DataFrame, as_of, threshold: str = "10:30") -> DataFrame:
    """One row: totals, ratio and ordered name lists from first check-ins."""
    entries = digest_entries(checkins, roster, as_of, threshold)

    def ordered(name: str) -> Column:
        items = F.collect_list(F.when(F.col("list") == name, F.struct("ord", "entry")))
        return F.transform(F.array_sort(items), lambda x: x["entry"]).alias(
            {"absent": "absent_list", "late": "late_list"}.get(name, name))

    lists = entries.agg(*[ordered(n) for n in ("wfo", "wfh", "on_leave", "absent", "late")])
    present = first_checkins(checkins, as_of).agg(F.count(F.lit(1)).alias("present"))
    total = roster.agg(F.count(F.lit(1)).alias("total"))
    return total.crossJoin(present).crossJoin(lists).select(
        "total", "present", (F.col("total") - F.col("present")).alias("absent"),
        percent(F.col("present"), F.col("total"), 1).alias("ratio"),
        "wfo", "wfh", "on_leave", "absent_list", "late_list")


def attendance_trend(checkins: DataFrame, start, end) -> DataFrame:
    """Events per day and work mode in start..end; days without events are absent."""
    return (checkins.where(days_between(start, end)).groupBy("day").agg(
        F.count_if(F.col("status") == WFO).alias("wfo"),
        F.count_if(F.col("status") == WFH).alias("wfh"),
        F.count_if(F.col("status") == LEAVE).alias("on_leave"),
        F.count_if(~F.col("status").isin(*KNOWN_STATUSES) | F.col("status").isNull()).alias("other")))


def attendance_by_employee(checkins: DataFrame, roster: DataFrame, start, end,
                           legacy: bool = False) -> DataFrame:
    """Per (emp_id, name) in start..end: events per mode, present, total, rate.

    ``legacy`` divides by total + present, the earlier table's rule.
    """
    rows = enrich_attendance(checkins.where(days_between(start, end)), roster)
    agg = rows.groupBy("emp_id", "name").agg(
        F.count_if(F.col("status") == WFO).alias("wfo"),
        F.count_if(F.col("status") == WFH).alias("wfh"),
        F.count_if(F.col("status") == LEAVE).alias("on_leave"),
        F.count(F.lit(1)).alias("total"))
    present = F.col("wfo") + F.col("wfh")
    denominator = F.col("total") + present if legacy else F.col("total")
    return agg.select("emp_id", "name", "wfo", "wfh", "on_leave", present.alias("present"), "total",
                      percent(present, denominator, 1).alias("rate"))


def attendance_parts(checkins: DataFrame) -> DataFrame:
    """Attendance per employee and day; parts of the same day from several sets of check-ins add up."""
    return checkins.groupBy("emp_id", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == WFO).alias("wfo"),
        F.count_if(F.col("status") == WFH).alias("wfh"), F.count_if(F.col("status") == LEAVE).alias("on_leave"),
        F.max(F.struct("line_no", "status")).alias("last"))


def rolling_attendance(checkins: DataFrame, as_of) -> DataFrame:
    """Per employee: 7- and 30-day attendance to as_of and today's last status."""
    until = checkins.where((F.col("ts") < F.date_add(_date(as_of), 1).cast("timestamp_ntz")) & (F.col("day") <= _date(as_of)))
    parts = attendance_parts(until)
    return rolling_from_parts(parts, parts.select("emp_id").distinct(), as_of)


def rolling_from_parts(parts: DataFrame, people: DataFrame, as_of) -> DataFrame:
    """:func:`rolling_attendance` of ``people`` (emp_id) from :func:`attendance_parts`; only the last 31 days are read."""
    as_of_c = _date(as_of)
    days = parts.where(F.col("day").between(F.date_sub(as_of_c, 30), as_of_c)).groupBy("emp_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("events", "wfo", "wfh", "on_leave")], F.max("last").alias("last"))
    cols = []
    for label, length in (("w7", 7), ("w30", 30)):
        inside = F.col("day") >= F.date_sub(as_of_c, length)
        n_days, present_days = F.count_if(inside), F.count_if(inside & (F.col("wfo") + F.col("wfh") > 0))
        cols += [
            F.coalesce(F.sum(F.when(inside, F.col("events"))), F.lit(0)).alias(f"{label}_records"),
            n_days.alias(f"{label}_days"), present_days.alias(f"{label}_present_days"),
            F.count_if(inside & (F.col("on_leave") > 0)).alias(f"{label}_leave_days"),
            percent(present_days, n_days, 1).alias(f"{label}_rate"),
            F.coalesce(F.sum(F.when(inside, F.col("wfo"))), F.lit(0)).alias(f"{label}_wfo"),
            F.coalesce(F.sum(F.when(inside, F.col("wfh"))), F.lit(0)).alias(f"{label}_wfh"),
        ]
    cols.append(F.max(F.when(F.col("day") == as_of_c, F.col("last.status"))).alias("today_status"))
    return people.join(days, "emp_id", "left").groupBy("emp_id").agg(*cols)


def attendance_of_hours(checkins: DataFrame, now, hours: int = 168) -> DataFrame:
    """Check-ins per day and status from ``hours`` before ``now`` up to ``now``; the first day may count in part."""
    end = _ts(now)
    recent = checkins.where(F.col("ts").between(end - F.expr(f"interval {int(hours)} hours"), end))
    return recent.groupBy("day", "status").agg(F.count(F.lit(1)).alias("events"))
