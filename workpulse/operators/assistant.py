"""Profiles as text, daily digests, fact lines and answers to chat questions.

These build on the table operators: the dossier and profile documents are
roster rows left-joined to rolling attendance and the performance profile;
answers about the day and open questions both come from the
stored search index.  Each intent is one join, and the answers are unioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import performance_rating
from ..session import shared_dir
from . import attendance as att
from . import profiles
from . import retrieval
from . import tasks as task_ops
from .postings import SEARCH_DEPTH, SearchIndex


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _fmt(value: Column, none: str = "N/A") -> Column:
    return F.coalesce(value.cast("string"), F.lit(none))


def employee_facts(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """Roster rows with their task profile and rolling attendance."""
    profile = profiles.performance_profile(roster, tasks, as_of)
    rolling = att.rolling_attendance(checkins, as_of).withColumnRenamed("emp_id", "cid")
    people = roster.select("emp_id", "name", "email", "department", "role", "position")
    return (people.join(profile, "emp_id", "left")
            .join(rolling, F.upper(people["emp_id"]) == rolling["cid"], "left").drop("cid"))


def employee_documents(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of,
                       facts: DataFrame | None = None) -> DataFrame:
    """One templated profile sentence per employee, with metadata."""
    f = facts if facts is not None else employee_facts(roster, tasks, checkins, as_of)
    mean = F.coalesce(F.col("mean_performance"), F.lit(0.0))
    text = F.format_string(
        "Employee %s (ID %s) works in %s as %s. Tasks: %d total, %d completed, %d in progress. "
        "Average performance %s%% (%s). Availability: %s. Present %d of the last 7 days and %d of the "
        "last 30 days. Status today: %s.",
        _fmt(F.col("name"), "Unknown"), F.col("emp_id"), _fmt(F.col("department"), "Unknown"),
        _fmt(F.col("role"), "Unknown"), F.coalesce(F.col("total"), F.lit(0)),
        F.coalesce(F.col("completed"), F.lit(0)), F.coalesce(F.col("in_progress"), F.lit(0)),
        mean.cast("string"), performance_rating(mean), _fmt(F.col("availability"), "Unknown"),
        F.coalesce(F.col("w7_present_days"), F.lit(0)), F.coalesce(F.col("w30_present_days"), F.lit(0)),
        _fmt(F.col("today_status"), "Not checked in"))
    meta = F.struct(F.col("name"), F.col("department"), F.col("role"), mean.alias("mean_performance"),
                    performance_rating(mean).alias("rating"), F.col("today_status"))
    return f.select(F.col("emp_id").alias("doc_id"), F.lit("employee").alias("kind"), text.alias("text"),
                    meta.alias("meta"), F.col("position").alias("ord"))


def employee_dossier(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of,
                     facts: DataFrame | None = None) -> DataFrame:
    """Per employee: details, today, 7- and 30-day attendance and performance,
    as columns and as one answer text with 'no records' branches."""
    f = facts if facts is not None else employee_facts(roster, tasks, checkins, as_of)
    attendance7 = F.when(F.coalesce(F.col("w7_days"), F.lit(0)) == 0, F.lit("No attendance records in the last 7 days.")) \
        .otherwise(F.format_string("Last 7 days: %d check-ins on %d days, present %d days (%s%%), on leave %d days.",
                                   F.col("w7_records"), F.col("w7_days"), F.col("w7_present_days"),
                                   F.col("w7_rate").cast("string"), F.col("w7_leave_days")))
    attendance30 = F.when(F.coalesce(F.col("w30_days"), F.lit(0)) == 0, F.lit("No attendance records in the last 30 days.")) \
        .otherwise(F.format_string("Last 30 days: %d check-ins on %d days, present %d days (%s%%), on leave %d days.",
                                   F.col("w30_records"), F.col("w30_days"), F.col("w30_present_days"),
                                   F.col("w30_rate").cast("string"), F.col("w30_leave_days")))
    work = F.when(F.col("total").isNull(), F.lit("No task records.")).otherwise(F.format_string(
        "Tasks: %d total, %d completed, %d in progress, %d pending (completion %s%%). Average performance %s%%, "
        "latest %s%%, last 7 days %s. Latest project: %s. Availability: %s.",
        F.col("total"), F.col("completed"), F.col("in_progress"), F.col("pending"),
        F.col("completion_rate").cast("string"), F.col("mean_performance").cast("string"),
        F.col("latest_performance").cast("string"), _fmt(F.col("weekly_mean")), _fmt(F.col("latest_project"), "None"),
        F.col("availability")))
    answer = F.concat_ws("\n",
                         F.format_string("%s (%s), %s, %s.", _fmt(F.col("name"), "Unknown"), F.col("emp_id"),
                                         _fmt(F.col("role"), "Unknown"), _fmt(F.col("department"), "Unknown")),
                         F.format_string("Today: %s.", _fmt(F.col("today_status"), "not checked in")),
                         attendance7, attendance30, work)
    return f.select("emp_id", "name", "email", "department", "role", "today_status",
                    "w7_records", "w7_days", "w7_present_days", "w7_rate",
                    "w30_records", "w30_days", "w30_present_days", "w30_rate",
                    "total", "completed", "mean_performance", "latest_performance", "weekly_mean",
                    answer.alias("answer"))


def work_context(tasks: DataFrame, checkins: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Seven company-wide fact lines for as_of (one-row aggregates, exploded)."""
    k = task_ops.task_kpis(tasks, as_of)
    a = att.daily_attendance_stats(checkins, roster, as_of)
    d = F.date_format(_date(as_of), "yyyy-MM-dd")
    lines = F.array(
        F.format_string("Date: %s.", d),
        F.format_string("Task reports: %d rows, %d dated %s, from %d employees.", F.col("total_rows"),
                        F.col("rows_today"), d, F.col("distinct_names")),
        F.format_string("Completed tasks: %d.", F.col("completed")),
        F.format_string("Average performance: %s%%.", _fmt(F.col("mean_performance"))),
        F.format_string("Availability: %d fully busy, %d partially busy, %d underutilized.",
                        F.col("fully_busy"), F.col("partially_busy"), F.col("underutilized")),
        F.format_string("Attendance: %d of %d employees present, %d absent, ratio %s%%.", F.col("present"),
                        F.col("roster_total"), F.col("absent"), F.col("ratio").cast("string")),
        F.format_string("Work modes today: %d office, %d home, %d on leave.", F.col("wfo"), F.col("wfh"),
                        F.col("on_leave")))
    return k.crossJoin(a).select(F.posexplode(lines).alias("line_no", "text")).select(
        (F.col("line_no") + 1).cast("int").alias("line_no"), "text")


def answer_daily_questions(intents: DataFrame, answers: DataFrame) -> DataFrame:
    """(question, intent, doc_id, answer) for the questions about the day.

    ``intents`` comes from classify_questions, ``answers`` from the search index.
    """
    return intents.join(answers, "intent").select("question", "intent", "doc_id", "answer")


def answer_questions(chat_log: DataFrame, roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of,
                     index: SearchIndex) -> DataFrame:
    """Answer each distinct user question by intent.

    employee: the linked employee's dossier.  Questions about the day: the answer
    that the search index has for all who ask.  search: the dossier of the first
    employee among the best documents of the index.  clarify: a request to
    rephrase.  Blank lines are removed from answers.
    """
    questions = retrieval.user_questions(chat_log)
    shared_dir(roster.sparkSession)
    found = retrieval.link_employees(questions, roster).checkpoint()
    intents = retrieval.classify_questions(questions, roster, found).checkpoint()
    asked = intents.where(F.col("intent") == "search").select("question")
    hits = retrieval.search_postings(asked, index.postings, index.documents, SEARCH_DEPTH).join(
        roster.select(F.col("emp_id").alias("doc_id")), "doc_id", "left_semi")
    who = found.join(intents.where(F.col("intent") == "employee"), "question", "left_semi").select("question", "emp_id").unionByName(
        hits.groupBy("question").agg(F.min_by("doc_id", "rank").alias("emp_id")))
    dossier = employee_dossier(roster, tasks, checkins, as_of).select("emp_id", F.col("answer").alias("dossier"))
    daily = answer_daily_questions(intents, index.answers).select("question", F.col("answer").alias("daily"))
    answered = intents.join(who.join(dossier, "emp_id"), "question", "left").join(daily, "question", "left")
    answer = F.coalesce("daily", "dossier", F.when(F.col("intent") == "clarify", F.lit(retrieval.CLARIFY_ANSWER)),
                        F.lit("I could not find a matching employee."))
    return answered.select("question", "intent", "emp_id", F.regexp_replace(answer, r"\n\s*\n+", "\n").alias("answer"))


#: Phrases that choose a company-wide answer; the first rule with one in the question counts.
COMPANY_RULES = {
    "ratio": ["attendance today", "attendance of today", "today attendance", "attendance for today", "ratio", "accuracy"],
    "checkins": ["check-in", "checked-in", "checkins", "checked in", "check ins"],
    "performance": ["performance"],
    "modes": ["status", "work mode", "wfh", "wfo", "leave"],
}


def answer_company_questions(chat_log: DataFrame, roster: DataFrame, tasks: DataFrame, checkins: DataFrame,
                             as_of) -> DataFrame:
    """Each logged user question with an answer from the company-wide figures of ``as_of``."""
    figures = task_ops.task_kpis(tasks, as_of).crossJoin(att.daily_attendance_stats(checkins, roster, as_of))
    some = F.col("total_rows") > 0
    answers = figures.select(F.struct(
        F.format_string("Attendance ratio today: %s%%", F.col("ratio").cast("string")).alias("ratio"),
        F.format_string("Today's check-ins: %d, WFO=%d, WFH=%d, Leave=%d", "present", "wfo", "wfh", "on_leave").alias("checkins"),
        F.when(some, F.format_string("Average performance (%%): %s", F.col("mean_performance").cast("string")))
        .otherwise("No performance data available.").alias("performance"),
        F.when(some, F.format_string("Work mode counts (Fully Busy/WFO=%d, Partially Busy/WFH=%d, Underutilized=%d)",
                                     "fully_busy", "partially_busy", "underutilized"))
        .otherwise("No work mode details available.").alias("modes")).alias("answers"))
    asked = F.lower("content")
    chosen = F.coalesce(*[F.when(asked.rlike("|".join(phrases)), F.col("answers")[rule])
                          for rule, phrases in COMPANY_RULES.items()],
                        F.lit("Please specify: overall stats or a specific employee (name/ID)."))
    questions = chat_log.where(F.col("role") == "user").dropDuplicates(["session_id", "turn"])
    return questions.crossJoin(F.broadcast(answers)).select("session_id", "turn", F.col("content").alias("question"),
                                                            chosen.alias("answer"))


def chat_turns(answers: DataFrame) -> DataFrame:
    """Each question as a user turn followed by its answer as an assistant turn.

    Other columns of ``answers`` stay; ``part`` orders the two turns.
    """
    keys = [c for c in answers.columns if c not in ("question", "answer")]
    return answers.select(*keys, F.inline(F.array(
        F.struct(F.lit(1).alias("part"), F.lit("user").alias("role"), F.col("question").alias("content")),
        F.struct(F.lit(2).alias("part"), F.lit("assistant").alias("role"), F.col("answer").alias("content")))))


def log_answers(answers: DataFrame, path: str) -> DataFrame:
    """Write the turns of ``answers`` to the new folder ``path``; return the answers, computed once."""
    shared_dir(answers.sparkSession)
    answers = answers.checkpoint()
    chat_turns(answers).write.parquet(path)
    return answers
