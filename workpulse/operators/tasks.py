"""Task dashboards: scores, summaries, rankings, distributions and filters.

Every operator takes *clean tasks* (see :func:`workpulse.sources.clean_tasks`)
and returns a lazy DataFrame.  Per-employee figures are plain ``groupBy``
aggregations, so Spark combines partial aggregates map-side before the
shuffle and an employee filing a third of all rows costs no more than any
other.  "Latest" and "modal" values use ``max_by`` / ``min_by`` instead of
sorting windows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (exact_mean, availability_label, class_multiplier, derived_scores, mean_of_parts,
                         mean_parts, name_key, percent, priority_base, r1, r2, report_weight, status_class,
                         strip_ws, task_score, trimmed_name)
from ..functions.scoring import REPORT_CAP, WEIGHTED_FLOOR, WEIGHTED_MULTIPLIER
from .ranking import positions

COMPLETED = "Completed"
PREVIEW_MAX_ROWS = 1000


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _days_before(as_of, days: int) -> Column:
    return F.date_sub(_date(as_of), days)


def latest_key() -> Column:
    """Ordering for 'latest row': dated rows beat undated, then later date, then larger seq."""
    return F.struct(F.col("report_date").isNotNull(), F.col("report_date"), F.col("seq"))


def _exact_completed() -> Column:
    return F.col("status") == F.lit(COMPLETED)


# --------------------------------------------------------------------------- scores

def task_scores(tasks: DataFrame) -> DataFrame:
    """Status class and priority-weighted score of every task."""
    return tasks.select("seq", status_class("status").alias("status_class"),
                        task_score("priority", "status").alias("task_score"))


def report_performance(tasks: DataFrame, **more: Column) -> DataFrame:
    """Score of each daily report (emp_id and report_date, NULL being a value):
    summed priority weights per summed effort hour x 100, capped at 100.

    ``more`` are further aggregates of a report, each a column of the result."""
    per_report = tasks.groupBy("emp_id", "report_date").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(report_weight("priority")).alias("total_weight"),
        F.sum("effort_hours").alias("total_effort"), *[figure.alias(name) for name, figure in more.items()])
    score = F.least(r2(F.try_divide(F.col("total_weight").cast("double"), F.col("total_effort"))
                       * F.lit(100.0)), F.lit(REPORT_CAP))
    return per_report.select(
        "emp_id", "report_date", "tasks", "total_weight", "total_effort",
        F.when(F.col("total_effort") == 0, F.lit(0.0)).otherwise(score).alias("performance"), *more)


def weighted_performance(tasks: DataFrame) -> DataFrame:
    """Priority-weighted completion score per case-folded name, with a floor of
    30 when nothing is completed or in progress."""
    cls = status_class("status")
    w = priority_base("priority")
    scored = tasks.select(name_key("name").alias("name_key"), cls.alias("cls"), w.alias("w"),
                          (w * class_multiplier(cls, WEIGHTED_MULTIPLIER)).alias("wm"))
    agg = (scored.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.count_if(F.col("cls") == "completed").alias("completed"),
        F.count_if(F.col("cls") == "in_progress").alias("in_progress"),
        F.count_if(F.col("cls") == "pending").alias("pending"),
        F.sum("wm").alias("wm"), F.sum("w").alias("w")))
    raw = r2(F.col("wm") / F.col("w") * F.lit(100.0))
    idle = (F.col("completed") == 0) & (F.col("in_progress") == 0)
    return agg.select("name_key", "completed", "in_progress", "pending",
                      F.when(idle, F.greatest(raw, F.lit(WEIGHTED_FLOOR))).otherwise(raw).alias("score"))


# --------------------------------------------------------------------------- summaries

def task_kpis(tasks: DataFrame, as_of) -> DataFrame:
    """One row of headline task figures."""
    return tasks.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("report_date") == _date(as_of)).alias("rows_today"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_if(_exact_completed()).alias("completed"),
        r2(exact_mean("performance")).alias("mean_performance"),
        F.count_if(F.col("availability") == "Fully Busy").alias("fully_busy"),
        F.count_if(F.col("availability") == "Partially Busy").alias("partially_busy"),
        F.count_if(F.col("availability") == "Underutilized").alias("underutilized"))


def _named(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("name", trimmed_name("name")).where(F.col("name").isNotNull())


def summary_with_first_seq(tasks: DataFrame) -> DataFrame:
    """employee_summary plus ``first_seq``, the smallest seq of the name."""
    agg = _named(tasks).groupBy("name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_exact_completed()).alias("completed"),
        exact_mean("performance").alias("mean"),
        F.max("report_date").alias("last_date"),
        F.min("seq").alias("first_seq"))
    return _summary_figures(agg)


def _summary_figures(agg: DataFrame) -> DataFrame:
    return agg.select(
        "name", "total", "completed", (F.col("total") - F.col("completed")).alias("pending"),
        percent(F.col("completed"), F.col("total"), 2).alias("completion_rate"),
        r2(F.col("mean")).alias("mean_performance"), "last_date", "first_seq")


SUMMARY_COLUMNS = ["name", "total", "completed", "pending", "completion_rate",
                   "mean_performance", "last_date"]


def employee_summary(tasks: DataFrame) -> DataFrame:
    """Per trimmed name: totals, exact completions, pending, rate, mean, last date."""
    return summary_with_first_seq(tasks).select(*SUMMARY_COLUMNS)


def leaderboard(tasks: DataFrame) -> DataFrame:
    """employee_summary ranked by rounded mean, then rounded rate (both
    descending), then first appearance; ranks are unique."""
    return rank_summary(summary_with_first_seq(tasks))


def rank_summary(summary: DataFrame) -> DataFrame:
    """:func:`leaderboard` of a :func:`summary_with_first_seq`."""
    ranked = positions(summary, [], [F.col("mean_performance").desc(), F.col("completion_rate").desc(),
                                     F.col("first_seq").asc()], name="rank")
    return ranked.select("rank", *SUMMARY_COLUMNS)


def _in_week(as_of, days: int = 6) -> Column:
    return F.col("report_date").between(_days_before(as_of, days), _date(as_of))


def weekly_summary(tasks: DataFrame, as_of) -> DataFrame:
    """Per name (every name of the table), figures over as_of-6 .. as_of."""
    named = _named(tasks).withColumn("in_week", F.coalesce(_in_week(as_of), F.lit(False)))
    per_name = named.groupBy("name").agg(
        F.count_if("in_week").alias("tasks"),
        F.count_if(F.col("in_week") & _exact_completed()).alias("completed"),
        exact_mean(F.when(F.col("in_week"), F.col("performance"))).alias("mean"),
        F.sum(F.when(F.col("in_week"), F.col("effort_hours"))).alias("effort"))
    modal = (named.where(F.col("in_week") & F.col("availability").isNotNull())
             .groupBy("name", "availability").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("s"))
             .groupBy("name").agg(F.max_by("availability", F.struct(F.col("n"), -F.col("s"))).alias("mode")))
    return _week_figures(per_name.join(modal, "name", "left"))


def _week_figures(per_name: DataFrame) -> DataFrame:
    return per_name.select(
        "name", "tasks", "completed", (F.col("tasks") - F.col("completed")).alias("pending"),
        percent(F.col("completed"), F.col("tasks"), 2).alias("completion_rate"),
        r2(F.col("mean")).alias("mean_performance"),
        r1(F.coalesce(F.col("effort"), F.lit(0.0))).alias("effort"),
        F.coalesce(F.col("mode"), F.lit("Unknown")).alias("availability"))


def weekly_totals(tasks: DataFrame, as_of) -> DataFrame:
    """Company totals over as_of-6 .. as_of, named or not."""
    week = tasks.where(_in_week(as_of))
    agg = week.agg(F.count(F.lit(1)).alias("total"), F.count_if(_exact_completed()).alias("completed"),
                   exact_mean("performance").alias("mean"), F.sum("effort_hours").alias("effort"))
    return _total_figures(agg)


def _total_figures(agg: DataFrame) -> DataFrame:
    return agg.select("total", "completed",
                      percent(F.col("completed"), F.col("total"), 2).alias("completion_rate"),
                      r2(F.col("mean")).alias("mean_performance"),
                      r1(F.coalesce(F.col("effort"), F.lit(0.0))).alias("total_effort"))


# --------------------------------------------------------------------------- daily parts

def task_parts(tasks: DataFrame) -> DataFrame:
    """Task figures per trimmed name, day and availability; parts from several sets of tasks add up.

    The summary, ranking and weekly tables follow from them, so they need no
    task row again once its part is stored.  Tasks without a name have parts too.
    """
    return tasks.groupBy(trimmed_name("name").alias("name"), "report_date", "availability").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_exact_completed()).alias("completed"),
        mean_parts("performance").alias("scores"), F.sum("effort_hours").alias("effort"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def _added(*more: Column) -> list[Column]:
    scores = F.struct(*[F.sum(F.col("scores")[c]).alias(c) for c in ("whole", "rest", "large", "scored")])
    return [F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("completed"), F.lit(0)).alias("completed"),
            mean_of_parts(scores).alias("mean"), *more]


def summary_from_parts(parts: DataFrame) -> DataFrame:
    """:func:`summary_with_first_seq` from :func:`task_parts`."""
    return _summary_figures(parts.where("name is not null").groupBy("name").agg(
        *_added(F.max("report_date").alias("last_date"), F.min("first_seq").alias("first_seq"))))


def weekly_from_parts(parts: DataFrame, names: DataFrame, as_of) -> DataFrame:
    """:func:`weekly_summary` of ``names`` (name) from :func:`task_parts`; only the week's parts are read."""
    week = parts.where(_in_week(as_of) & F.col("name").isNotNull())
    figures = week.groupBy("name").agg(*_added(F.sum("effort").alias("effort")))
    modal = (week.where("availability is not null").groupBy("name", "availability")
             .agg(F.sum("total").alias("n"), F.min("first_seq").alias("s"))
             .groupBy("name").agg(F.max_by("availability", F.struct(F.col("n"), -F.col("s"))).alias("mode")))
    per_name = names.join(figures, "name", "left").join(modal, "name", "left")
    return _week_figures(per_name.withColumns({"tasks": F.coalesce("total", F.lit(0)),
                                               "completed": F.coalesce("completed", F.lit(0))}))


def totals_from_parts(parts: DataFrame, as_of) -> DataFrame:
    """:func:`weekly_totals` from :func:`task_parts`; only the week's parts are read."""
    return _total_figures(parts.where(_in_week(as_of)).agg(*_added(F.sum("effort").alias("effort"))))


# --------------------------------------------------------------------------- distributions

def _unpivot(tasks: DataFrame, columns: dict[str, Column]) -> DataFrame:
    pairs = [F.struct(F.lit(k).alias("column_name"), v.alias("value")) for k, v in columns.items()]
    return tasks.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def value_distribution(tasks: DataFrame, columns=("status", "priority", "work_mode")) -> DataFrame:
    """Row counts of each exact value of status, priority and work mode."""
    return (_unpivot(tasks, {c: F.col(c) for c in columns})
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def value_distribution_by_employee(tasks: DataFrame, columns=("status", "priority", "work_mode")) -> DataFrame:
    """Row counts of each exact status, priority and work-mode value per
    trimmed employee name (the per-employee charts)."""
    named = _named(tasks)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    return (named.select("name", F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
            .groupBy("name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def daily_submissions(tasks: DataFrame) -> DataFrame:
    """Task rows per report date; NULL dates left out, no gap filling."""
    return (tasks.where(F.col("report_date").isNotNull())
            .groupBy("report_date").agg(F.count(F.lit(1)).alias("rows")))


def facet_values(tasks: DataFrame) -> DataFrame:
    """Sorted distinct filter choices for name, project, status and priority."""
    values = _unpivot(tasks, {"name": trimmed_name("name"), "project": F.col("project"),
                              "status": F.col("status"), "priority": F.col("priority")}).distinct()
    return positions(values, ["column_name"], [F.col("value").asc()])


# --------------------------------------------------------------------------- per-employee detail

def performance_overview(tasks: DataFrame) -> DataFrame:
    """Per exact name: unrounded mean and latest known availability by date."""
    avail_key = F.when(F.col("availability").isNotNull(), latest_key())
    return (tasks.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.avg("performance").alias("mean_performance"),
        F.coalesce(F.max_by("availability", avail_key), F.lit("Unknown")).alias("latest_availability")))


def latest_performance(tasks: DataFrame) -> DataFrame:
    """Performance and date of each case-folded name's latest row."""
    keyed = tasks.withColumn("name_key", name_key("name")).where(F.col("name_key").isNotNull())
    latest = keyed.groupBy("name_key").agg(
        F.max_by(F.struct("report_date", "performance"), latest_key()).alias("row"))
    return latest.select("name_key", F.col("row.report_date").alias("latest_date"),
                         F.col("row.performance").alias("latest_performance"))


def latest_availability(tasks: DataFrame) -> DataFrame:
    """Last non-NULL availability per case-folded name, by date and by arrival."""
    keyed = tasks.withColumn("name_key", name_key("name")).where(F.col("name_key").isNotNull())
    has = F.col("availability").isNotNull()
    return keyed.groupBy("name_key").agg(
        F.coalesce(F.max_by("availability", F.when(has, latest_key())), F.lit("Unknown")).alias("by_date"),
        F.coalesce(F.max_by("availability", F.when(has, F.col("seq"))), F.lit("Unknown")).alias("by_arrival"))


def _modal_project(keyed: DataFrame, key: str) -> DataFrame:
    return (keyed.where(F.col("project").isNotNull())
            .groupBy(key, "project").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(key).agg(F.min_by("project", F.struct(-F.col("n"), F.col("project"))).alias("project")))


def employee_scorecard(tasks: DataFrame) -> DataFrame:
    """Per case-folded name: totals, substring completions, rates, mean and
    latest score, derived scores, latest availability and modal project."""
    keyed = tasks.withColumn("name_key", name_key("name")).where(F.col("name_key").isNotNull())
    has_avail = F.col("availability").isNotNull()
    agg = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.lower(F.col("status")).contains("complet")).alias("completed"),
        exact_mean("performance").alias("mean"),
        F.max_by("performance", latest_key()).alias("latest"),
        F.max("report_date").alias("last_date"),
        F.max_by("availability", F.when(has_avail, F.col("seq"))).alias("availability"))
    mean = r2(F.col("mean"))
    derived = derived_scores(mean)
    return agg.join(_modal_project(keyed, "name_key"), "name_key", "left").select(
        "name_key", "total", "completed", (F.col("total") - F.col("completed")).alias("pending"),
        percent(F.col("completed"), F.col("total"), 1).alias("completion_rate"),
        mean.alias("mean_performance"), r2(F.col("latest")).alias("latest_performance"), "last_date",
        derived["productivity"].alias("productivity"), derived["quality"].alias("quality"),
        derived["efficiency"].alias("efficiency"),
        F.coalesce(F.col("availability"), F.lit("Unknown")).alias("availability"),
        F.coalesce(F.col("project"), F.lit("Multiple Projects")).alias("project"))


def named_scores(tasks: DataFrame) -> DataFrame:
    """The rows and columns of tasks that make up histories."""
    return _named(tasks).select("seq", "name", "report_date", "performance")


def task_history(tasks: DataFrame) -> DataFrame:
    """Each trimmed name's rows in date order (NULL dates last, then seq)."""
    ranked = positions(named_scores(tasks), ["name"], [F.col("report_date").asc_nulls_last(), F.col("seq").asc()])
    return ranked.select("seq", "name", "position", "report_date", "performance")


def arrival_preview(tasks: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows (at most 1000) in arrival order."""
    n = max(0, min(int(n), PREVIEW_MAX_ROWS))
    return (tasks.select("seq", "report_date", "emp_id", "name", "project", "title", "status", "performance")
            .orderBy("seq").limit(n))


def availability_labels(tasks: DataFrame) -> DataFrame:
    return tasks.select("seq", availability_label("availability").alias("availability_label"))


def flag_support_requests(tasks: DataFrame) -> DataFrame:
    """needs_support: a support request with text beyond white space."""
    return tasks.select("seq", F.coalesce(strip_ws("support_request") != F.lit(""), F.lit(False))
                        .alias("needs_support"))


# --------------------------------------------------------------------------- filters

FILTER_COLUMNS = ["seq", "report_date", "emp_id", "name", "project", "title", "priority", "status",
                  "availability", "effort_hours", "performance"]


def filter_tasks(tasks: DataFrame, as_of=None, start=None, end=None, name=None, project=None,
                 status=None, priority=None) -> DataFrame:
    """Tasks dated start..end (default as_of-7 .. as_of) with optional exact matches."""
    start = _date(start) if start is not None else _days_before(as_of, 7)
    end = _date(end) if end is not None else _date(as_of)
    cond = F.col("report_date").between(start, end)
    for column, value in (("name", name), ("project", project), ("status", status), ("priority", priority)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return tasks.where(cond).select(*FILTER_COLUMNS)


def as_text(df: DataFrame, column: str) -> Column:
    """A cell written as text: dates yyyy-mm-dd, doubles in shortest form."""
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "date":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    if dtype == "string":
        return F.col(column)
    return F.col(column).cast("string")


def search_rows(tasks: DataFrame, pattern: str) -> DataFrame:
    """Rows where any column but seq, as text, matches ``pattern`` ignoring
    case (Unicode).  NULL cells never match."""
    regex = "(?iu)" + pattern
    hit = reduce(lambda a, b: a | b,
                 [F.coalesce(as_text(tasks, c).rlike(regex), F.lit(False)) for c in tasks.columns if c != "seq"])
    return tasks.where(hit).select("seq", "report_date", "name", "project", "title", "status", "support_request")


def filter_by_columns(tasks: DataFrame, selections: dict[str, str]) -> DataFrame:
    """Rows whose selected columns, as text, equal the given values, with kept
    and total counts on every row (one-row aggregate, not a global window)."""
    cond = F.lit(True)
    for column, value in selections.items():
        cond = cond & F.coalesce(as_text(tasks, column) == F.lit(value), F.lit(False))
    counts = tasks.agg(F.count_if(cond).alias("kept"), F.count(F.lit(1)).alias("total"))
    return tasks.where(cond).select("seq", "name", "project", "status").crossJoin(counts)


def employee_tasks(tasks: DataFrame, name: str) -> DataFrame:
    """One employee's rows, matched by trimmed, case-folded name."""
    match = F.lower(strip_ws("name")) == F.lower(strip_ws(F.lit(name)))
    return tasks.where(match).select(
        "seq", F.coalesce(F.date_format("report_date", "yyyy-MM-dd"), F.lit("N/A")).alias("date_text"),
        "project", "title", "priority", "status", "performance")


def project_hours(tasks: DataFrame) -> DataFrame:
    """Tasks, employees and hours per project, month and employee, with subtotals.

    ``level`` tells the rows apart: 'employee', 'month' (of a project) and
    'project'.  Tasks that agree in all but ``seq`` were submitted twice and
    count once; they are compared by a digest, so long texts are not shuffled.
    """
    content = F.to_json(F.struct(*[c for c in tasks.columns if c not in ("seq", "effort_hours")]))
    once = tasks.select(
        F.coalesce(F.lower(strip_ws("project")), F.lit("")).alias("project"), F.trunc("report_date", "month").alias("month"), "emp_id",
        F.col("effort_hours").alias("hours"), F.sha2(content, 256).alias("content")).dropDuplicates(["content", "hours"])
    people = once.groupBy("project", "month", "emp_id").agg(F.count(F.lit(1)).alias("tasks"), F.sum("hours").alias("hours"))
    figures = [F.sum("tasks").alias("tasks"), F.count_distinct("emp_id").alias("employees"), F.sum("hours").alias("hours")]
    nobody, undated = F.lit(None).cast("string").alias("emp_id"), F.lit(None).cast("date").alias("month")
    order = ["project", "month", "emp_id", "tasks", "employees", "hours"]
    return (people.withColumn("employees", F.col("emp_id").isNotNull().cast("long")).select(F.lit("employee").alias("level"), *order)
            .unionByName(people.groupBy("project", "month").agg(*figures).select(F.lit("month").alias("level"), "*", nobody))
            .unionByName(people.groupBy("project").agg(*figures).select(F.lit("project").alias("level"), "*", undated, nobody)))
