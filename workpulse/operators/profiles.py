"""Per-employee profiles from the roster and tasks.

An employee's tasks are those with their ID; an employee whose ID matches no
task falls back to tasks with their trimmed, case-folded name.  The profile
is computed by aggregating tasks once per ID and once per name (one scan, one
shuffle, map-side combined), then joining those aggregates to the roster, so
an employee with a third of all rows never meets a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exact_mean, derived_scores, name_key, percent, r2
from ..functions import performance_rating as rating_band
from .tasks import latest_key


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def resolve_employee_tasks(roster: DataFrame, tasks: DataFrame) -> DataFrame:
    """(emp_id, seq, via) pairs: by upper-cased ID, else by name."""
    people = roster.select("emp_id", F.upper("emp_id").alias("rid"), name_key("name").alias("rname"))
    t = tasks.select("seq", F.col("emp_id").alias("tid"), name_key("name").alias("tname"))
    by_id = people.join(t, people["rid"] == t["tid"]).select("emp_id", "seq", F.lit("id").alias("via"))
    ids = t.select("tid").where(F.col("tid").isNotNull()).distinct()
    unmatched = people.join(ids, people["rid"] == ids["tid"], "left_anti").where(F.col("rname").isNotNull())
    by_name = unmatched.join(t, unmatched["rname"] == t["tname"]).select("emp_id", "seq",
                                                                        F.lit("name").alias("via"))
    return by_id.unionByName(by_name)


def _task_figures(tasks: DataFrame, as_of) -> DataFrame:
    """Profile aggregates keyed both by ID ('id', emp_id) and by name ('name', name_key)."""
    keyed = tasks.select("*", F.inline(F.array(
        F.struct(F.lit("id").alias("kind"), F.col("emp_id").alias("key")),
        F.struct(F.lit("name").alias("kind"), name_key("name").alias("key"))))).where(F.col("key").isNotNull())
    as_of_c = _date(as_of)
    in_week = F.col("report_date").between(F.date_sub(as_of_c, 7), as_of_c)
    return keyed.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "In Progress").alias("in_progress"),
        F.count_if(F.col("status") == "Pending").alias("pending"),
        exact_mean("performance").alias("mean"),
        F.max_by(F.struct("performance", "project"), latest_key()).alias("latest"),
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        exact_mean(F.when(in_week, F.col("performance"))).alias("week_mean"),
        F.max_by("availability", F.when(F.col("availability").isNotNull(), F.col("seq"))).alias("availability"))


def _roster_figures(roster: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Roster rows joined to their ID aggregate, else their name aggregate."""
    figures = _task_figures(tasks, as_of)
    cols = [c for c in figures.columns if c not in ("kind", "key")]
    by_id = figures.where(F.col("kind") == "id").select(F.col("key").alias("id_key"),
                                                        *[F.col(c).alias(f"i_{c}") for c in cols])
    by_name = figures.where(F.col("kind") == "name").select(F.col("key").alias("name_key"),
                                                            *[F.col(c).alias(f"n_{c}") for c in cols])
    people = roster.select("emp_id", "position", F.upper("emp_id").alias("rid"), name_key("name").alias("rname"))
    joined = (people.join(by_id, people["rid"] == by_id["id_key"], "left")
              .join(by_name, people["rname"] == by_name["name_key"], "left"))
    use_id = F.col("id_key").isNotNull()
    return joined.select("emp_id", "position", use_id.alias("via_id"),
                         (use_id | F.col("name_key").isNotNull()).alias("matched"),
                         *[F.when(use_id, F.col(f"i_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in cols])


def performance_profile(roster: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Per roster employee with tasks: status counts, rate, mean, latest and
    weekly score, derived scores, first and last dates, latest project and
    latest availability."""
    f = _roster_figures(roster, tasks, as_of).where("matched")
    mean = r2(F.col("mean"))
    derived = derived_scores(mean)
    return f.select(
        "emp_id", "total", "completed", "in_progress", "pending",
        percent(F.col("completed"), F.col("total"), 1).alias("completion_rate"),
        mean.alias("mean_performance"), F.col("latest.performance").alias("latest_performance"),
        derived["productivity"].alias("productivity"), derived["quality"].alias("quality"),
        derived["efficiency"].alias("efficiency"), "first_date", "last_date",
        F.col("latest.project").alias("latest_project"), r2(F.col("week_mean")).alias("weekly_mean"),
        F.coalesce(F.col("availability"), F.lit("Unknown")).alias("availability"))


def performance_rating(roster: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Rating band of every roster employee's mean score (0.0 without tasks)."""
    profile = performance_profile(roster, tasks, as_of).select("emp_id", "mean_performance")
    joined = roster.select("emp_id").join(profile, "emp_id", "left")
    mean = F.coalesce(F.col("mean_performance"), F.lit(0.0))
    return joined.select("emp_id", mean.alias("mean"), rating_band(mean).alias("rating"))
