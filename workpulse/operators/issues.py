"""Issue-tracker exchange as tables: exported issues in, payloads and
transition choices out.  Delivery to the tracker is left to another system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import issue_priority, issue_status

# Offset date-times as the tracker exports them, e.g. 2024-01-15T10:22:31.000+0530.
TRACKER_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
ISSUE_COLUMNS = ["key", "project", "summary", "description", "status", "priority", "assignee", "reporter",
                 "created", "updated", "issue_type", "labels", "url"]


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def tracker_instant(col: Column) -> Column:
    """Offset text to an instant (TimestampType); unreadable text gives NULL."""
    return F.try_to_timestamp(col, F.lit(TRACKER_TIME))


def issue_url(base_url: str) -> Column:
    """The page of the issue in column key."""
    return F.concat(F.lit(base_url.rstrip("/") + "/browse/"), F.col("key"))


def flatten_issues(raw: DataFrame, base_url: str) -> DataFrame:
    """Every exported issue version as flat columns (plus exported_at)."""
    f = F.col("fields")
    return raw.select(
        "key",
        F.substring_index("key", "-", 1).alias("project"),
        f["summary"].alias("summary"), f["description"].alias("description"),
        f["status"]["name"].alias("status"), f["priority"]["name"].alias("priority"),
        F.coalesce(f["assignee"]["displayName"], F.lit("Unassigned")).alias("assignee"),
        F.coalesce(f["reporter"]["displayName"], F.lit("Unknown")).alias("reporter"),
        tracker_instant(f["created"]).alias("created"), tracker_instant(f["updated"]).alias("updated"),
        f["issuetype"]["name"].alias("issue_type"), f["labels"].alias("labels"),
        issue_url(base_url).alias("url"),
        "exported_at")


def newest_versions(flat: DataFrame) -> DataFrame:
    """One row per key: latest updated, then latest exported_at; exact copies
    collapse.  A ``max`` over a struct led by the ordering keys combines
    map-side like any aggregate."""
    others = [c for c in flat.columns if c not in ("key", "updated", "exported_at")]
    best = flat.groupBy("key").agg(F.max(F.struct("updated", "exported_at", *others)).alias("v"))
    return best.select("key", *[F.col(f"v.{c}").alias(c) for c in ["updated", "exported_at", *others]])


def load_tracker_issues(raw: DataFrame, base_url: str) -> DataFrame:
    """Newest version of each exported issue, flattened, with its browse URL."""
    return newest_versions(flatten_issues(raw, base_url)).select(*ISSUE_COLUMNS)


def search_issues(issues: DataFrame, project=None, assignee=None, status=None, key=None,
                  limit: int = 50) -> DataFrame:
    """Issues matching every given filter (or the one with ``key``), newest
    first, ranks 1..limit.  Only ``limit`` rows reach the ranking window."""
    if key is not None:
        chosen = issues.where(F.col("key") == F.lit(key))
    else:
        cond = F.lit(True)
        for column, value in (("project", project), ("assignee", assignee), ("status", status)):
            if value is not None:
                cond = cond & (F.col(column) == F.lit(value))
        chosen = issues.where(cond)
    order = [F.col("created").desc_nulls_last(), F.col("key").asc()]
    top = chosen.orderBy(*order).limit(int(limit))
    tz = issues.sparkSession.conf.get("spark.sql.session.timeZone")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "key", "summary", "status", "priority",
        "assignee", F.to_date(F.to_utc_timestamp(F.col("created"), tz)).alias("created_day"))


def plan_transitions(requests: DataFrame, transitions: DataFrame) -> DataFrame:
    """For each requested change, the smallest transition ID whose name equals
    the target ignoring case, else a message listing the available names."""
    t = transitions.select("issue_key", "transition_id", "name").distinct()
    candidates = t.groupBy(F.col("issue_key").alias("c_key"), F.lower("name").alias("c_name")).agg(
        F.min("transition_id").alias("transition_id"))
    available = t.groupBy(F.col("issue_key").alias("a_key")).agg(
        F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("names"))
    r = requests.select("request_id", "issue_key", "target_status")
    joined = (r.join(candidates, (r["issue_key"] == candidates["c_key"])
                     & (F.lower(r["target_status"]) == candidates["c_name"]), "left")
              .join(available, r["issue_key"] == available["a_key"], "left"))
    message = F.when(F.col("transition_id").isNotNull(),
                     F.concat(F.lit("Status updated to "), F.col("target_status"))).otherwise(
        F.concat(F.lit("Status '"), F.col("target_status"), F.lit("' not available. Available: "),
                 F.coalesce(F.col("names"), F.lit(""))))
    return joined.select("request_id", r["issue_key"], "transition_id", message.alias("message"))


def sync_outcomes(results: DataFrame) -> DataFrame:
    """One row: success and failure counts, created keys and failure messages,
    both lists in result_id order."""
    ok = F.coalesce(F.col("success"), F.lit(False)) & F.coalesce(F.col("issue_key") != F.lit(""), F.lit(False))
    failure = F.concat(F.lit("Failed: "), F.coalesce(F.col("summary"), F.lit("Unknown")), F.lit(" - "),
                       F.coalesce(F.col("message"), F.lit("")))

    def ordered(cond: Column, value: Column) -> Column:
        items = F.collect_list(F.when(cond, F.struct(F.col("result_id").alias("o"), value.alias("v"))))
        return F.transform(F.array_sort(items), lambda x: x["v"])

    return results.agg(F.count_if(ok).alias("success_count"), F.count_if(~ok).alias("failure_count"),
                       ordered(ok, F.col("issue_key")).alias("created"), ordered(~ok, failure).alias("errors"))


def issue_field_mapping(tasks: DataFrame, status_overrides: dict | None = None) -> DataFrame:
    return tasks.select("seq", issue_status("status", status_overrides).alias("issue_status"),
                        issue_priority("priority").alias("issue_priority"))


def issue_payloads(tasks: DataFrame, start, end, project_key: str, issue_type: str = "Task",
                   app_label: str = "daily-report", template: str = "single") -> DataFrame:
    """One tracker-issue payload per task dated start..end.

    'single' maps the priority and labels the issue; 'bulk' sends the task
    priority unmapped and no labels.
    """
    if template not in ("single", "bulk"):
        raise ValueError("template must be 'single' or 'bulk'")
    rows = tasks.where(F.col("report_date").between(_date(start), _date(end)))
    nl = F.lit("\n")
    description = F.concat(
        F.lit("Employee: "), F.coalesce(F.col("name"), F.lit("Unknown")), nl,
        F.lit("Project: "), F.coalesce(F.col("project"), F.lit("Unknown")), nl,
        F.lit("Date: "), F.date_format("report_date", "yyyy-MM-dd"))
    if template == "single":
        description = F.concat(description, nl, F.lit("Priority: "), F.coalesce(F.col("priority"), F.lit("None")),
                               nl, F.lit("Status: "), F.coalesce(F.col("status"), F.lit("None")))
        priority = issue_priority("priority")
        labels = F.array(F.lit(app_label), F.lit("auto-created"))
    else:
        priority = F.coalesce(F.col("priority"), F.lit("Medium"))
        labels = F.array().cast("array<string>")
    return rows.select("seq", F.lit(project_key).alias("project"), F.lit(issue_type).alias("issue_type"),
                       F.coalesce(F.col("title"), F.lit("Untitled Task")).alias("summary"),
                       description.alias("description"), priority.alias("priority"), labels.alias("labels"))


def issue_history(raw: DataFrame) -> DataFrame:
    """Periods in which an issue kept its status and assignee, from its exported versions.

    (key, period from 1, status, assignee, valid_from, valid_to, versions); the
    last period has no end.  Of several versions of one instant the one exported
    last counts.
    """
    f = F.col("fields")
    versions = raw.select("key", tracker_instant(f["updated"]).alias("at"), "exported_at", f["status"]["name"].alias("status"),
                          F.coalesce(f["assignee"]["displayName"], F.lit("Unassigned")).alias("assignee")).where("at is not null")
    state = (versions.groupBy("key", "at").agg(F.max(F.struct("exported_at", "status", "assignee")).alias("v"))
             .select("key", "at", F.struct("v.status", "v.assignee").alias("state")))
    in_time = Window.partitionBy("key").orderBy("at")
    changed = F.coalesce(~F.lag("state").over(in_time).eqNullSafe(F.col("state")), F.lit(True)).cast("int")
    periods = (state.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_time).cast("int"))
               .groupBy("key", "period", "state").agg(F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("versions")))
    return periods.select("key", "period", "state.status", "state.assignee", "valid_from",
                          F.lead("valid_from").over(Window.partitionBy("key").orderBy("period")).alias("valid_to"), "versions")
