"""Reporting compliance: who is expected to report, who did not, and reminders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import email_local, is_blank, strip_ws
from .attendance import days_between
from .textmatch import containment_pairs

CHANNEL_FIELDS = {"email": "email", "whatsapp": "phone", "telegram": "chat_id"}


def _date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def reporting_roster(roster: DataFrame) -> DataFrame:
    """Non-admins, one per lower-cased email (the later roster entry wins).

    An employee without an email is keyed by ID so such employees never
    collapse into one row.
    """
    not_admin = ~F.coalesce(F.lower(F.col("role")) == F.lit("admin"), F.lit(False))
    keyed = roster.where(not_admin).withColumn(
        "email_key", F.when(is_blank("email"), F.col("emp_id")).otherwise(F.lower(F.col("email"))))
    return (keyed.groupBy("email_key")
            .agg(F.max_by(F.struct("emp_id", "name", "email", "department", "role"), "position").alias("r"))
            .select("email_key", "r.emp_id", "r.name", "r.email", "r.department", "r.role"))


def missing_reporters(roster: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Expected reporters whose ID has no task dated as_of."""
    expected = reporting_roster(roster)
    filed = tasks.where(F.col("report_date") == _date(as_of)).select(F.col("emp_id").alias("tid"))
    return (expected.join(filed, F.upper(expected["emp_id"]) == filed["tid"], "left_anti")
            .select("emp_id", "name", "email", "department", "role"))


def contact_directory(contact_lists: DataFrame) -> DataFrame:
    """One row per non-blank email of each contact list, with the phone and
    chat ID at the same position (NULL where those lists are shorter)."""
    exploded = contact_lists.select("list_id", "phones", "chat_ids",
                                    F.posexplode("emails").alias("pos", "email"))
    return exploded.where(~is_blank("email")).select(
        "list_id", F.col("pos").cast("int").alias("position"), "email",
        F.get(F.col("phones"), F.col("pos")).alias("phone"),
        F.get(F.col("chat_ids"), F.col("pos")).alias("chat_id"))


def submitted_names(tasks: DataFrame, as_of) -> DataFrame:
    """Distinct exact names with a task dated as_of."""
    return (tasks.where((F.col("report_date") == _date(as_of)) & F.col("name").isNotNull())
            .select("name").distinct())


def missing_by_email(directory: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Directory addresses with no submission on as_of, matched loosely.

    An address has reported when the email or its local part equals a
    submitted name, or, ignoring case, the local part contains a name or a
    name contains the local part.  Containment runs as an n-gram candidate
    join (see :mod:`workpulse.operators.textmatch`), never a cross product.
    """
    names = submitted_names(tasks, as_of).select(F.col("name").alias("sname"),
                                                 F.lower("name").alias("lname"))
    d = directory.select("list_id", "position", "email", email_local("email").alias("local"))
    d = d.withColumn("llocal", F.lower("local"))
    keys = ["list_id", "position"]
    by_email = d.join(names, d["email"] == names["sname"], "left_semi").select(*keys)
    by_local = d.join(names, d["local"] == names["sname"], "left_semi").select(*keys)
    local_has_name = containment_pairs(d, keys, "llocal", names, ["sname"], "lname").select(*keys)
    name_has_local = containment_pairs(names, ["sname"], "lname", d, keys, "llocal").select(*keys)
    # Empty texts are contained in everything: an empty submitted name marks
    # every address, an empty local part is inside any submitted name.
    flags = names.agg(F.bool_or(F.col("lname") == F.lit("")).alias("empty_name"),
                      (F.count(F.lit(1)) > 0).alias("any_name"))
    by_empty = (d.crossJoin(flags)
                .where(F.col("empty_name") | ((F.col("llocal") == F.lit("")) & F.col("any_name")))
                .select(*keys))
    reported = by_email.unionByName(by_local).unionByName(local_has_name).unionByName(name_has_local) \
        .unionByName(by_empty)
    return d.join(reported, keys, "left_anti").select("list_id", "position", "email")


def submission_rate(directory: DataFrame, missing: DataFrame) -> DataFrame:
    """One row: addresses, submitted, pending, rate and the ordered missing list."""
    total = directory.agg(F.count(F.lit(1)).alias("total"))
    pending = missing.agg(
        F.count(F.lit(1)).alias("pending"),
        F.transform(F.array_sort(F.collect_list(F.struct("list_id", "position", "email"))),
                    lambda x: x["email"]).alias("missing"))
    from ..functions import percent
    submitted = F.col("total") - F.col("pending")
    return total.crossJoin(pending).select(
        "total", submitted.alias("submitted"), "pending",
        percent(submitted, F.col("total"), 1).alias("rate"), "missing")


OUTBOX_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("list_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("channel", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("report_date", T.DateType())])


def reminder_outbox(missing: DataFrame, directory: DataFrame, as_of, channels=("email",),
                    admin_address: str = "admin@corp.example") -> DataFrame:
    """One reminder per missing address and enabled channel with an address,
    plus one admin summary row (even when nobody is missing)."""
    unknown = set(channels) - set(CHANNEL_FIELDS)
    if unknown:
        raise ValueError(f"unknown channels: {sorted(unknown)}")
    m = missing.select("list_id", "position").join(directory, ["list_id", "position"])
    per_channel = F.array(*[F.struct(F.lit(ch).alias("channel"), strip_ws(CHANNEL_FIELDS[ch]).alias("address"))
                            for ch in channels])
    reminders = (m.select("list_id", "position", F.inline(per_channel))
                 .where(F.col("address").isNotNull() & (F.col("address") != F.lit("")))
                 .select(F.lit("reminder").alias("kind"), "list_id", "position", "channel", "address",
                         _date(as_of).alias("report_date")))
    summary = missing.sparkSession.range(1).select(
        F.lit("summary").alias("kind"), F.lit(None).cast("bigint").alias("list_id"),
        F.lit(None).cast("int").alias("position"), F.lit("email").alias("channel"),
        F.lit(admin_address).alias("address"), _date(as_of).alias("report_date"))
    return reminders.unionByName(summary)


def with_message_bodies(outbox: DataFrame, missing_count: DataFrame) -> DataFrame:
    """Add subject and body text for delivery; the summary names the count."""
    body = F.when(
        F.col("kind") == "reminder",
        F.format_string("Reminder: your daily task report for %s has not been submitted yet.",
                        F.date_format("report_date", "yyyy-MM-dd"))
    ).otherwise(F.format_string("Daily report summary for %s: %d address(es) have not reported.",
                                F.date_format("report_date", "yyyy-MM-dd"), F.col("missing_count")))
    subject = F.when(F.col("kind") == "reminder", F.lit("Daily report reminder")).otherwise(
        F.lit("Daily report summary"))
    return outbox.crossJoin(missing_count).select(*outbox.columns, subject.alias("subject"), body.alias("body"))


def reporting_gaps(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, start, end, weekdays=(0, 1, 2, 3, 4, 5)) -> DataFrame:
    """How many of the days due from ``start`` to ``end`` each expected reporter missed.

    A day is due on the given ``weekdays`` (Monday = 0).  Gaps count due days
    only; ``open_gap`` is the one that still lasts.  Missed days on leave count
    as missed and are also given apart.
    """
    start, end = (dt.date.fromisoformat(str(d)) for d in (start, end))
    days = [start + dt.timedelta(n) for n in range((end - start).days + 1)]
    due = [d for d in days if d.weekday() in set(weekdays)]
    place = F.try_element_at(F.create_map(*[x for n, d in enumerate(due) for x in (F.lit(d), F.lit(n))]), F.col("day")) \
        if due else F.lit(None).cast("int")
    filed = tasks.where(F.col("report_date").between(F.lit(start), F.lit(end))).select("emp_id", F.col("report_date").alias("day"))
    reported = filed.groupBy("emp_id").agg(F.sort_array(F.collect_set(place)).alias("reported"), F.max("day").alias("last_report"))
    leave = checkins.where(days_between(start, end) & (F.col("status") == "On Leave")).groupBy("emp_id").agg(
        F.collect_set(place).alias("leave"))
    people = reporting_roster(roster).select(F.upper("emp_id").alias("id"), F.col("emp_id").alias("as_typed"), "name")
    joined = (people.join(reported.withColumnRenamed("emp_id", "id"), "id", "left")
              .join(leave.withColumnRenamed("emp_id", "id"), "id", "left"))
    none = F.array().cast("array<int>")
    seen = F.coalesce("reported", none)
    ends = F.concat(seen, F.array(F.lit(len(due))))
    gaps = F.zip_with(ends, F.concat(F.array(F.lit(-1)), seen), lambda later, earlier: later - earlier - 1)
    count = F.lit(len(due)).cast("long")
    return joined.select(
        F.col("as_typed").alias("emp_id"), "name", count.alias("due"), F.size(seen).cast("long").alias("reported"),
        (count - F.size(seen)).alias("missed"), F.size(F.array_except(F.coalesce("leave", none), seen)).cast("long").alias("on_leave"),
        F.array_max(gaps).cast("long").alias("longest_gap"), F.element_at(gaps, -1).cast("long").alias("open_gap"), "last_report")
