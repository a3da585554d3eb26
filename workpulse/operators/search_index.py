"""The terms that the chat search looks up, for staff profiles and the daily digests.

A digest names everyone who checked in, so its text grows with the staff.  It
is therefore never put together: each entry is a row of its own, and only the
counts of its words come together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import performance_rating
from . import attendance as att
from .assistant import employee_facts
from .postings import SEARCH_DEPTH, SearchIndex, build_postings
from .retrieval import tokens

#: The digests that list check-ins of a status: document, heading, status.
LISTS = [("agg_on_leave_today", "on leave today", att.LEAVE),
         ("agg_wfo_today", "in office WFO today", att.WFO),
         ("agg_wfh_today", "working from home WFH today", att.WFH)]
EVERYONE = ("agg_checked_in_today", "checked in today")

#: The digest that answers an intent, and the first line of the answer.
DIGEST_OF = {"leave": ("agg_on_leave_today", "Employees on leave today (%d):"),
             "checked_in": ("agg_checked_in_today", "Checked-in today (%d):"),
             "wfh": ("agg_wfh_today", "Working from home (WFH) today (%d):"),
             "wfo": ("agg_wfo_today", "In office (WFO) today (%d):")}
NOTHING = "No matching information found."


def profile_texts(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """(doc_id, text): one profile per roster employee, with figures of ``as_of``."""
    last = (checkins.where(att.on_day(as_of)).groupBy(F.col("emp_id").alias("cid"))
            .agg(F.max_by("check_in_time", "line_no").alias("check_in_time")))
    facts = employee_facts(roster, tasks, checkins, as_of)
    facts = facts.join(last, F.upper(facts["emp_id"]) == last["cid"], "left")
    mean = F.coalesce("mean_performance", F.lit(0.0))
    count = {c: F.coalesce(c, F.lit(0)) for c in ("total", "completed", "in_progress", "pending", "w7_present_days",
                                                  "w7_days", "w30_present_days", "w30_days")}
    text = F.format_string(
        "employee %s %s performance %s rating %s availability %s tasks %d completed %d in_progress %d pending %d "
        "attendance weekly %d/%d monthly %d/%d status %s checkin %s",
        F.coalesce("name", F.lit("")), "emp_id", mean.cast("string"), performance_rating(mean),
        F.coalesce("availability", F.lit("Unknown")), *count.values(),
        F.coalesce(F.nullif("today_status", F.lit("")), F.lit("Unknown")), F.coalesce("check_in_time", F.lit("")))
    return facts.select(F.col("emp_id").alias("doc_id"), text.alias("text"))


def digest_entries(roster: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """(doc_id, place, entry): what the digests of ``as_of`` list, with a place to sort by."""
    today = att.enrich_attendance(checkins.where(att.on_day(as_of)), roster).withColumn(
        "name", F.coalesce("name", "emp_id"))
    everyone = today.groupBy("emp_id").agg(F.min("name").alias("name")).select(
        F.lit(EVERYONE[0]).alias("doc_id"), F.struct(F.col("name").alias("by_name"), F.lit(0).cast("long").alias("line_no"),
                                                     "emp_id").alias("place"), F.col("name").alias("entry"))
    document = F.coalesce(*[F.when(F.col("status") == status, doc) for doc, _, status in LISTS])
    listed = today.select(document.alias("doc_id"), F.struct(F.lit("").alias("by_name"), "line_no", "emp_id").alias("place"),
                          F.format_string("%s (%s)", "name", "emp_id").alias("entry")).where("doc_id is not null")
    return everyone.unionByName(listed)


def digest_texts(roster: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """(doc_id, text): the five digests of ``as_of`` in pieces, a heading and a row per entry.

    Entries are parted by semicolons, so all but the last of a digest end in one.
    """
    entries = digest_entries(roster, checkins, as_of)
    ends = F.broadcast(entries.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("place").alias("last")))  # four rows
    pieces = entries.join(ends, "doc_id").select(
        "doc_id", F.when(F.col("place") == F.col("last"), F.col("entry")).otherwise(F.concat("entry", F.lit(";"))).alias("text"))

    figures = att.attendance_digest(checkins, roster, as_of).select("ratio", "present", "absent", "total")
    ratio = figures.select(F.lit("agg_attendance_ratio_today").alias("doc_id"), F.format_string(
        "attendance ratio today %s%% present %d absent %d total %d", F.col("ratio").cast("string"), "present", "absent",
        "total").alias("text"))
    headings = figures.select(F.inline(F.array(*[
        F.struct(F.lit(doc).alias("doc_id"), F.lit(heading).alias("heading")) for doc, heading, *_ in [EVERYONE, *LISTS]])))
    headings = headings.join(ends, "doc_id", "left").select(
        "doc_id", F.format_string("%s %d employees:", "heading", F.coalesce("n", F.lit(0))).alias("text"))
    return headings.unionByName(pieces).unionByName(ratio)


def search_index(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """(doc_id, term, count, weight) of all profiles and digests; a document's squared weights sum to 1."""
    texts = profile_texts(roster, tasks, checkins, as_of).unionByName(digest_texts(roster, checkins, as_of))
    counts = tokens(texts).groupBy("doc_id", "term").agg(F.count("*").alias("count"))
    lengths = counts.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("count") * F.col("count"))).alias("length"))
    return counts.join(lengths, "doc_id").select("doc_id", "term", "count", (F.col("count") / F.col("length")).alias("weight"))


def digest_answers(roster: DataFrame, checkins: DataFrame, as_of) -> DataFrame:
    """(intent, doc_id, answer): what a question about the day gets, made once for all who ask.

    An answer is a heading and the entries of its digest, one per line.
    """
    missing = att.digest_entries(checkins, roster, as_of).where(F.col("list") == "absent").select(
        F.lit("absent").alias("intent"), F.struct(F.lit("").alias("by_name"), F.col("ord").alias("line_no"),
                                                  F.lit("").alias("emp_id")).alias("place"), "entry")
    intent = F.coalesce(*[F.when(F.col("doc_id") == doc, name) for name, (doc, _) in DIGEST_OF.items()])
    entries = digest_entries(roster, checkins, as_of).select(intent.alias("intent"), "place", "entry").unionByName(missing)
    lists = entries.groupBy("intent").agg(F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct("place", "entry"))).alias("listed"))
    headings = roster.sparkSession.createDataFrame(
        [(name, doc, heading, NOTHING) for name, (doc, heading) in DIGEST_OF.items()]
        + [("absent", None, "Absent today: %d", "Absent today: 0")], "intent string, doc_id string, heading string, none string")
    lines = F.filter(F.transform("listed", lambda x: x["entry"]), lambda line: F.trim(line) != "")
    heading = F.replace("heading", F.lit("%d"), F.col("n").cast("string"))
    listed = headings.join(lists, "intent", "left").select(
        "intent", "doc_id", F.when(F.col("n").isNull(), F.col("none")).otherwise(
            F.array_join(F.concat(F.array(heading), lines), "\n")).alias("answer"))
    ratio = att.attendance_digest(checkins, roster, as_of).select(
        F.lit("ratio").alias("intent"), F.lit("agg_attendance_ratio_today").alias("doc_id"),
        F.format_string("Attendance ratio today: %s%% (%d/%d present)", F.col("ratio").cast("string"), "present", "total").alias("answer"))
    return listed.unionByName(ratio)


def build_index(terms: DataFrame, roster: DataFrame, checkins: DataFrame, as_of) -> SearchIndex:
    """The index over ``terms`` of :func:`search_index`; profiles stand in the order of the roster, then come digests."""
    order = roster.select(F.col("emp_id").alias("doc_id"), F.col("position").alias("ord"))
    documents = terms.select("doc_id").distinct().join(order, "doc_id", "left").select(
        "doc_id", F.coalesce("ord", F.lit(2**62) + F.pmod(F.xxhash64("doc_id"), F.lit(2**20))).alias("ord"))
    return SearchIndex(build_postings(terms, documents, SEARCH_DEPTH), documents, digest_answers(roster, checkins, as_of))
