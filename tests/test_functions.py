"""Column expressions: names, clock texts, rounding, labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from workpulse.functions import (availability_label, exact_mean, issue_priority, issue_status, r2, seconds_of_day, shown_time,
                                 status_class, title_words, work_mode_code)
from workpulse.operators.labels import file_label


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_title_words(spark):
    assert one(spark, title_words, "  o'neil mary-jane ") == "O'Neil Mary-Jane"
    assert one(spark, title_words, "ÉLISE   du-pont") == "Élise   Du-Pont"
    assert one(spark, title_words, None) is None
    assert one(spark, title_words, "   ") == ""


def test_seconds_of_day(spark):
    assert one(spark, seconds_of_day, "10:31 AM") == 10 * 3600 + 31 * 60
    assert one(spark, seconds_of_day, "12:05 am") == 5 * 60
    assert one(spark, seconds_of_day, "01:00 PM") == 13 * 3600
    assert one(spark, seconds_of_day, "10:30:00.5") == 10 * 3600 + 30 * 60 + 0.5
    assert one(spark, seconds_of_day, "2024-01-30T11:00:00.123456") == 11 * 3600 + 0.123456
    assert one(spark, seconds_of_day, "2024-01-15T10:22:31.000+0530") == 10 * 3600 + 22 * 60 + 31
    for bad in ("soon", "", "25:00:00", "13:10 PM", None):
        assert one(spark, seconds_of_day, bad) is None


def test_shown_time(spark):
    assert one(spark, shown_time, "2024-01-30T13:05:09") == "01:05 PM"
    assert one(spark, shown_time, "2024-01-30T00:15:00") == "12:15 AM"
    assert one(spark, shown_time, "09:00 AM") == "09:00 AM"
    assert one(spark, shown_time, None) == "N/A"


def test_status_class_keywords(spark):
    cases = {"Not Started": "in_progress", "Incomplete": "completed", "Closed": "completed",
             "Blocked": "pending", None: "pending", "ONGOING": "in_progress"}
    for value, want in cases.items():
        assert one(spark, status_class, value) == want


def test_round_half_even_on_scaled_double(spark):
    # 2.675 x 100 is exactly 267.5 in double precision, a tie that goes to the
    # even 268; rounding the decimal expansion of 2.675 would give 2.67 instead.
    assert one(spark, r2, 2.675, "double") == 2.68
    assert one(spark, r2, 0.125, "double") == 0.12
    assert one(spark, r2, 0.375, "double") == 0.38


def test_labels(spark):
    assert one(spark, availability_label, " Fully Busy ") == "🔴 Fully Busy"
    assert one(spark, availability_label, "fully busy") == "⚪ Unknown"
    assert one(spark, issue_status, "Testing") == "In Review"
    assert one(spark, issue_status, "Whatever") == "Whatever"
    assert one(spark, issue_priority, "Critical") == "Highest"
    assert one(spark, issue_priority, None) == "Medium"
    assert one(spark, file_label, "Zoë O'Brien / QA") == "Zo OBrien  QA"
    assert one(spark, file_label, "李雷") == "employee"


def test_impossible_dates_are_no_times(spark):
    df = spark.createDataFrame([("2024-02-30T09:00:00",), ("2024-02-29T09:00:00",)], "t string")
    rows = df.select(seconds_of_day("t").alias("s"), shown_time("t").alias("shown")).collect()
    assert [tuple(r) for r in rows] == [(None, "2024-02-30T09:00:00"), (32400.0, "09:00 AM")]


def test_mean_of_any_scores_in_any_order(spark):
    cases = {(50.01499999,): 50.01499999, (1e17, 3.0): 5e16, (float("nan"), None, 2.0): 2.0, (0.1, 0.2, 0.6): 0.3, (None,): None,
             (85.125, 85.135): 85.13, (-4.5, 9999.99999): 4997.749995, (1e300,): 1e300}
    for values, mean in cases.items():
        for ordered in (values, values[::-1]):
            got = spark.createDataFrame([(v,) for v in ordered], "v double").repartition(3).agg(exact_mean("v").alias("m")).first().m
            assert got == mean, values


def test_form_choices(spark):
    choices = ["Work from Home", "Work in Office", "On Leave", "work from home", "", None]
    rows = spark.createDataFrame([(c,) for c in choices], "c string").select(work_mode_code("c").alias("s")).collect()
    assert [r.s for r in rows] == ["WFH", "WFO", "On Leave", "No Status", "No Status", "No Status"]
