"""The employee summary kept current while task rows stream in.

The stream keeps, per trimmed name, counts, the parts of the mean score
and the latest date; every micro-batch logs the updated names, and the
summary is the newest logged row per name with rates and means derived.
Restarts resume from the checkpoint; replayed batches overwrite their own
log entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import mean_of_parts, mean_parts, percent, r2, trimmed_name
from ..sources import clean_tasks
from .common import keep_current

STATE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("total", T.LongType()),
    T.StructField("completed", T.LongType()), T.StructField("scores", T.StructType([
        T.StructField("whole", T.LongType()), T.StructField("rest", T.LongType()),
        T.StructField("large", T.DoubleType()), T.StructField("scored", T.LongType())])),
    T.StructField("last_date", T.DateType())])


def summary_updates(raw_stream: DataFrame) -> DataFrame:
    named = clean_tasks(raw_stream).withColumn("name", trimmed_name("name")).where(F.col("name").isNotNull())
    return named.groupBy("name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        mean_parts("performance").alias("scores"),
        F.max("report_date").alias("last_date"))


def summary_view(state: DataFrame) -> DataFrame:
    return state.select(
        "name", "total", "completed", (F.col("total") - F.col("completed")).alias("pending"),
        percent(F.col("completed"), F.col("total"), 2).alias("completion_rate"),
        r2(mean_of_parts(F.col("scores"))).alias("mean_performance"), "last_date")


def stream_employee_summary(raw_stream: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Run the summary stream over everything available; return the summary."""
    return summary_view(keep_current(summary_updates(raw_stream), state, checkpoint, ["name"], STATE))
