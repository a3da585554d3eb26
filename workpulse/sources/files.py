"""Readers for file formats the application exchanges: the check-in CSV log,
the roster JSON object and exported tracker issues as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas
from .clean import DEMO_IDS

# The check-in log's header row, in file order.
CHECKIN_CSV_COLUMNS = ["emp_id", "status", "timestamp", "check_in_time", "notes"]

_ROSTER_ENTRY = T.MapType(T.StringType(), T.StructType([
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("department", T.StringType()), T.StructField("role", T.StringType())]))


def read_checkin_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw check-ins from CSV logs with a header row.

    Quoted notes may hold commas, quotes and line breaks (multi-line
    records).  The line number is the record's place in its file; files are
    numbered by name so the order is stable.  A missing notes field is ''.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CHECKIN_CSV_COLUMNS])
    from ..operators.ranking import positions
    # Multi-line CSV files are not split, so within a file the id follows record order.
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos")))
    ordered = positions(rows, [], [F.col("_file"), F.col("_pos")], name="line_no") \
        .withColumn("line_no", F.col("line_no").cast("long"))
    return ordered.select(
        "line_no", "emp_id", "status",
        F.try_to_timestamp(F.col("timestamp")).cast("timestamp_ntz").alias("ts"),
        F.when(F.col("check_in_time") != F.lit(""), F.col("check_in_time")).alias("check_in_time"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"))


def read_roster_json(spark: SparkSession, path: str) -> DataFrame:
    """Roster rows from JSON files holding one object keyed by employee ID.

    Entry order in the file is the roster position; demo accounts are
    dropped and password hashes are never parsed.  A malformed file gives
    no rows.
    """
    text = spark.read.option("wholetext", True).text(path)
    parsed = text.select(F.from_json("value", _ROSTER_ENTRY, {"mode": "PERMISSIVE"}).alias("m"))
    exploded = parsed.select(F.posexplode(F.map_entries("m")).alias("position", "e"))
    return (exploded.select(F.upper(F.col("e.key")).alias("emp_id"), F.col("e.value.name").alias("name"),
                            F.col("e.value.email").alias("email"), F.col("e.value.department").alias("department"),
                            F.col("e.value.role").alias("role"), F.col("position").cast("long"))
            .where(~F.col("emp_id").isin(*DEMO_IDS)))


def read_issue_json(spark: SparkSession, path: str) -> DataFrame:
    """Exported tracker issues (JSON lines) in the raw tracker_issues shape."""
    return spark.read.schema(schemas.RAW_TRACKER_ISSUES).json(path)
