"""CSV files held as text or bytes in a table column, read into rows.

Records and cells are cut by column expressions.  Cells in double quotes may
hold commas, line breaks and doubled quotes; backslashes are ordinary.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip_ws
from ..session import shared_dir

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
CELL = rf"(?:{QUOTED}[^,\n]*+|[^,\n]*+)"
RECORD = rf"{CELL}(?:,{CELL})*+"
#: A date-time with an optional fraction and offset; the first group is the clock time as written.
WRITTEN_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?\z"


def _unquoted(cell: Column) -> Column:
    inner = F.regexp_extract(cell, f"^({QUOTED})", 1)
    body = F.replace(inner.substr(F.lit(2), F.length(inner) - 2), F.lit('""'), F.lit('"'))
    return F.when(inner == "", cell).otherwise(F.concat(body, cell.substr(F.length(inner) + 1, F.length(cell))))


def csv_records(text: Column) -> Column:
    """The records of a CSV text, each an array of cells; empty lines are skipped."""
    lines = F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.transform(F.filter(lines, lambda r: r != ""), lambda r: F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(f",({CELL})"), F.lit(1)), _unquoted))


def parse_checkin_logs(logs: DataFrame) -> DataFrame:
    """Clean check-ins from ``logs`` (log_id, content), numbered within each log.

    A time that can't be read gives NULL and the row stays; an offset is
    dropped, so the clock time is the one written.
    """
    records = logs.select("log_id", F.posexplode(csv_records(F.col("content"))).alias("line_no", "cells")).where("line_no > 0")

    def cell(place: int) -> Column:
        return F.coalesce(F.get("cells", F.lit(place)), F.lit(""))

    written = F.regexp_extract(cell(2), WRITTEN_TIME, 1)
    return records.select(
        "log_id", F.col("line_no").cast("long").alias("line_no"), F.upper(strip_ws(cell(0))).alias("emp_id"),
        strip_ws(cell(1)).alias("status"), written.try_cast("timestamp_ntz").alias("ts"),
        F.when(strip_ws(cell(3)) != "", cell(3)).alias("check_in_time"), cell(4).alias("notes"),
    ).select("log_id", "line_no", "emp_id", "status", "ts", F.to_date("ts").alias("day"), "check_in_time", "notes")


def decoded(content: Column) -> Column:
    """Bytes as text: UTF-8 where valid, without its byte-order mark, else Latin-1."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), F.regexp_replace(text, "^\ufeff", "")).otherwise(F.decode(content, "ISO-8859-1"))


def land_csv_uploads(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Write the uploads' records and the rejected files below the new folder ``out_dir``; return the records.

    A file without data records, or with a record longer than its header, is
    rejected whole.  Missing and empty cells are NULL.
    """
    spark = uploads.sparkSession
    shared_dir(spark)
    # Rows and rejects both read the parsed records many times over.
    parsed = uploads.select("upload_id", csv_records(decoded(F.col("content"))).alias("records")).checkpoint()
    files = parsed.select(
        "upload_id", F.get("records", F.lit(0)).alias("headers"), F.slice("records", 2, F.greatest(F.size("records"), F.lit(1))).alias("data"))
    reason = (F.when(F.coalesce(F.size("data"), F.lit(0)) < 1, "no data records")
              .when(F.exists("data", lambda r: F.size(r) > F.size("headers")), "a record is longer than the header"))
    checked = files.withColumn("reason", reason)
    checked.where("reason is not null").select("upload_id", "reason").write.parquet(os.path.join(out_dir, "rejects"))
    rows = checked.where("reason is null").select(
        "upload_id", "headers", F.posexplode("data").alias("place", "record"))
    cells = F.transform("headers", lambda _, i: F.nullif(F.get("record", i), F.lit("")))
    rows.select("upload_id", (F.col("place") + 1).cast("long").alias("row_no"), "headers", cells.alias("cells")) \
        .write.parquet(os.path.join(out_dir, "rows"))
    return spark.read.parquet(os.path.join(out_dir, "rows"))
