"""Finding out which employee filed an uploaded report row."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import strip_ws
from .uploads import canonical_header


def name_words(name: Column) -> Column:
    """A name's words without case and accents, sorted: equal for all ways to type it; NULL without any."""
    def apart(text: pd.Series) -> pd.Series:
        """Letters apart from their accents; Spark has no function for this."""
        return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    plain = F.lower(F.regexp_replace(F.pandas_udf(apart, StringType())(name), r"\p{M}+", ""))
    words = F.filter(F.split(plain, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    return F.nullif(F.array_join(F.array_sort(words), " "), F.lit(""))


def match_uploads_to_staff(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """(upload_id, row_no, emp_id, via) for the rows of files that name employees.

    ``via`` is 'id' if the row's ID is on the roster; else the name decides:
    'name' if one employee has it, 'ambiguous' if several, 'unknown' if none.
    ``rows`` comes from land_csv_uploads (upload_id, row_no, headers, cells).
    """
    def place(field: str) -> Column:
        return F.array_position(F.transform("headers", canonical_header), field).cast("int")

    def cell(field: str) -> Column:
        return F.when(F.col(f"{field}_at") > 0, F.get("cells", F.col(f"{field}_at") - 1))

    placed = rows.withColumns({"name_at": F.coalesce(place("name"), F.lit(0)), "id_at": F.coalesce(place("emp_id"), F.lit(0))})
    filed = placed.where("name_at > 0 or id_at > 0").select(
        "upload_id", "row_no", F.nullif(F.upper(strip_ws(cell("id"))), F.lit("")).alias("id"), cell("name").alias("typed"))
    ids = roster.groupBy(F.upper("emp_id").alias("id")).agg(F.min_by("emp_id", "position").alias("by_id"))
    names = (roster.select(name_words(F.col("name")).alias("key"), "emp_id").where("key is not null")
             .groupBy("key").agg(F.min("emp_id").alias("by_name"), F.count(F.lit(1)).alias("people")))
    # Names repeat from row to row, so each spelling is worked out once.
    spellings = filed.select("typed").where("typed is not null").distinct().select("typed", name_words(F.col("typed")).alias("key")).join(
        names, "key").select("typed", "by_name", "people")
    found = filed.join(ids, "id", "left").join(spellings, "typed", "left")
    via = (F.when(F.col("by_id").isNotNull(), "id").when(F.col("people") == 1, "name")
           .when(F.col("people") > 1, "ambiguous").otherwise("unknown"))
    return found.select("upload_id", "row_no", F.coalesce("by_id", F.when(F.col("people") == 1, F.col("by_name"))).alias("emp_id"),
                        via.alias("via"))
