"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts the lineage: whatever reads the table later neither repeats the
    work nor depends on the executors that did it.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
