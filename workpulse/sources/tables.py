"""Reading the raw tables of a folder with declared schemas.

A declared schema skips inference and, for the roster, keeps the password
hash out of the scan's ReadSchema altogether.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def files_version(spark: SparkSession, folder: str, *names: str) -> str:
    """A short text that changes whenever a file of the given tables is added, removed or rewritten.

    Only the files' paths, sizes and times are read.
    """
    files = spark.read.format("binaryFile").load([table_path(folder, name) for name in names])
    seen = files.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()
    return f"{seen[0]}-{seen[1] & 2**64 - 1:016x}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task, which would
    then clean and pre-aggregate every row alone.  Only the partition count
    is checked (file metadata, no job); large tables already have enough
    splits and are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_raw(spark: SparkSession, folder: str, name: str, spread_scan: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema.

    Jobs that write whole rows pass ``spread_scan=False``: spreading would
    shuffle every column, where their own write already distributes rows.
    """
    df = spark.read.schema(schemas.RAW[name]).parquet(table_path(folder, name))
    return spread(df) if spread_scan else df


class Tables:
    """Lazy access to the raw and cleaned tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, spread_scan: bool = True):
        self.spark = spark
        self.folder = folder
        self.spread_scan = spread_scan

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.spread_scan)

    def tasks(self) -> DataFrame:
        from .clean import clean_tasks
        return clean_tasks(self.raw("tasks"))

    def checkins(self) -> DataFrame:
        from .clean import clean_checkins
        return clean_checkins(self.raw("checkins"))

    def roster(self) -> DataFrame:
        from .clean import load_roster
        return load_roster(self.raw("staff"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return self.raw(name)
        raise AttributeError(name)
