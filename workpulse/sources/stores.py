"""Append-only stores partitioned by date, idempotent by a row key.

An append first anti-joins the incoming rows with the keys already stored,
so rerunning an ingestion (or replaying a failed one) never stores a row
twice, not even when it comes back with another date.  Of the store only the
key column is read for that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Into so many partitions at most, a task shuffles each row straight to its file
#: (``spark.shuffle.sort.bypassMergeThreshold``); into more, it collects them in memory first and spills.
UNSORTED_PARTITIONS = 200


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The store at ``path`` with its declared schema, or None if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_run(spark: SparkSession, base: str, table: str) -> str | None:
    """The newest run folder below ``base`` that holds a completely written ``table``.

    Run folders come from :func:`workpulse.session.run_dir`, so their names sort by time.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(path(f"{base}/run-*/{table}/_SUCCESS")) or []
    names = sorted(str(found.getPath().getParent().getParent().getName()) for found in done)
    return f"{base}/{names[-1]}" if names else None


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as Python's file functions take it, or None if it is not on a mounted file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touched_partitions(rows: DataFrame, partition: str, existing: DataFrame) -> DataFrame:
    """``existing`` restricted to the partition values present in ``rows``."""
    values = [r[0] for r in rows.select(partition).distinct().collect()]
    present = [v for v in values if v is not None]
    cond = F.col(partition).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(partition).isNull()
    return existing.where(cond)


def gathered(rows: DataFrame, partition: str) -> DataFrame:
    """``rows`` with those of a partition value together, for a write by that column.

    Spark sizes the writers by the rows of each partition value: a large day
    is split over several, small days share one.
    """
    number = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), UNSORTED_PARTITIONS)
    return rows.hint("rebalance", number, partition)


def append_new(rows: DataFrame, path: str, schema: T.StructType, key: str, partition: str) -> DataFrame:
    """Append rows whose ``key`` is not stored yet; return the whole store."""
    spark = rows.sparkSession
    existing = read_store(spark, path, schema)
    new = rows
    if existing is not None:
        new = rows.join(existing.select(key), key, "left_anti").select(*rows.columns)
    gathered(new, partition).write.mode("append").partitionBy(partition).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
