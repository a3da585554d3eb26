"""Tracker jobs: keep an issue table current from exports, write payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import issues as issue_ops
from ..session import run_dir
from ..sources.stores import latest_run

#: The issue table is split into this many parts by key; an export rewrites only those it has issues of.
BUCKETS = 64
LISTING = "bucket int, path string"


def _current_parts(spark: SparkSession, store: str) -> dict[int, str]:
    """Where each part of the issue table was written last."""
    run = latest_run(spark, store, "listing")
    return {r.bucket: r.path for r in spark.read.schema(LISTING).parquet(f"{run}/listing").collect()} if run else {}


def upsert_issues(raw: DataFrame, store: str, base_url: str) -> DataFrame:
    """Merge an export into the issue table at ``store``; newer ``updated`` wins per key.

    The parts that the export touches are merged and written anew, the others
    stay as they are.  A listing of all parts is written last, so readers never
    see a half-written table and a failed run leaves the previous one intact.
    URLs are not stored but built from ``base_url``, so all follow a new address.
    """
    spark = raw.sparkSession
    bucket = F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int")
    incoming = issue_ops.flatten_issues(raw, base_url).drop("url")
    touched = [r[0] for r in raw.select(bucket).distinct().collect()]
    parts = _current_parts(spark, store)
    earlier = [parts[b] for b in touched if b in parts]
    if earlier:
        incoming = incoming.unionByName(spark.read.schema(incoming.schema).parquet(*earlier))
    run = run_dir(store)
    issue_ops.newest_versions(incoming).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{run}/issues")
    parts |= {b: f"{run}/issues/bucket={b}" for b in touched}
    spark.createDataFrame(list(parts.items()), LISTING).coalesce(1).write.parquet(f"{run}/listing")
    stored = spark.read.schema(incoming.schema).parquet(*parts.values()) if parts else spark.createDataFrame([], incoming.schema)
    return stored.withColumn("url", issue_ops.issue_url(base_url)).select(*issue_ops.ISSUE_COLUMNS)


def export_issue_payloads(tasks: DataFrame, out_dir: str, **params) -> DataFrame:
    """Write the payload table for delivery into a new run folder below
    ``out_dir`` and return it as written."""
    path = run_dir(out_dir)
    payloads = issue_ops.issue_payloads(tasks, **params)
    payloads.write.parquet(path)
    return tasks.sparkSession.read.parquet(path).select(*payloads.columns)
