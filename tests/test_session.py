"""Session helpers and store partition filters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from workpulse.session import cluster_settings, job_dir, run_dir, shared_dir
from workpulse.sources import schemas
from workpulse.sources.stores import append_new, read_store, touched_partitions


def test_cluster_settings_clamp_shuffle_partitions():
    big = cluster_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 80000
    small = cluster_settings(2**30, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_shared_folders(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    assert job_dir(spark, "x", "y").startswith(os.path.join(base, "workpulse"))
    first, second = run_dir("/data/out"), run_dir("/data/out")
    assert first != second and first.startswith("/data/out/run-")


def test_touched_partitions_include_null_dates(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "2024-01-01"), (2, None), (3, "2024-01-02")], "seq long, d string").select(
        "seq", F.to_date("d").alias("report_date"))
    schema = schemas.TASKS
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    store = os.path.join(scratch, "store")
    append_new(full, store, schema, "seq", "report_date")
    existing = read_store(spark, store, schema)
    batch = full.where(F.col("seq") == 2)
    assert [r.seq for r in touched_partitions(batch, "report_date", existing).collect()] == [2]
    batch = full.where(F.col("seq") == 3)
    assert [r.seq for r in touched_partitions(batch, "report_date", existing).collect()] == [3]
    assert append_new(full, store, schema, "seq", "report_date").count() == 3
