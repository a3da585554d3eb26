"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every workpulse job expects: UTC wall clock (check-in times are
# naive server time), ANSI arithmetic, adaptive execution for runtime join
# choice, partition coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a cluster reading ``input_bytes`` with ``cores`` task slots.

    Scans split at ``partition_bytes``.  Shuffles carry far less than the
    input (columns are pruned and aggregates combine map-side), so the
    initial shuffle partition count assumes a quarter of the input per
    shuffle, clamped to three to ten waves of tasks: enough to keep
    partitions near ``partition_bytes``, few enough to keep shuffle
    metadata (mappers x reducers) small.  Adaptive execution coalesces what
    turns out smaller and splits skewed partitions; joins broadcast a side
    only below the measured threshold.
    """
    shuffle = min(max(3 * cores, -(-input_bytes // (4 * partition_bytes))), 10 * cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(master: str = "local[*]", app_name: str = "workpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    Stores, checkpoints and stream progress of the ready-made jobs live below
    it.  When the setting is absent on a local session a private folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.conf.get("spark.master", "")
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="workpulse-")
        spark.conf.set("spark.checkpoint.dir", path)
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below :func:`shared_dir` for one job's outputs."""
    return os.path.join(shared_dir(spark), "workpulse", *parts)


def run_dir(base: str) -> str:
    """A new folder name below ``base`` for one run's outputs (sortable by time).

    Jobs write into a new run folder instead of overwriting, so no earlier
    output is ever deleted and readers take the newest complete run.
    """
    import time
    return os.path.join(base, f"run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below :func:`job_dir` (one per run)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
