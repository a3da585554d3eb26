"""Stream sources and the stored state shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir
from ..sources import schemas
from ..sources.stores import latest_run, read_store


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: ``<name>.parquet``
    or any ``<name>*.parquet`` added later, with the declared raw schema."""
    reader = (spark.readStream.schema(schemas.RAW[name]).option("pathGlobFilter", f"{name}*.parquet"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _updates(spark: SparkSession, state: str) -> str:
    """Where the updates since the newest snapshot below ``state`` go."""
    return (latest_run(spark, state, "values") or f"{state}/start") + "/updates"


def write_updates(batch: DataFrame, batch_id: int, updates: str) -> None:
    """Write one micro-batch of updated rows into its own new folder.

    The rows carry ``batch_id``.  A batch replayed after a failure writes
    the same values again under another folder; readers keep one value per
    key and batch, so replays never double count and nothing is deleted.
    """
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.parquet(f"{updates}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"))


def latest_values(spark: SparkSession, state: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest value per key: the last snapshot, and the updates written since."""
    snapshot = latest_run(spark, state, "values")
    stored = spark.read.schema(schema).parquet(f"{snapshot}/values") if snapshot else spark.createDataFrame([], schema)
    updates = read_store(spark, f"{_updates(spark, state)}/batch-*",
                         T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    if updates is None:
        return stored
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = stored.withColumn("batch_id", F.lit(-1).cast("long")).unionByName(updates).groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def keep_current(updates: DataFrame, state: str, checkpoint: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Run a stream of updated rows over everything available; return the newest value per key.

    Updates are logged below ``state``.  At the end they are merged into a new
    snapshot, so reading never costs more than the keys and one run's updates,
    however many batches went before.  A run that fails leaves its updates for
    the next one to merge.
    """
    spark = updates.sparkSession
    log = _updates(spark, state)
    run_available(updates.writeStream.outputMode("update").foreachBatch(lambda df, n: write_updates(df, n, log)), checkpoint)
    if read_store(spark, f"{log}/batch-*", schema) is not None:
        latest_values(spark, state, keys, schema).write.parquet(f"{run_dir(state)}/values")
    return latest_values(spark, state, keys, schema)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
