"""File exports: any result as CSV, and one CSV per employee."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from ..functions import availability_label
from ..operators.labels import employee_file_labels
from ..session import shared_dir
from ..sources.stores import local_path

#: Every cell is quoted, quotes are doubled, outer spaces stay and times keep their microseconds.
CSV_FORM = {"quoteAll": "true", "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """A writer of CSV with a header that any CSV reader takes back to the same texts."""
    return df.write.format("csv").option("header", True).options(**CSV_FORM)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to the new folder ``path``; return its rows."""
    csv_writer(df).save(path)
    return df


def _files_of(folder: str, header: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes one file per employee from rows that are a ``file_label`` or, after it, a ``line`` of its file.

    A file gets its name when it is whole, so a task that is tried again leaves no part of one.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished, file, place = f".unfinished-{TaskContext.get().taskAttemptId()}", None, ""

        def finish() -> None:
            if file is not None:
                file.close()
                os.replace(os.path.join(place, unfinished), os.path.join(place, "tasks.csv"))

        for batch in batches:
            for label, line in zip(batch["file_label"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if label is not None:
                    finish()
                    place = os.path.join(folder, f"file_label={label}")
                    os.makedirs(place, exist_ok=True)
                    file, line = open(os.path.join(place, unfinished), "wb"), header
                file.write(line + b"\n")
        finish()
        yield from ()

    return write


def export_employee_files(tasks: DataFrame, out_dir: str) -> DataFrame:
    """One CSV with header per employee name, under the new folder ``out_dir``/file_label=<label>/.

    Distinct names never share a label.  The labels are settled once and kept
    in the shared folder, so writing reads the tasks once more and no oftener.

    On a mounted folder the tasks write the files themselves: Spark's writer
    starts several programs for each file there, just to set its permissions,
    which takes longer than writing it.
    """
    spark = tasks.sparkSession
    shared_dir(spark)
    labels = employee_file_labels(tasks).checkpoint()
    rows = tasks.where(F.col("name").isNotNull()).withColumn("availability", availability_label("availability"))
    columns = ["name", *[c for c in rows.columns if c != "name"]]
    folder = local_path(spark, out_dir)
    if folder is None:
        rows = rows.join(labels.select("name", "file_label"), "name")
        csv_writer(rows.repartition("file_label").sortWithinPartitions("file_label", "seq")).partitionBy("file_label").save(out_dir)
    else:
        os.makedirs(folder)
        # Each name's label goes ahead of its tasks, so they meet without a join.
        lines = rows.select("name", "seq", F.lit(None).cast("string").alias("file_label"),
                            F.to_csv(F.struct(*columns), CSV_FORM).cast("binary").alias("line"))
        ahead = labels.select("name", F.lit(None).cast("long").alias("seq"), "file_label", F.lit(None).cast("binary").alias("line"))
        header = ",".join(f'"{c}"' for c in columns).encode()
        (lines.unionByName(ahead).repartition("name").sortWithinPartitions("name", F.desc_nulls_last("file_label"), "seq")
         .select("file_label", "line").mapInArrow(_files_of(folder, header), "file_label string").count())
        open(os.path.join(folder, "_SUCCESS"), "x").close()
    return labels.select("name", "file_label", "rows")
