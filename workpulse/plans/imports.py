"""Import job for uploaded report files: reject unusable files, write the
accepted rows with backfilled scores as a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ..operators import uploads


def import_uploaded_reports(files: DataFrame, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``rejects`` (file_id, reason) and ``rows`` into a new run folder
    below ``out_dir``; return the accepted rows as written."""
    from ..session import run_dir
    spark = files.sparkSession
    run = run_dir(out_dir)
    uploads.upload_rejects(files, rows).write.parquet(os.path.join(run, "rejects"))
    accepted = uploads.import_rows(files, rows)
    accepted.write.parquet(os.path.join(run, "rows"))
    return spark.read.parquet(os.path.join(run, "rows")).select(*accepted.columns)
