"""The daily reminder run: on an enabled weekday, find who has not reported
and write the outbox table another system delivers from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import compliance

# Monday = 0; reminders go out Monday to Saturday unless configured otherwise.
DEFAULT_WEEKDAYS = (0, 1, 2, 3, 4, 5)


def daily_reminder_run(tasks: DataFrame, contact_lists: DataFrame, as_of, out_dir: str | None = None,
                       weekdays=DEFAULT_WEEKDAYS, channels=("email",),
                       admin_address: str = "admin@corp.example") -> DataFrame:
    """Outbox rows for ``as_of``, or none when its weekday is disabled.

    When ``out_dir`` is given the outbox, with subject and body text, is
    written for delivery into a new run folder below it.
    """
    day = dt.date.fromisoformat(str(as_of))
    spark = tasks.sparkSession
    if day.weekday() not in set(weekdays):
        return spark.createDataFrame([], compliance.OUTBOX_SCHEMA)
    directory = compliance.contact_directory(contact_lists)
    missing = compliance.missing_by_email(directory, tasks, day)
    outbox = compliance.reminder_outbox(missing, directory, day, channels, admin_address)
    if out_dir is not None:
        from ..session import run_dir
        path = run_dir(out_dir)
        count = missing.agg(F.count(F.lit(1)).alias("missing_count"))
        compliance.with_message_bodies(outbox, count).write.parquet(path)
        return spark.read.parquet(path).select(*outbox.columns)
    return outbox
