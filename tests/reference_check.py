"""Compare a Spark result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["tasks", "checkins", "staff", "contact_lists", "upload_files", "upload_rows",
          "tracker_issues", "issue_transitions", "transition_requests", "chat_log", "sync_results", "checkin_forms"]


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    """Same columns and the same multiset of rows (floats to 6 decimals)."""
    cols, duck_rows = duck_result(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    spark_rows = sorted(rows_of(df), key=_key)
    duck_rows = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, (a, b)
