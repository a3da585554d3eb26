"""Publishing the dashboard tables and the search index, each as a whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tasks as task_ops
from ..operators.postings import Postings, SearchIndex
from ..operators.search_index import build_index, search_index
from ..session import run_dir, shared_dir
from ..sources.stores import gathered, latest_run

LISTING = "table string, path string, rows bigint"
#: Tables to which every run adds a folder, each partitioned by day.
GROWING = {
    "history": "seq long, name string, performance double, report_date date",
    "task_parts": "name string, availability string, total long, completed long, "
                  "scores struct<whole: long, rest: long, large: double, scored: long>, effort double, "
                  "first_seq long, last_seq long, report_date date",
}


def _counted(spark: SparkSession, name: str, path: str) -> DataFrame:
    return _read_paths(spark, name, [path]).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, part: str = "",
                   stored: DataFrame | None = None) -> DataFrame:
    """Write ``tables`` into a new run folder below ``out_dir``, and their listing last.

    Tables with a column ``part`` are partitioned by it.  ``stored`` lists what
    is written already and belongs to this run as well.

    :func:`read_dashboard` takes the newest run that has its listing, so a
    half-written run never replaces the one before.
    Returns that listing: (table, path, rows)."""
    run = run_dir(out_dir)
    listing = stored
    for name, df in tables.items():
        path = os.path.join(run, name)
        if part in df.columns:
            gathered(df, part).write.partitionBy(part).parquet(path)
        else:
            df.write.parquet(path)
        counted = _counted(spark, name, path)
        listing = counted if listing is None else listing.unionByName(counted)
    listing.write.parquet(os.path.join(run, "listing"))
    return spark.read.schema(LISTING).parquet(os.path.join(run, "listing"))


def publish_dashboards(tasks: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Publish summary, ranking, weekly, weekly-total and per-employee history tables together.

    Tasks only arrive, with growing ``seq``.  So each run adds the history and
    the daily parts of the tasks since the last complete run, and derives the
    other tables from all parts, of which there are far fewer than tasks.  What
    a run that failed had added is listed nowhere; the next run adds it again.
    :func:`employee_history` reads one employee's history.
    """
    spark = tasks.sparkSession
    before = _newest_listing(spark, out_dir).where(F.col("table").isin(*GROWING))
    known = [tuple(r) for r in before.collect()]
    last = _read_listed(spark, "task_parts", known).agg(F.max("last_seq")).first()[0] if known else None
    new = (tasks if last is None else tasks.where(F.col("seq") > last)).select(
        "seq", "report_date", "name", "status", "performance", "effort_hours", "availability").persist()
    if not known or not new.isEmpty():
        run = os.path.basename(run_dir(out_dir))
        for name, rows in {"history": task_ops.named_scores(new), "task_parts": task_ops.task_parts(new)}.items():
            path = os.path.join(out_dir, name, f"added={run}")
            (gathered(rows, "report_date").sortWithinPartitions("report_date", "name")
             .write.partitionBy("report_date").parquet(path))
            known.append(tuple(_counted(spark, name, path).first()))
    new.unpersist()
    parts = _read_listed(spark, "task_parts", known)
    summary = task_ops.summary_from_parts(parts).persist()
    listing = publish_tables(spark, {
        "summary": summary.select(*task_ops.SUMMARY_COLUMNS),
        "ranking": task_ops.rank_summary(summary),
        "weekly": task_ops.weekly_from_parts(parts, summary.select("name"), as_of),
        "weekly_totals": task_ops.totals_from_parts(parts, as_of),
    }, out_dir, stored=spark.createDataFrame(known, LISTING))
    summary.unpersist()
    return listing


def employee_history(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The published tasks of one employee in date order, with their positions."""
    return task_ops.task_history(read_dashboard(spark, out_dir, "history").where(F.col("name") == name))


def rebuild_search_index(roster: DataFrame, tasks: DataFrame, checkins: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Replace the search index below ``out_dir`` as a whole; returns the terms of the new one."""
    spark = roster.sparkSession
    shared_dir(spark)
    terms = search_index(roster, tasks, checkins, as_of).checkpoint()
    index = build_index(terms, roster, checkins, as_of)
    publish_tables(spark, {"search_index": terms, **index.postings._asdict(), "documents": index.documents,
                           "answers": index.answers}, out_dir, "bucket")
    return read_dashboard(spark, out_dir, "search_index")


def read_search_index(spark: SparkSession, out_dir: str) -> SearchIndex:
    """The index that :func:`rebuild_search_index` wrote last; its postings are partitioned by term."""
    tables = {name: read_dashboard(spark, out_dir, name) for name in (*Postings._fields, "documents", "answers")}
    return SearchIndex(Postings(*[tables[name] for name in Postings._fields]), tables["documents"], tables["answers"])


def _newest_listing(spark: SparkSession, out_dir: str, table: str = "summary") -> DataFrame:
    """The listing of the newest complete run below ``out_dir`` that has ``table``; empty if there is none."""
    run = latest_run(spark, out_dir, "listing")
    if run is None:
        return spark.createDataFrame([], LISTING)
    listings = spark.read.schema(LISTING).parquet(os.path.join(out_dir, "run-*", "listing")).withColumn(
        "run", F.regexp_extract("_metadata.file_path", "/(run-[^/]+)/listing/", 1))
    newest = listings.where(F.col("table") == table).agg(F.max("run")).first()[0]
    return listings.where(F.col("run") == newest).drop("run")


def _read_paths(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    if table not in GROWING:
        return spark.read.parquet(*paths)
    rows = spark.read.schema(GROWING[table]).option("basePath", os.path.dirname(paths[0])).parquet(*paths)
    return rows.drop("added")


def _read_listed(spark: SparkSession, table: str, listing: list[tuple]) -> DataFrame:
    return _read_paths(spark, table, [path for name, path, _ in listing if name == table])


def read_dashboard(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """``table`` as the newest complete run below ``out_dir`` published it."""
    listing = [tuple(r) for r in _newest_listing(spark, out_dir, table).where(F.col("table") == table).collect()]
    if not listing:
        raise ValueError(f"no complete run has a table {table}")
    return _read_listed(spark, table, listing)
