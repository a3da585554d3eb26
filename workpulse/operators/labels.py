"""Export keys: file labels per employee name and sheet-safe dashboard labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip_ws
from .tasks import summary_with_first_seq

SHEET_LIMIT = 31
SHEET_SUFFIX = " Dashboard"


def give_labels(names: DataFrame, rivals: Column, first: Callable[[str], str], numbered: Callable[[str, int], str]) -> DataFrame:
    """``names`` with a unique ``label``, given out in the order of ``first_seq``.

    A name gets ``first(base)`` or, if an earlier name has that, the first free
    ``numbered(base, k)`` from k = 2 on.  Only names with equal ``rivals`` can
    compete for a label.  They meet in one task, which goes over them once and
    keeps nothing but their labels.
    """
    columns = names.columns

    def give(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, taken, full = None, set(), {}
        for frame in frames:
            labels = []
            for group, base in zip(frame["rivals"], frame["base"], strict=True):
                if group != current:
                    current, taken, full = group, set(), {}
                label, digits = first(base), 1
                while label in taken:
                    # Names whose numbered labels start alike share the count, so no number is tried twice.
                    start = numbered(base, 10 ** (digits - 1))
                    k = full.get(start, max(2, 10 ** (digits - 1)))
                    while k < 10**digits and numbered(base, k) in taken:
                        k += 1
                    full[start] = k
                    label, digits = numbered(base, k), digits + 1
                taken.add(label)
                labels.append(label)
            yield frame[columns].assign(label=labels)

    schema = ", ".join(f"{c} {t}" for c, t in names.dtypes)
    return (names.withColumn("rivals", rivals).repartition("rivals").sortWithinPartitions("rivals", "first_seq")
            .mapInPandas(give, f"{schema}, label string"))


def file_label(name: Column) -> Column:
    """Keep ASCII letters, digits, '_', '-' and space; trim; 'employee' if empty."""
    kept = F.trim(F.regexp_replace(name, r"[^A-Za-z0-9_\- ]", ""))
    return F.when(kept == F.lit(""), F.lit("employee")).otherwise(kept)


def employee_file_labels(tasks: DataFrame) -> DataFrame:
    """(name, file_label, rows) per exact non-NULL name; colliding labels get
    ' 2', ' 3', ... in order of each name's first seq, and a numbered label
    equal to another name's label moves on to the next number."""
    per_name = (tasks.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("rows"))
                .withColumn("base", file_label(F.col("name"))))
    rivals = F.regexp_replace("base", r"( [0-9]+)+$", "")
    labels = give_labels(per_name, rivals, lambda base: base, lambda base, k: f"{base} {k}")
    return labels.select("name", F.col("label").alias("file_label"), "rows")


def sheet_base(name: Column) -> Column:
    """\\ / * ? : [ ] become '_', outer white space goes, 'Unnamed' if empty,
    at most 31 characters."""
    replaced = strip_ws(F.regexp_replace(name, r"[\\/*?:\[\]]", "_"))
    return F.substring(F.when(replaced == F.lit(""), F.lit("Unnamed")).otherwise(replaced), 1, SHEET_LIMIT)


def unique_export_labels(tasks: DataFrame) -> DataFrame:
    """A unique label of at most 31 characters ending in ' Dashboard' for
    every employee_summary name.

    Names are taken in order of their first seq.  A name gets its base cut to
    21 characters and ' Dashboard' or, if that is taken, the first free of its
    numbered labels, which cut the base further to make room for ' 2', ' 3', ...
    """
    names = summary_with_first_seq(tasks).select("name", "first_seq").withColumn("base", sheet_base(F.col("name")))
    room = SHEET_LIMIT - len(SHEET_SUFFIX)
    rivals = F.substring("base", 1, room - len(" 99999999"))
    return give_labels(names, rivals, lambda base: base[:room] + SHEET_SUFFIX,
                       lambda base, k: f"{base[:room - len(f' {k}')]} {k}{SHEET_SUFFIX}").select("name", "label")
