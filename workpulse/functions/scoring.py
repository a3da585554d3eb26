"""Task classification and scoring rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import r2
from .text import strip_ws

# Status keywords, tested in this order on the lower-cased status text.
COMPLETED_WORDS = ("complet", "done", "finish", "closed")
IN_PROGRESS_WORDS = ("progress", "ongoing", "working", "active", "started")

# Score base by trimmed, case-insensitive priority; anything else scores 50.
PRIORITY_BASE = {"critical": 100.0, "high": 75.0, "medium": 50.0, "low": 25.0}
DEFAULT_PRIORITY_BASE = 50.0

# Multipliers by status class for a single task's score.
TASK_MULTIPLIER = {"completed": 1.0, "in_progress": 0.65, "pending": 0.30}

# Multipliers by status class for an employee's weighted completion score.
WEIGHTED_MULTIPLIER = {"completed": 1.0, "in_progress": 0.5, "pending": 0.3}
WEIGHTED_FLOOR = 30.0

# Weight of a task in a daily report's score, by exact priority text.
REPORT_WEIGHT = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}
DEFAULT_REPORT_WEIGHT = 1
REPORT_CAP = 100.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _any_contains(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def status_class(status: Column | str, completed_words=COMPLETED_WORDS,
                 in_progress_words=IN_PROGRESS_WORDS) -> Column:
    """'completed', 'in_progress' or 'pending' by keyword, in that order.

    'Not Started' contains 'started' and so counts as in progress;
    'Incomplete' contains 'complet' and counts as completed.
    """
    text = F.lower(F.coalesce(_c(status), F.lit("")))
    return (F.when(_any_contains(text, completed_words), F.lit("completed"))
            .when(_any_contains(text, in_progress_words), F.lit("in_progress"))
            .otherwise(F.lit("pending")))


def _lookup(key: Column, mapping: dict, default) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def priority_base(priority: Column | str) -> Column:
    """Score base of a priority, trimmed and case-insensitive."""
    return _lookup(F.lower(strip_ws(_c(priority))), PRIORITY_BASE, DEFAULT_PRIORITY_BASE)


def class_multiplier(cls: Column, table: dict) -> Column:
    return _lookup(cls, table, table["pending"])


def task_score(priority: Column | str, status: Column | str) -> Column:
    """``base x multiplier`` rounded to 2 decimals."""
    return r2(priority_base(priority) * class_multiplier(status_class(status), TASK_MULTIPLIER))


def report_weight(priority: Column | str) -> Column:
    """Weight of a task in its report: exact-case Low 1 ... Critical 4, else 1."""
    return _lookup(_c(priority), REPORT_WEIGHT, DEFAULT_REPORT_WEIGHT).cast("bigint")


def performance_tier(x: Column | str) -> Column:
    """Tier of an imported mean score."""
    x = _c(x)
    return (F.when(x.isNull(), F.lit("N/A")).when(x >= 90, F.lit("Excellent"))
            .when(x >= 70, F.lit("Good")).when(x >= 50, F.lit("Average"))
            .otherwise(F.lit("Needs Improvement")))


def performance_rating(x: Column | str) -> Column:
    """Rating band of a mean task score."""
    x = _c(x)
    return (F.when(x >= 80, F.lit("Excellent")).when(x >= 60, F.lit("Good"))
            .when(x >= 40, F.lit("Fair")).otherwise(F.lit("Needs Improvement")))


def derived_scores(mean: Column | str) -> dict[str, Column]:
    """Productivity, quality and efficiency from a (rounded) mean score."""
    from .numeric import r1
    mean = _c(mean)
    return {
        "productivity": r1(mean),
        "quality": r1(F.when(mean.isNotNull(), F.least(mean * F.lit(1.1), F.lit(100.0)))),
        "efficiency": r1(F.when(mean.isNotNull(), F.least(mean * F.lit(0.95), F.lit(100.0)))),
    }
