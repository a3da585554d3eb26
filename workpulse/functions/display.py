"""Display labels and tracker field mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Availability label with its coloured marker, by trimmed exact-case value.
AVAILABILITY_LABELS = {
    "Underutilized": "🟢 Underutilized",
    "Partially Busy": "🟡 Partially Busy",
    "Fully Busy": "🔴 Fully Busy",
}
UNKNOWN_AVAILABILITY = "⚪ Unknown"

# Work-mode badge by exact status code.
WORK_MODE_BADGES = {
    "WFO": "🟢 Work From Office",
    "WFH": "🔵 Work From Home",
    "On Leave": "⚪ On Leave",
}
NO_STATUS_BADGE = "⚫ No Status"

# Choices on the check-in form and the status code they store; anything else is no status.
WORK_MODE_CODES = {"Work from Home": "WFH", "Work in Office": "WFO", "On Leave": "On Leave"}
NO_STATUS = "No Status"

# Tracker status by exact task status; other values pass through unchanged.
ISSUE_STATUS = {
    "Not Started": "To Do",
    "In Progress": "In Progress",
    "Completed": "Done",
    "On Hold": "On Hold",
    "Blocked": "Blocked",
    "Testing": "In Review",
    "Deployed": "Done",
}

# Tracker priority by exact task priority; anything else is 'Medium'.
ISSUE_PRIORITY = {"Low": "Low", "Medium": "Medium", "High": "High", "Critical": "Highest"}
DEFAULT_ISSUE_PRIORITY = "Medium"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def map_lookup(key: Column, mapping: dict) -> Column:
    """NULL when absent; a literal map keeps the plan in codegen."""
    lit_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lit_map, key)


def availability_label(col: Column | str) -> Column:
    return F.coalesce(map_lookup(strip_ws(_c(col)), AVAILABILITY_LABELS), F.lit(UNKNOWN_AVAILABILITY))


def work_mode_badge(col: Column | str) -> Column:
    return F.coalesce(map_lookup(_c(col), WORK_MODE_BADGES), F.lit(NO_STATUS_BADGE))


def work_mode_code(col: Column | str) -> Column:
    return F.coalesce(map_lookup(_c(col), WORK_MODE_CODES), F.lit(NO_STATUS))


def issue_status(col: Column | str, overrides: dict | None = None) -> Column:
    mapping = dict(ISSUE_STATUS)
    mapping.update(overrides or {})
    col = _c(col)
    return F.coalesce(map_lookup(col, mapping), col)


def issue_priority(col: Column | str) -> Column:
    return F.coalesce(map_lookup(_c(col), ISSUE_PRIORITY), F.lit(DEFAULT_ISSUE_PRIORITY))
