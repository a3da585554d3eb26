"""Column expressions: cleaning, scoring, rounding, labels and clock parsing.

All are built-in Spark expressions, so they run inside whole-stage codegen
on the executors; none needs a Python UDF.
"""

from .clock import iso_date, loose_date, seconds_of_day, shown_time, threshold_seconds
from .display import (availability_label, issue_priority, issue_status, map_lookup,
                      work_mode_badge, work_mode_code)
from .numeric import exact_mean, mean_of_parts, mean_parts, percent, positive_zero, r1, r2, round_half_even
from .scoring import (class_multiplier, derived_scores, performance_rating, performance_tier,
                      priority_base, report_weight, status_class, task_score)
from .text import blank_to_null, email_local, is_blank, name_key, strip_ws, title_words, trimmed_name

__all__ = [
    "iso_date", "loose_date", "seconds_of_day", "shown_time", "threshold_seconds",
    "availability_label", "issue_priority", "issue_status", "map_lookup", "work_mode_badge",
    "work_mode_code", "exact_mean", "mean_of_parts", "mean_parts", "percent", "positive_zero", "r1", "r2", "round_half_even",
    "class_multiplier", "derived_scores", "performance_rating", "performance_tier",
    "priority_base", "report_weight", "status_class", "task_score", "blank_to_null",
    "email_local", "is_blank", "name_key", "strip_ws", "title_words", "trimmed_name",
]
