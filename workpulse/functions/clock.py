"""Dates and times of day written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^\d{2}/\d{2}/\d{4}$"
# hh:mm AM/PM, HH:MM:SS(.ffffff), and an ISO date-time (its wall clock).
TWELVE_HOUR = r"^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$"
TWENTY_FOUR_HOUR = r"^(\d{2}):(\d{2}):(\d{2})(\.\d+)?$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_date(col: Column | str) -> Column:
    """Trimmed text read as yyyy-mm-dd; any other form or an impossible date is NULL."""
    text = strip_ws(_c(col))
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def loose_date(col: Column | str) -> Column:
    """Trimmed text read as yyyy-mm-dd, else mm/dd/yyyy, else NULL."""
    text = strip_ws(_c(col))
    return F.coalesce(iso_date(text),
                      F.when(text.rlike(US_DATE), F.try_to_date(text, "MM/dd/yyyy")))


def _num(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def seconds_of_day(col: Column | str) -> Column:
    """Time of day in seconds after midnight, or NULL when unreadable.

    Reads 'hh:mm AM', 'HH:MM:SS' (optional fraction) and ISO date-times, whose
    wall-clock time is taken as written.
    """
    text = strip_ws(_c(col))
    twelve = text.rlike(TWELVE_HOUR)
    h12 = _num(text, TWELVE_HOUR, 1)
    m12 = _num(text, TWELVE_HOUR, 2)
    pm = F.upper(F.regexp_extract(text, TWELVE_HOUR, 3)) == F.lit("PM")
    v12 = F.when(twelve & (h12 >= 1) & (h12 <= 12) & (m12 <= 59),
                 ((h12 % 12) + F.when(pm, 12).otherwise(0)) * 3600 + m12 * 60)

    full = text.rlike(TWENTY_FOUR_HOUR)
    h24, m24, s24 = (_num(text, TWENTY_FOUR_HOUR, i) for i in (1, 2, 3))
    frac = F.coalesce(F.regexp_extract(text, TWENTY_FOUR_HOUR, 4).try_cast("double"), F.lit(0.0))
    v24 = F.when(full & (h24 <= 23) & (m24 <= 59) & (s24 <= 59), h24 * 3600 + m24 * 60 + s24 + frac)

    iso = _iso_date_time(text)
    hi, mi = _num(text, ISO_DATE_TIME, 1), _num(text, ISO_DATE_TIME, 2)
    si = F.coalesce(F.regexp_extract(text, ISO_DATE_TIME, 4).try_cast("int"), F.lit(0))
    fi = F.coalesce(F.regexp_extract(text, ISO_DATE_TIME, 5).try_cast("double"), F.lit(0.0))
    vi = F.when(iso & (hi <= 23) & (mi <= 59) & (si <= 59), hi * 3600 + mi * 60 + si + fi)
    return F.coalesce(v12.cast("double"), v24.cast("double"), vi.cast("double"))


def _iso_date_time(text: Column) -> Column:
    """Whether text is an ISO date-time of a day that exists."""
    return text.rlike(ISO_DATE_TIME) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


def threshold_seconds(hhmm: str) -> int:
    """'10:30' -> seconds after midnight."""
    hours, minutes = hhmm.split(":")[:2]
    return int(hours) * 3600 + int(minutes) * 60


def shown_time(col: Column | str) -> Column:
    """Check-in time as shown on the board: 'N/A' when NULL, ISO date-times as
    two-digit 12-hour 'hh:mm AM', anything else unchanged."""
    raw = _c(col)
    text = strip_ws(raw)
    iso = _iso_date_time(text)
    hour = _num(text, ISO_DATE_TIME, 1)
    minute = _num(text, ISO_DATE_TIME, 2)
    valid = iso & (hour <= 23) & (minute <= 59)
    h12 = F.when(hour % 12 == 0, 12).otherwise(hour % 12)
    formatted = F.format_string("%02d:%02d %s", h12, minute, F.when(hour < 12, "AM").otherwise("PM"))
    return F.when(raw.isNull(), F.lit("N/A")).when(valid, formatted).otherwise(raw)
