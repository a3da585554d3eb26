"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's \s matches: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends.

    ``trim`` only removes the space character; ``btrim`` with the white-space
    set strips them all without a regex.
    """
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """NULL, empty or white space only."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def blank_to_null(col: Column | str) -> Column:
    """The stripped text, or NULL when it is blank."""
    stripped = strip_ws(col)
    return F.when(stripped != F.lit(""), stripped)


def name_key(col: Column | str) -> Column:
    """Trimmed, lower-cased name; NULL when blank.  Groups spelling variants."""
    stripped = F.lower(strip_ws(col))
    return F.when(stripped != F.lit(""), stripped)


def trimmed_name(col: Column | str) -> Column:
    """Trimmed name with case kept; NULL when blank."""
    return blank_to_null(col)


def title_words(col: Column | str) -> Column:
    """Strip, then upper-case the first letter of each run of letters and
    lower-case the rest; other characters are unchanged.

    ``initcap`` only splits on spaces ("O'neil Mary-jane"); splitting into
    letter and non-letter runs gives "O'Neil Mary-Jane".  NULL stays NULL.
    """
    runs = F.regexp_extract_all(strip_ws(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(_c(col).isNotNull(), F.array_join(fixed, ""))


def email_local(col: Column | str) -> Column:
    """The part of an address before the first '@' (all of it without one)."""
    return F.substring_index(_c(col), "@", 1)
