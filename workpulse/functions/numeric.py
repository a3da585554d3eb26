"""Rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double.

    ``rint(x * 10^d) / 10^d`` equals NumPy-style rounding of the binary value;
    ``bround`` works on the exact decimal expansion and disagrees near ties.
    """
    col = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def r1(col: Column | str) -> Column:
    return round_half_even(col, 1)


def r2(col: Column | str) -> Column:
    return round_half_even(col, 2)


def percent(part: Column, whole: Column, digits: int, empty: float | None = 0.0) -> Column:
    """``part / whole * 100`` rounded; ``empty`` when ``whole`` is 0 or NULL."""
    value = round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits)
    if empty is None:
        return value
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(empty)).otherwise(value)


def positive_zero(col: Column) -> Column:
    """Turn -0.0 into 0.0 so equal results compare and hash equal."""
    return col + F.lit(0.0)


#: Scores from this on are summed as doubles; smaller ones exactly, billions of them.
LARGE = 10_000.0


def mean_parts(col: Column | str) -> Column:
    """What a mean is made of: a struct aggregate whose fields add up between parts of a table.

    A double sum depends on its order, which differs between partitionings;
    near rounding ties that flips a rounded mean.  So ``whole`` counts units of
    10^-4 and ``rest`` what is left of each value in units of 10^-12, both as
    longs: order-free, and as fast as any long sum.  NULL and NaN are ignored.
    """
    value = (F.col(col) if isinstance(col, str) else col).cast("double")
    value = F.when(~F.isnan(value), value)
    small = F.when(F.abs(value) < LARGE, value)
    whole = F.rint(small * F.lit(1e4))
    return F.struct(
        F.coalesce(F.sum(whole.cast("long")), F.lit(0)).cast("long").alias("whole"),
        F.coalesce(F.sum(F.rint((small - whole / F.lit(1e4)) * F.lit(1e12)).cast("long")), F.lit(0)).cast("long").alias("rest"),
        F.coalesce(F.sum(F.when(F.abs(value) >= LARGE, value)), F.lit(0.0)).alias("large"),
        F.count(value).alias("scored"))


def mean_of_parts(parts: Column) -> Column:
    """The mean that :func:`mean_parts`, or sums of its fields, stand for; NULL without values."""
    total = parts["whole"] / F.lit(1e4) + parts["rest"] / F.lit(1e12) + parts["large"]
    return F.try_divide(total, parts["scored"].cast("double"))


def exact_mean(col: Column | str) -> Column:
    """Mean that doesn't depend on the order of rows.  Aggregate expression."""
    return mean_of_parts(mean_parts(col))
