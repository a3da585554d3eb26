"""Substring containment between two tables without a cross product.

``a contains b`` cannot be an equi-join, and a nested-loop join of every
haystack with every needle is quadratic.  A needle of length >= g occurs in a
haystack only if each of its g-grams does, so every needle is joined on one
of its g-grams (the rarest one among the haystacks) against the g-grams of
the haystacks, and the candidates are then verified with ``contains``.
Needles shorter than g are joined on their whole text against the
haystacks' shorter substrings.  A needle with a gram that no haystack holds
cannot match and is dropped before the join.  Empty needles are left to the
caller: they match everything, which is a flag, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, k: int) -> Column:
    """All substrings of length k, in order (empty when the text is shorter)."""
    n = F.length(text)
    return F.when(n >= k, F.transform(F.sequence(F.lit(1), n - F.lit(k - 1)),
                                      lambda p: F.substr(text, p, F.lit(k)))
                  ).otherwise(F.array().cast("array<string>"))


def containment_pairs(hay: DataFrame, hay_keys: list[str], hay_text: str,
                      needles: DataFrame, needle_keys: list[str], needle_text: str,
                      gram: int = GRAM) -> DataFrame:
    """Distinct (hay_keys..., needle_keys...) where hay_text contains needle_text.

    Texts are compared as given; lower-case both sides first for a
    case-insensitive test.  Key column names must differ between the sides.
    """
    h = hay.select(*hay_keys, F.col(hay_text).alias("_h")).where(F.col("_h").isNotNull())
    n = (needles.select(*needle_keys, F.col(needle_text).alias("_n"))
         .where(F.length("_n") > 0))
    all_lengths = F.array_distinct(F.concat(*[_grams(F.col("_h"), k) for k in range(1, gram + 1)]))
    hay_grams = h.select(*hay_keys, "_h", F.explode(all_lengths).alias("_g"))
    frequency = hay_grams.groupBy("_g").agg(F.count(F.lit(1)).alias("_f"))
    own = F.when(F.length("_n") < gram, F.array(F.col("_n"))).otherwise(
        F.array_distinct(_grams(F.col("_n"), gram)))
    needle_grams = n.select(*needle_keys, "_n", F.explode(own).alias("_g"))
    chosen = (needle_grams.join(frequency, "_g", "left")
              .groupBy(*needle_keys, "_n")
              .agg(F.min_by("_g", "_f").alias("_g"), F.bool_and(F.col("_f").isNotNull()).alias("_ok"))
              .where("_ok").drop("_ok"))
    candidates = hay_grams.join(chosen, "_g")
    return (candidates.where(F.col("_h").contains(F.col("_n")))
            .select(*hay_keys, *needle_keys).distinct())
