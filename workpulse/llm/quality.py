"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Everything runs as column expressions.  Statistics of each text come from the
text alone, without a shuffle; what follows works on a few numbers per text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let
from .storage import stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Statistics that the outlier test looks at.
SHAPE = ("letters_per_word", "symbol_share", "line_share", "repeat_share")


def _covered(words: Column) -> Column:
    """How many words lie in windows that the text has twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def starts(w: Column) -> Column:
        """Where repeated windows begin, in order: after sorting, equal windows are neighbours."""
        placed = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return let(placed, lambda p: F.array_sort(F.transform(F.filter(F.transform(p, lambda s, k: F.struct(
            s["i"].alias("i"), ((F.get(p, k - 1)["x"] == s["x"]).eqNullSafe(True)
                                | (F.get(p, k + 1)["x"] == s["x"]).eqNullSafe(True)).alias("twice"))),
            lambda s: s["twice"]), lambda s: s["i"])))

    def length(begins: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(begins, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(length(starts(w)))))


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
                        _covered(w).cast("long").alias("n_repeat_words"))

    def repeats(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return let(F.coalesce(text, F.lit("")), lambda t: F.struct(
        let(F.filter(F.split(t, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != ""), counts).alias("words"),
        let(F.filter(F.split(t, "\n"), lambda x: F.translate(x, SPACE, "") != ""), repeats).alias("lines"),
        (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols")))


def _shape() -> dict[str, Column]:
    """The statistics of SHAPE, transformed so that ordinary texts lie close together."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "letters_per_word": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbol_share": F.sqrt(F.col("n_symbols") / words),
        "line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def _with_distance(rows: DataFrame, floor: float) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance to their (mean_*, cov_*).

    The covariance's Cholesky factor is built column by column.  ``floor`` is
    added to each variance, so statistics that hardly vary in a group don't
    reject texts over trifles.
    """
    for i, name in enumerate(SHAPE):
        for j in range(i + 1):
            rest = reduce(lambda a, k, i=i, j=j: a - F.col(f"_f{i}{k}") * F.col(f"_f{j}{k}"), range(j), F.col(f"cov_{j}_{i}"))
            rows = rows.withColumn(f"_f{i}{j}", F.sqrt(F.greatest(rest + floor, F.lit(floor / 100))) if i == j
                                   else rest / F.col(f"_f{j}{j}"))
        left = reduce(lambda a, k, i=i: a - F.col(f"_f{i}{k}") * F.col(f"_z{k}"), range(i), F.col(name) - F.col(f"mean_{i}"))
        rows = rows.withColumn(f"_z{i}", left / F.col(f"_f{i}{i}"))
    squares = [F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(SHAPE))]
    return rows.withColumn("distance", reduce(lambda a, b: a + b, squares))


def _estimates(rows: DataFrame, by: list[str]) -> DataFrame:
    """Mean and covariance of each group's rows."""
    pairs = [(i, j) for j in range(len(SHAPE)) for i in range(j + 1)]
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("members"), *[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(SHAPE)],
        *[F.covar_pop(SHAPE[i], SHAPE[j]).alias(f"cov_{i}_{j}") for i, j in pairs])


def _measured(rows: DataFrame, estimates: DataFrame, by: list[str], floor: float) -> DataFrame:
    """``rows`` with the distance to the estimates of their group."""
    keys = estimates.select(*[F.col(c).alias(f"_{c}") for c in by], *[c for c in estimates.columns if c not in by])
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.lit(True))
    return _with_distance(rows.join(keys, on), floor).select(*rows.columns, "distance")


def minimum_covariance(rows: DataFrame, by: list[str], share: float = 0.75, rounds: int = 3,
                       floor: float = 0.01) -> DataFrame:
    """Robust mean and covariance of each group, by minimum-covariance-determinant steps.

    Each step keeps the ``share`` of a group's rows that lie nearest to the
    last estimates and estimates anew from them, which never raises the
    determinant.
    """
    estimates = _estimates(rows, by)
    for _ in range(rounds):
        near = _measured(rows, estimates, by, floor)
        limits = near.groupBy(*by).agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        # Stored, its size is known: a small table is broadcast, so a large group stays spread over the tasks.
        limits = stored(limits.select(*[F.col(c).alias(f"_{c}") for c in by], "limit"), "limits")
        on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.lit(True))
        core = near.join(limits, on).where("distance <= limit").select(*rows.columns)
        estimates = stored(_estimates(core, by), "estimates")
    return estimates


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3, limit: float = 25.0,
                  least_members: int = 50) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (doc_id, text, lang, source).

    base_failed: fewer than ``least_words`` words, or more than the share
    ``most_repeated`` of them in repeated windows of eight.  The other texts of
    each language and source give robust estimates of their usual shape; kept
    is false for those whose squared Mahalanobis distance is above ``limit``.
    Groups with fewer than ``least_members`` texts near their centre are judged
    by the estimates of their language over all sources, and languages with
    fewer by those of all texts, save for the usual letters per word: these
    depend on the writing system and stay the language's own.  A null lang or source is a group like
    others; a null text is an empty one and fails.  Other columns are not read.
    """
    found = text_statistics(F.col("text"))
    rows = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), found.alias("found"))
    rows = rows.select("doc_id", "lang", "source", "found.words.*", "found.lines.*", "found.n_symbols")
    rows = rows.withColumn("base_failed", (F.col("n_words") < least_words)
                           | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    rows = stored(rows.withColumns(_shape()), "statistics")
    sound = rows.where("not base_failed")
    by_group = minimum_covariance(sound, ["lang", "source"]).where(F.col("members") >= least_members)
    names = by_group.columns[2:]
    enough = F.col("members") >= least_members
    by_lang = minimum_covariance(sound, ["lang"]).select(F.col("lang").alias("_of_lang"), *[
        (F.col(c) if c == "mean_0" else F.when(enough, F.col(c))).alias(f"lang_{c}") for c in names])
    overall = minimum_covariance(sound, []).select(*[F.col(c).alias(f"all_{c}") for c in names])
    keys = by_group.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *names)
    judged = (rows.join(keys, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
              .join(by_lang, F.col("lang").eqNullSafe(F.col("_of_lang")), "left").crossJoin(F.broadcast(overall)))
    judged = judged.withColumns({c: F.coalesce(c, f"lang_{c}", f"all_{c}") for c in names})
    return _with_distance(judged, 0.01).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))).alias("kept"), "distance")
