"""URL filters: rules for hosts and paths, and trust that spreads over links for all others.

Pages that a rule allows or blocks make their hosts trusted or blocked seeds.
Personalised PageRank carries trust along the links between hosts, and distrust
against them: a host is suspect if it links to suspect ones.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of size, rule and verdict; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules]
    return F.array_max(F.array(*fits))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, settled: float = 1e-4) -> DataFrame:
    """(host, trust, distrust) for every host that a seed reaches.

    ``links``: (source, target, n) between different hosts; ``seeds``: (host,
    trust, distrust).  A host shares its trust among the hosts it links to, and
    its distrust among those that link to it, by the number of links.  This goes
    on until no host's trust or distrust changes by more than the share
    ``settled`` of itself, so it reaches hosts at any distance.
    """
    both = (links.select(F.col("source").alias("giver"), F.col("target").alias("host"), "n", F.lit(True).alias("forward"))
            .unionByName(links.select(F.col("target").alias("giver"), F.col("source").alias("host"), "n",
                                      F.lit(False).alias("forward"))))
    totals = both.groupBy("giver", "forward").agg(F.sum("n").alias("total"))
    shares = stored(both.join(totals, ["giver", "forward"]).select(
        "giver", "host", "forward", (damping * F.col("n") / F.col("total")).alias("share")), "links")
    seeds = stored(seeds, "seeds")
    ranks, start = seeds, seeds.select("host", *[((1 - damping) * F.col(c)).alias(c) for c in ("trust", "distrust")])
    if shares.isEmpty():
        return start
    none = F.lit(0.0)
    moving = reduce(lambda a, b: a | b, [F.abs(F.col(c) - F.col(f"old_{c}")) > settled * F.col(c) for c in ("trust", "distrust")])
    while True:
        given = shares.join(ranks.withColumnRenamed("host", "giver"), "giver").select(
            "host", F.when(F.col("forward"), F.col("share") * F.col("trust")).otherwise(0.0).alias("trust"),
            F.when(F.col("forward"), 0.0).otherwise(F.col("share") * F.col("distrust")).alias("distrust"))
        new = given.unionByName(start).withColumns({"old_trust": none, "old_distrust": none})
        old = ranks.select("host", none.alias("trust"), none.alias("distrust"), F.col("trust").alias("old_trust"),
                           F.col("distrust").alias("old_distrust"))
        both = stored(new.unionByName(old).groupBy("host").agg(
            *[F.sum(c).alias(c) for c in ("trust", "distrust", "old_trust", "old_distrust")]), "ranks")
        ranks = both.select("host", "trust", "distrust")
        if both.where(moving).isEmpty():
            return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], tolerance: float = 1.0) -> DataFrame:
    """Host, path, rule and verdict (allow or block) for each row of ``pages`` (page_id, url, html).

    The longest fitting rule decides.  Pages without one are blocked if the
    distrust of their host is above ``tolerance`` times its trust, and allowed
    otherwise, as are those of hosts that nothing is known about.  A seed's
    trust is the share of its pages that rules allow, its distrust the share
    that they block.  A url that is null or has no ``://`` has an empty host and
    path; null html has no links.  Rows that repeat are judged alike.  Other
    columns are not read.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = placed.withColumn("found", match_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("found.verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("found.verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"))
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))
    links = (pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("target"))
             .withColumn("target", F.translate("target", UPPER, LOWER))
             .where("source <> '' and source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    known = spread_trust(links, seeds.where("trust > 0 or distrust > 0"))
    suspect = F.coalesce(F.col("distrust") > tolerance * F.col("trust"), F.lit(False))
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
