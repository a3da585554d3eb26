"""A Merkle tree over the rows of a table: one digest for all, and a proof for each row.

Rows are the leaves of one tree per group, in the order of their keys.  Every
two neighbours are hashed into their parent, a last one without a neighbour
alone, until a group's subroot is left; the subroots form the top tree in the
same way.  The work is cut into superblocks of neighbouring leaves.  Each is
first reduced to its top node; the tops, far fewer, are proven the same way.
Then leaves and the nodes they need from outside meet by superblock, where one
task completes the proofs and folds them.  No task holds more than a superblock.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import positions
from .storage import stored

#: Neighbouring nodes of a tree that one task reduces: a power of two.
SUPERBLOCK = 4096


def digest_of(*values: Column) -> Column:
    """SHA-256 over values: ``-`` for null, else the count of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_of(path: Column) -> Column:
    """The digests along a path, without the sides."""
    return F.regexp_replace(path, "[LRA]", "")


def fold(digest: str, path: str) -> str:
    """The root that a leaf's digest and path lead to.

    A path has a step for each level: ``L`` or ``R`` and the digest that stands
    on that side, or ``A`` for a node that is alone.
    """
    for side, other in re.findall("([LRA])([0-9a-f]*)", path):
        digest = sha256((other + digest if side == "L" else digest + other).encode()).hexdigest()
    return digest


def reduce_block(digests: list[str], place: int, width: int) -> list[list[str]]:
    """The levels above neighbouring nodes, themselves first.

    Only the block at place 0 can be a whole tree; it ends as soon as one node
    is left.  Others rise to the level where a full block has one node.
    """
    levels = [digests]
    for _ in range(((width if place else len(digests)) - 1).bit_length()):
        below = levels[-1]
        levels.append([sha256("".join(below[k:k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return levels


def _step(level: list[str], k: int) -> str:
    if k % 2:
        return "L" + level[k - 1]
    return "R" + level[k + 1] if k + 1 < len(level) else "A"


def _prove(nodes: DataFrame, width: int, subroots: bool) -> DataFrame:
    """``nodes`` (tree, place from 0, digest, claimed) with subroot, root, path and folded_root."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / width))

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        digest = reduce_block(block.sort_values("place")["digest"].tolist(), key[1], width)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [digest], "claimed": [digest]})

    tops = stored(nodes.select("tree", "place", "digest", "block").groupBy("tree", "block")
                  .applyInPandas(top, "tree string, place long, digest string, claimed string"), "merkle-tops")
    if not tops.where("place > 0").isEmpty():
        outer = _prove(tops, width, subroots)
    elif subroots:
        forest = positions(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "claimed"),
                           [], [F.col("name")], "place", kind="long").withColumn("place", F.col("place") - 1)
        outer = _prove(forest, width, False).select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path")
    else:
        outer = tops.select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                            F.lit("").alias("path"))
    outer = outer.select("tree", F.col("place").alias("block"), "subroot", "root", "path")

    def finish(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place").drop(columns="block"), above.iloc[0]
        levels = reduce_block(block["digest"].tolist(), key[1], width)[:-1]
        paths = ["".join(_step(level, k >> n) for n, level in enumerate(levels)) + above["path"] for k in range(len(block))]
        return block.assign(subroot=above["subroot"], root=above["root"], path=paths,
                            folded_root=[fold(c, p) for c, p in zip(block["claimed"], paths, strict=True)])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in nodes.drop("block").dtypes)
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, f"{columns}, subroot string, root string, path string, folded_root string")


def prove_rows(rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None,
               width: int = SUPERBLOCK) -> DataFrame:
    """Each row's key with its leaf, subroot, root, path and folded_root.

    ``leaf`` is the digest that a row has in the tree.  ``claimed`` is the one to
    check, by default the same: ``folded_root`` is the root it leads to along the
    row's path, so it equals ``root`` only if both digests are equal.

    Rows of a null group form the first tree.  A null key comes first in its
    tree; rows that share a key follow the order of their digests, so equal rows
    can stand in either order.  An empty table gives no rows.  Other columns are
    not read.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("."), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf.alias("digest"), F.coalesce(claimed if claimed is not None else leaf, leaf).alias("claimed"))
    placed = positions(leaves, ["tree"], [F.col("key"), F.col("digest"), F.col("claimed")], "place", kind="long")
    kind = rows.schema[key].dataType
    nodes = placed.withColumns({"place": F.col("place") - 1, "key": F.col("key").cast("string")})
    return _prove(nodes, width, True).select(
        F.col("key").cast(kind).alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root")
