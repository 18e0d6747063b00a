"""A dataset manifest: a Merkle tree over the rows of each group, and one over the groups.

A row's leaf is the hash of its columns. In each group the leaves stand in key order, and every
three consecutive nodes become the hash of their joined digests until one is left, the group's
subroot; subroots in group order give the root in the same way. A row's proof holds the digests
beside it on the way up, so anyone who has the root can check a received row without the others.

The trees are cut into superblocks of a few thousand nodes. Going up, each block is reduced to one
node, until every tree has one. Going down, the nodes of a block and the proof of its own top are
cogrouped: the task finishes the block's inner levels, joins both parts of each proof and folds the
received leaf along it. No task holds more than one block, however large a group is.

Defined results: null columns differ from empty ones; rows without a group form the first one;
rows without a key come first, those with the same key are ordered by their leaf; a group of one
row has that leaf as its subroot; an empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editsurge.session import materialize

#: Nodes hashed together.
RUN = 3

PROVED = "key string, leaf string, claimed string, tree string, place bigint, proof string, subroot string, root string, folded string"


def row_digest(*columns: str) -> Column:
    """SHA-256 over the columns as text, each as its length in bytes, a colon and its value, or ``-`` if null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]).cast("binary"), 256)


def joined_digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def fold(node: str, proof: str) -> str:
    """The root that a proof leads to: each of its steps has ``*`` where the node below belongs."""
    for step in proof.split(" ") if proof else ():
        node = sha256(step.replace("*", node).encode()).hexdigest()
    return node


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """A block's nodes and the levels above them, up to its top, in a tree of ``size`` such nodes."""
    levels = [nodes]
    while len(levels[-1]) > 1 or (size > RUN**height and len(levels) <= height):
        below = levels[-1]
        levels.append([joined_digest(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def _top(block: pd.DataFrame, height: int) -> pd.DataFrame:
    block = block.sort_values("place")
    size = int(block["size"].iloc[0])
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // RUN**height, "size": -(-size // RUN**height),
                         "node": _levels(block["node"].tolist(), size, height)[-1]})


def _proofs(nodes: list[str], size: int, above: str, height: int) -> list[str]:
    """The proof of each node of a block, given that of the block's top."""
    proofs = [above]
    for level in reversed(_levels(nodes, size, height)[:-1]):
        runs = [level[i:i + RUN] for i in range(0, len(level), RUN)]
        proofs = [("".join(run[:k]) + "*" + "".join(run[k + 1:]) + " " + proof).strip() for run, proof in zip(runs, proofs) for k in range(len(run))]
    return proofs


def _finish(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proofs of a block's nodes, and the roots that their claimed digests fold to."""
    block, top = block.sort_values("place"), outer.iloc[0]
    proofs = _proofs(block["node"].tolist(), int(block["size"].iloc[0]), top["proof"], height)
    return pd.DataFrame({"key": block["key"], "leaf": block["node"], "claimed": block["claimed"], "tree": block["tree"], "place": block["place"],
                         "proof": proofs, "subroot": top["subroot"], "root": top["root"],
                         "folded": [c and fold(c, p) for c, p in zip(block["claimed"], proofs)]})


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` in its tree and the tree's ``size``, without sorting a tree in one task."""
    ranged = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("spot", F.monotonically_increasing_id()).withColumn("part", F.shiftright("spot", 33)), "ordered-nodes")
    tree = Window.partitionBy("tree")  # one row for each tree and partition
    spans = (ranged.groupBy("part", "tree").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
             .select("part", "tree", F.sum("n").over(tree).alias("size"),
                     (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return ranged.join(spans, ["part", "tree"]).withColumn("place", F.col("spot") + F.col("shift")).drop("part", "spot", "shift")


def _upwards(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes and, level by level, the tops of their superblocks, until each tree has one."""
    levels, largest = [nodes], None
    while largest is None or largest > 1:
        blocks = levels[-1].select("tree", "place", "size", "node").groupBy("tree", F.expr(f"place div {RUN**height}"))
        levels.append(materialize(blocks.applyInPandas(lambda block: _top(block, height), "tree string, place bigint, size bigint, node string"), "tree-tops"))
        largest = levels[-1].agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    return levels


def _downwards(levels: list[DataFrame], proved: DataFrame, height: int) -> DataFrame:
    """Proofs of the lowest level, given ``tree``, ``place``, ``proof``, ``subroot`` and ``root`` of the highest."""
    for nodes in reversed(levels[:-1]):
        missing = {c: F.lit(None).cast("string") for c in ("key", "claimed") if c not in nodes.columns}
        outer = proved.select(*[F.col(c).alias(c) for c in ("tree", "place", "proof", "subroot", "root")])
        proved = (nodes.withColumns(missing).groupBy("tree", F.expr(f"place div {RUN**height}"))
                  .cogroup(outer.groupBy("tree", "place")).applyInPandas(lambda block, top: _finish(block, top, height), PROVED))
    return proved


def prove_rows(rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None, height: int = 8) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded`` of every row.

    ``leaf`` is the digest of the row as it was published, ``claimed`` that of the row as it was
    received (by default the same); ``folded`` equals ``root`` only if both agree. Groups are
    ordered by their UTF-8 text. ``height``: levels of a superblock.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # a missing group sorts before all others
    leaves = materialize(rows.select(name.alias("tree"), F.col(key).alias("key"), leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"),
                                     F.monotonically_increasing_id().alias("row")), "leaves")
    # The row number spreads copies of one row over partitions; keys travel as text, since pandas has no missing longs.
    groups = _upwards(materialize(_in_order(leaves, "key", "node", "row").drop("row").withColumn("key", F.col("key").cast("string")), "placed-leaves"), height)
    forest = _upwards(materialize(_in_order(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), "key"), "subroots"), height)
    root = forest[-1].select("tree", "place", F.lit("").alias("proof"), "node", F.col("node").alias("subroot"), F.col("node").alias("root"))
    tops = materialize(_downwards(forest, root, height).select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof",
                                                       F.col("leaf").alias("subroot"), "root"), "group-proofs")
    return _downwards(groups, tops, height).select(F.col("key").cast(rows.schema[key].dataType).alias("key"), "leaf", "subroot", "root", "proof", "folded")
