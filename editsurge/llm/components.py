"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.session import materialize


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink the neighbours of every node to the smallest of them (or to the node itself).

    ``larger``: relink only the neighbours above the node; else those below it and the node.
    The smallest neighbour is aggregated before the join, so a node with very many links is
    split like any other skewed key.
    """
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        out = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
    else:  # a < b in every link: node b and its smaller neighbours
        least = both.groupBy("b").agg(F.min("a").alias("least"))
        out = (both.join(least, "b").select("least", "a").unionByName(least.select("least", F.col("b").alias("a")))
               .select(F.col("least").alias("a"), F.col("a").alias("b")))
    return out.where("a < b").distinct()


def connected_components(links: DataFrame, kind: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a`` < ``b``.

    Alternates two relinking steps until every node hangs on the smallest node of its
    component; the number of rounds grows with the logarithm of the longest chain. Each round
    is written to the work root, so a lost executor does not replay the earlier ones.
    """
    state = lambda d: tuple(d.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = materialize(links, kind)
    before = state(links)
    while before[0]:
        links = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False), kind)
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
