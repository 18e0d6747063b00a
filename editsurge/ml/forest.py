"""The smaller forests inside a random forest.

Trees of a forest are grown independently and level by level. Its first trees are therefore a
forest of fewer trees, and its trees cut at a depth are those that a lower depth limit grows.
A search over both needs one fit for each fold: every smaller candidate is scored from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.session import fresh_dir

#: Rows that walk down all trees at a time.
BLOCK = 500


class Trees:
    """All nodes of an ensemble in arrays; a leaf is its own child."""

    def __init__(self, table: dict[str, np.ndarray]):
        self.feature, self.threshold = table["feature"], table["threshold"]
        self.roots = np.flatnonzero(table["id"] == 0)
        first = np.repeat(self.roots, np.diff(np.append(self.roots, len(table["id"]))))
        self.inner, here = table["left"] >= 0, np.arange(len(first))
        self.left, self.right = (np.where(self.inner, first + table[side], here) for side in ("left", "right"))

    def walk(self, x: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """The node that each row has reached in each tree, at the root and after every level."""
        at, row = np.tile(self.roots, (len(x), 1)), np.arange(len(x))[:, None]
        yield at
        for _ in range(depth):
            at = np.where(x[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            yield at


class Boosted(Trees):
    """Boosted trees, whose values add up to half the log odds of class 1."""

    def __init__(self, table: dict[str, np.ndarray], depth: int):
        super().__init__(table)
        self.depth, self.value = depth, table["total"] / table["weight"]

    def lead(self, x: np.ndarray) -> np.ndarray:
        *_, leaf = self.walk(x, self.depth)
        return np.tanh(self.value[leaf].sum(1))


class Nodes(Trees):
    """The nodes of a forest, and each node's class shares under every depth limit."""

    def __init__(self, table: dict[str, np.ndarray], depths: list[int]):
        super().__init__(table)
        inner = self.inner
        levels = [self.roots]
        for _ in range(max(depths)):
            above = levels[-1][inner[levels[-1]]]
            levels.append(np.concatenate([self.left[above], self.right[above]]))
        shares = np.stack([table["zeros"], table["ones"]]) / (table["zeros"] + table["ones"])
        self.shares = {d: self._cut(levels[:d + 1], inner, table["prediction"], shares) for d in set(depths)}

    def _cut(self, levels: list[np.ndarray], inner: np.ndarray, prediction: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Class shares of the leaf that holds each node once the trees end at the last of ``levels``."""
        leaf, shares = ~inner, shares.copy()
        leaf[levels[-1]] = True
        for level in levels[-2::-1]:  # leaves of one parent that predict the same are merged, as in fitting
            left, right = self.left[level], self.right[level]
            leaf[level] |= leaf[left] & leaf[right] & (prediction[left] == prediction[right])
        for level in levels[:-1]:
            ended = level[leaf[level] & inner[level]]
            for child in (self.left[ended], self.right[ended]):
                shares[:, child], leaf[child] = shares[:, ended], True
        return shares

    def predict(self, x: np.ndarray, points: list[tuple[int, int]]) -> np.ndarray:
        """Class of every row (second axis) by each (depth, number of trees)."""
        out = np.zeros((len(points), len(x)), bool)
        for depth, at in enumerate(self.walk(x, max(d for d, _ in points))):
            if depth in self.shares:
                zeros, ones = (s[at].cumsum(1) for s in self.shares[depth])
                for k, (d, trees) in enumerate(points):
                    if d == depth:
                        out[k] = ones[:, trees - 1] > zeros[:, trees - 1]
        return out

    def lead(self, x: np.ndarray) -> np.ndarray:
        """By how much the share of class 1 exceeds that of class 0 in the whole forest, from -1 to 1."""
        depth = max(self.shares)
        *_, leaf = self.walk(x, depth)
        zeros, ones = (s[leaf].cumsum(1)[:, -1] for s in self.shares[depth])
        return (ones - zeros) / (ones + zeros)


def forest_table(nodes: pa.Table) -> dict[str, np.ndarray]:
    """The nodes of a forest grown in tasks, with the weight of each class."""
    table = {c: nodes[c].to_numpy() for c in nodes.column_names}
    zeros, ones = table["weight"] - table["total"], table["total"]
    return table | {"zeros": zeros, "ones": ones, "prediction": (ones > zeros).astype(float)}


def read_nodes(model, spark, depths: list[int]) -> Nodes:
    """The nodes of a fitted forest, an MLlib one's read from its saved form; their number is bounded by its depth and trees."""
    if hasattr(model, "nodes"):
        return Nodes(forest_table(model.nodes), depths)
    path = fresh_dir(spark, "forest-nodes")
    model.jmodel.write().save(path)
    n = F.col("nodeData")
    split, stats = n["split"], n["impurityStats"]
    table = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), n["id"].alias("id"), n["prediction"].alias("prediction"), n["leftChild"].alias("left"),
        n["rightChild"].alias("right"), F.greatest(split["featureIndex"], F.lit(0)).alias("feature"),
        F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
        stats[0].alias("zeros"), F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)).alias("ones")).toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    return Nodes({c: table[c].to_numpy() for c in table.column_names}, depths)


def nested_counts(model, test: DataFrame, features: Column, points: list[tuple[int, int]]) -> list[tuple]:
    """(tn, fp, fn, tp) on the rows of ``test`` of the forest of each (depth, number of trees) inside ``model``."""
    spark = test.sparkSession
    nodes = spark.sparkContext.broadcast(read_nodes(model, spark, [d for d, _ in points]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(points), 4), np.int64)
        for b in batches:
            for lo in range(0, b.num_rows, BLOCK):
                some = b.slice(lo, BLOCK)
                x = some.column(0).flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1)
                cell = 2 * some.column(1).to_numpy(zero_copy_only=False).astype(int) + nodes.value.predict(x, points)
                counts += np.stack([(cell == k).sum(1) for k in range(4)], 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(points))), *map(pa.array, counts.T)], ["point", "tn", "fp", "fn", "tp"])

    names = ["tn", "fp", "fn", "tp"]
    rows = test.where("target IN (0, 1)").select(features.alias("x"), F.col("target").cast("int")).mapInArrow(
        run, "point bigint, tn bigint, fp bigint, fn bigint, tp bigint").groupBy("point").agg(*[F.sum(c).alias(c) for c in names])
    found = {r.point: tuple(r[c] for c in names) for r in rows.collect()}
    nodes.destroy()
    return [found.get(k, (0, 0, 0, 0)) for k in range(len(points))]
