"""Tree ensembles for training sets that a single task can hold.

A distributed fit runs a Spark job for every level of every tree, which for some thousands of
rows costs far more than the work in it. Up to ``TASK_ROWS`` rows, tasks therefore grow whole trees: the
trees of a forest are dealt over the tasks, and the rounds of boosting, each of which needs the
one before, run in one. Larger training sets are fitted by MLlib (``editsurge.ml.models``).

Features are cut at up to 31 thresholds. A node is split where the squared deviation of its
values falls most; for targets 0 and 1 that is also where Gini impurity does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most training rows that are fitted inside tasks; each task holds them all, 35 MB with 33 features.
TASK_ROWS = 1 << 17
BINS = 32
#: Trees of a forest that one task grows.
DEAL = 50

NODES = "tree int, id int, feature int, threshold double, left int, right int, gain double, weight double, total double"


def thresholds(values: np.ndarray) -> np.ndarray:
    """Where a feature may be cut: between all its distinct values, or at about equal shares of the rows."""
    distinct, counts = np.unique(values, return_counts=True)
    with np.errstate(invalid="ignore"):
        between = distinct[:-1] / 2 + distinct[1:] / 2
    between = np.where(np.isfinite(between), between, distinct[:-1])
    if len(between) >= BINS:
        shares = np.arange(1, BINS) * len(values) / BINS
        between = between[np.unique(np.minimum(np.searchsorted(counts.cumsum(), shares), len(between) - 1))]
    return between


def grow(binned: np.ndarray, weight: np.ndarray, value: np.ndarray, depth: int, rng: np.random.Generator | None = None) -> tuple[dict, np.ndarray]:
    """The nodes of one tree, level by level, and the leaf of every row.

    With ``rng`` each node chooses among a random selection of features, of the square root of their number.
    """
    width = binned.shape[1]
    some = width if rng is None else int(np.ceil(np.sqrt(width)))
    leaf = np.zeros(len(binned), np.int64)
    rows = np.flatnonzero(weight)
    at, ids, size = np.zeros(len(rows), np.int64), np.zeros(1, np.int64), 1
    levels = [{"weight": np.array([weight.sum()]), "total": np.array([weight @ value])}]
    splits = []
    for _ in range(depth):
        among = np.arange(width)[None] if rng is None else rng.random((len(ids), width)).argsort(1)[:, :some]
        bins = binned[rows] if rng is None else binned[rows[:, None], among[at]]
        cells = ((at[:, None] * some + np.arange(some)) * BINS + bins).ravel()
        w, s = (np.bincount(cells, np.repeat(v[rows], some), len(ids) * some * BINS).reshape(-1, some, BINS).cumsum(2) for v in (weight, weight * value))
        all_w, all_s = w[:, :, -1:], s[:, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s**2 / w + (all_s - s)**2 / (all_w - w) - all_s**2 / all_w
        gain = np.where((w > 0) & (w < all_w), gain, 0).reshape(len(ids), -1)
        best = gain.argmax(1)
        gain = gain[np.arange(len(ids)), best]
        go = np.flatnonzero(gain > 1e-12 * all_w[:, 0, 0])
        if not len(go):
            break
        column, cut = np.divmod(best[go], BINS)
        feature = among[go if rng is not None else 0, column]
        left = size + 2 * np.arange(len(go))
        splits.append({"id": ids[go], "feature": feature, "cut": cut, "left": left, "gain": gain[go]})
        sides = [np.stack([t[go, column, cut], t[go, column, -1] - t[go, column, cut]], 1).ravel() for t in (w, s)]
        levels.append({"weight": sides[0], "total": sides[1]})
        new = np.full(len(ids), -1)
        new[go] = np.arange(len(go))
        rows, at = rows[new[at] >= 0], new[at[new[at] >= 0]]
        at = 2 * at + (binned[rows, feature[at]] > cut[at])
        leaf[rows] = size + at
        ids, size = size + np.arange(2 * len(go)), size + 2 * len(go)
    nodes = {k: np.concatenate([level[k] for level in levels]) for k in levels[0]}
    nodes |= {"feature": np.zeros(size, np.int64), "cut": np.full(size, -1), "left": np.full(size, -1), "gain": np.zeros(size)}
    for split in splits:
        for k in ("feature", "cut", "left", "gain"):
            nodes[k][split["id"]] = split[k]
    return nodes, leaf


def forest(binned: np.ndarray, target: np.ndarray, trees: Iterator[int], depth: int, seed: int, alone: bool) -> Iterator[dict]:
    """Trees of a random forest, each on its own draw of the rows; a tree that is ``alone`` chooses among all features."""
    for tree in trees:
        rng = np.random.default_rng([seed, tree])
        weight = np.bincount(rng.integers(0, len(target), len(target)), minlength=len(target)).astype(float)
        yield grow(binned, weight, target, depth, None if alone else rng)[0]


def boosted(binned: np.ndarray, target: np.ndarray, trees: int, depth: int, rate: float) -> Iterator[dict]:
    """Trees boosted on the log loss: each is fitted to the slope that the ones before have left."""
    sign, margin, weight = 2 * target - 1, np.zeros(len(target)), np.ones(len(target))
    for k in range(trees):
        with np.errstate(over="ignore"):
            slope = 4 * sign / (1 + np.exp(2 * sign * margin)) if k else sign
        nodes, leaf = grow(binned, weight, slope, depth)
        nodes["total"] *= rate if k else 1.0
        margin += (nodes["total"] / nodes["weight"])[leaf]
        yield nodes


def fit_in_tasks(train: DataFrame, features: Column, family: str, trees: int, depth: int, rate: float, seed: int) -> pa.Table:
    """The nodes of a tree ensemble for ``train``, in the order of trees and nodes."""
    tasks = -(-trees // DEAL) if family == "random_forest" else 1
    rows = train.select(features.alias("x"), F.col("target").cast("double").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        task, y = table["task"][0].as_py(), table["y"].to_numpy()
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
        cuts = [thresholds(column) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1).astype(np.uint8)
        if family == "random_forest":
            numbers = range(task * DEAL, min(trees, (task + 1) * DEAL))
            grown = forest(binned, y, numbers, depth, seed, trees == 1)
        else:
            numbers, grown = range(trees), boosted(binned, y, trees, depth, rate)
        for number, nodes in zip(numbers, grown):
            n, inner = len(nodes["left"]), nodes["left"] >= 0
            threshold = np.zeros(n)
            threshold[inner] = [cuts[f][c] for f, c in zip(nodes["feature"][inner], nodes["cut"][inner])]
            columns = [np.full(n, number, np.int32), np.arange(n, dtype=np.int32), nodes["feature"].astype(np.int32), threshold,
                       nodes["left"].astype(np.int32), np.where(inner, nodes["left"] + 1, -1).astype(np.int32), nodes["gain"], nodes["weight"], nodes["total"]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in NODES.split(", ")])

    dealt = train.sparkSession.range(0, tasks, 1, tasks).select(F.col("id").alias("task")).join(F.broadcast(rows))
    return in_order(dealt.mapInArrow(run, NODES))


def in_order(nodes: DataFrame) -> pa.Table:
    return nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])


def importances(nodes: pa.Table, features: int, by_tree: bool) -> list[float]:
    """Each feature's share of what all splits gain; ``by_tree``: every tree counts the same."""
    tree, feature, gain = (nodes[c].to_numpy() for c in ("tree", "feature", "gain"))
    if by_tree:
        whole = np.bincount(tree, gain)[tree]
        gain = np.divide(gain, whole, out=np.zeros_like(gain), where=whole > 0)
    found = np.bincount(feature, gain, features)
    return (found / (found.sum() or 1.0)).tolist()
