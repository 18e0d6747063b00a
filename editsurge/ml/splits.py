"""Ordered and shuffled splits of a training table, computed without gathering rows.

Positions come from ``row_index``: rows are numbered within buckets (hours, or hash
ranges for shuffles) and offset by the sizes of the earlier buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.operators.labels import row_index

ORDER = ["event_timestamp", "page_title", "sheet_row"]


def ordered_positions(df: DataFrame, order=ORDER, name: str = "position") -> DataFrame:
    """0-based position in ``order``; bucketed by the first order column (the hour)."""
    return row_index(df, order[0], list(order[1:]), name)


def holdout_split(df: DataFrame, test: float = 0.2, order=ORDER) -> DataFrame:
    """Unshuffled: the last ``ceil(test * n)`` rows in ``order`` are ``test``, the rest ``train``."""
    n = df.count()
    n_test = math.ceil(test * n)
    pos = ordered_positions(df, order)
    return pos.withColumn("split", F.when(F.col("position") >= n - n_test, "test").otherwise("train"))


def shuffled_positions(df: DataFrame, seed: int, key: str = "sheet_row", name: str = "position", hash_buckets_bits: int = 10) -> DataFrame:
    """0-based position in the order of a seeded hash of ``key`` (ties by the key)."""
    df = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_b", F.shiftright(F.col("_h"), 64 - hash_buckets_bits))
    return row_index(df, "_b", ["_h", key], name).drop("_h", "_b")


def train_val_test_split(df: DataFrame, val: float = 0.2, test: float = 0.1, order=ORDER, shuffle_seed: int | None = None) -> DataFrame:
    """Three-way split in ``order``, or shuffled if a seed is given: ``h = ceil(n (val + test))`` rows are held out, in double
    arithmetic, and the last ``ceil(h * test / (val + test))`` of them are ``test``."""
    n = df.count()
    held = math.ceil(n * (val + test))
    n_test = math.ceil(held * (test / (val + test)))
    pos = ordered_positions(df, order) if shuffle_seed is None else shuffled_positions(df, shuffle_seed)
    p = F.col("position")
    return pos.withColumn("split", F.when(p >= n - n_test, "test").when(p >= n - held, "validation")
                          .otherwise("train"))


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 0, key: str = "sheet_row",
                 hash_buckets_bits: int = 10) -> DataFrame:
    """Shuffled, unstratified folds of near-equal size (sizes differ by at most one).

    Rows are ranked by a seeded hash of the key (ties by the key), numbered through hash
    range buckets, and dealt round-robin into ``k`` folds. The result depends only on the
    seed and the keys, not on partitioning or input order.
    """
    pos = shuffled_positions(df, seed, key, "_pos", hash_buckets_bits)
    return pos.withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos")


def time_series_folds(df: DataFrame, k: int = 5, position: str = "position") -> DataFrame:
    """Expanding-window folds over positions ``0..N-1``: with ``m = N div (k + 1)``, fold ``i``
    tests ``m`` rows from ``N - (k - i) m`` and trains on every earlier row."""
    n = df.count()
    m = n // (k + 1)
    folds = df.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.lit(n) - (F.lit(k) - F.col("fold")) * m
    p = F.col(position)
    role = F.when((p >= start) & (p < start + m), "test").when(p < start, "train")
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).withColumn("fold", F.col("fold").cast("int"))
