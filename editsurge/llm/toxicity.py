"""Toxicity of texts by compression distance to two zstandard dictionaries.

One dictionary is trained on toxic text, one on ordinary text: each holds the beginnings of
words that are significantly more frequent in documents of its class, filled up with the most
frequent words for the ordinary one. Every word of a text is a window that both compress; the
bytes that the toxic dictionary saves, counted over all windows, are the text's profile. A
logistic fit on the profiles of labelled texts calibrates the score and its threshold of 0.5.

Each window opens with a carrier phrase that both dictionaries hold. Without it a short window
would be stored as it is, and a match would not show in its length.

The model is fitted on at most ``max_rows`` labelled rows of each class; every text is scored
whole. Defined results: a null or blank text has an empty profile and gets the score that the
fit gives it; rows with a null label or id teach nothing; without labels of both classes every
score is the share of toxic labels (0 without any); repeated rows score alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.llm.common import map_arrow, words

CARRIER = bytes([*range(1, 9), 11, 12, *range(14, 32)])
LOW, HIGH = -3, 8  # savings in bytes are counted within these bounds


@cache
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        compression_level=3, window_log=17, hash_log=14, chain_log=14, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


_SAVED: dict[tuple[bytes, bytes], dict[bytes, int]] = {}


def profile(text: str | None, toxic: bytes, ordinary: bytes, remember: int = 500_000) -> np.ndarray:
    """Per thousand words of the text, how many save how many bytes; then a constant."""
    saved = _SAVED.setdefault((toxic, ordinary), {})
    a, b = _compressor(toxic), _compressor(ordinary)
    counts, total = np.zeros(HIGH - LOW + 1), 0
    for w, n in Counter(words(text)).items():
        s = saved.get(w)
        if s is None:
            window = CARRIER + b" " + w + b" "
            s = min(max(len(b.compress(window)) - len(a.compress(window)), LOW), HIGH) - LOW
            if len(saved) < remember:
                saved[w] = s
        counts[s] += n
        total += n
    return np.append(np.log1p(1000 * counts / max(total, 1)), 1.0)


def _beginnings(rows: DataFrame) -> DataFrame:
    """Documents of each class that hold each word beginning: ``part``, ``toxic``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = Counter()
            for text, toxic in zip(b.column(0), b.column(1).to_pylist()):
                found = {b" " + w[:k] for w in set(words(text.as_py())) for k in range(3, min(len(w), 16) + 1)}
                counts.update((p, toxic) for p in found)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in counts], pa.binary()), pa.array([t for _, t in counts], pa.int32()),
                                              pa.array(counts.values(), pa.int64())], ["part", "toxic", "n"])

    return map_arrow(rows, run, "part binary, toxic int, n bigint", "text", "toxic")


def _typical(parts: DataFrame, sizes: dict[int, int], label: int, most: int, least_z: float = 5.0) -> list[bytes]:
    """The beginnings most significantly more frequent in documents of class ``label``."""
    own, other = sizes[label], sizes[1 - label]
    share = (F.col("a") + F.col("b")) / (own + other)
    z = (F.col("a") / own - F.col("b") / other) / F.sqrt(share * (1 - share) * (1 / own + 1 / other) + 1e-12)
    found = (parts.groupBy("part").agg(F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)).alias("a"),
                                       F.sum(F.when(F.col("toxic") != label, F.col("n")).otherwise(0)).alias("b"))
             .where("a >= 5").withColumn("z", F.round(z, 6)).where(F.col("z") > least_z)
             .orderBy(F.desc("z"), F.desc(F.length("part")), "part").limit(20 * most).collect())
    out: list[bytes] = []
    for r in found:
        if len(out) < most and not any(bytes(r.part) in x for x in out):
            out.append(bytes(r.part))
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 4000, dictionary_parts: int = 400) -> tuple[bytes, bytes, list[float]]:
    """Both dictionaries and the weights of the score, from at most ``max_rows`` rows of each class."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    # The lowest hashes are a sample that does not depend on the order of the rows.
    few = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(max_rows) for k in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(few[0].unionByName(few[1])), "id").cache()
    try:
        sizes = {0: 0, 1: 0} | {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if not all(sizes.values()):
            share = min(max(sizes[1] / max(sum(sizes.values()), 1), 1e-9), 1 - 1e-9)
            return b"", b"", [0.0] * (HIGH - LOW + 1) + [math.log(share / (1 - share))]
        parts = _beginnings(rows).groupBy("part", "toxic").agg(F.sum("n").alias("n")).cache()
        toxic, ordinary = (_typical(parts, sizes, k, dictionary_parts) for k in (1, 0))
        usual = parts.where("toxic = 0").orderBy(F.desc("n"), "part").limit(dictionary_parts).collect()
        ordinary += [bytes(r.part) for r in usual][:max(len(toxic) - len(ordinary), 0)]
        parts.unpersist()
        a, b = (b"".join(p + b" " for p in reversed(x)) for x in (toxic, ordinary))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = [profile(t.as_py(), a, b).tolist() for t in batch.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

        seen = map_arrow(rows, run, "x array<double>, toxic int", "text", "toxic").collect()
        order = sorted((r.toxic, r.x) for r in seen)
        return a, b, _fit_logistic(np.array([x for _, x in order]), np.array([t for t, _ in order], float)).tolist()
    finally:
        rows.unpersist()


def score_toxicity(docs: DataFrame, model: tuple[bytes, bytes, list[float]], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every text."""
    toxic, ordinary, weights = model
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            logits = [float(profile(t.as_py(), toxic, ordinary) @ np.array(weights)) for t in b.column(1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores)], ["id", "score"])

    return map_arrow(docs, run, f"id {kind}, score double", id_col, text)
