"""Exact search for the largest inner products, in buckets of vectors of similar length.

Vectors are grouped into shells by length; a shell holds lengths within ten percent, and is dealt
into buckets of about ``bucket_rows``. Each query first meets one bucket, whose k-th best score is
a floor for its result. A shell whose longest vector cannot reach the floor is skipped. In the
others the floor becomes a local threshold on the cosine, which decides how a bucket is pruned:

* a high threshold leaves a narrow range for the coordinates of any match, so candidates are
  narrowed by the query's largest coordinates;
* a low one cannot, so candidates are only cut off where they get too short.

What remains is verified by its product. Queries are dealt into blocks of about ``block_rows``,
so a task holds one bucket and one block, however many vectors or queries there are.

Defined results: vectors that are null or hold a null take no part; shorter vectors count as filled
up with zeros; scores beyond a long are held at its limits; ties go to the smaller id. A row is
told apart from its copies: a copy of a query can be its best match, the query's own row cannot.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editsurge.session import materialize

#: Natural logarithm of the longest to the shortest length of a shell.
SHELL = 0.1
#: Coordinates looked at where they prune.
COORDINATES = 6
#: Queries multiplied with a bucket at once.
SLAB = 128

FOUND = "query_id {0}, query_row bigint, id {0}, row bigint, score bigint"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of integers, filled up with zeros to ``width``."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _product_type(longest: float) -> type:
    """The fastest number type that holds every partial sum of a product of such lengths exactly."""
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else object


def _within_coordinates(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Places of the unit vectors that may reach ``cosine`` with the query, by its largest coordinates."""
    reach, places = np.arccos(min(cosine, 1.0)) + 1e-6, np.arange(len(unit))
    for k in np.argsort(-np.abs(query))[:COORDINATES]:
        angle = np.arccos(np.clip(query[k], -1, 1))
        low, high = np.cos(min(np.pi, angle + reach)) - 1e-6, np.cos(max(0.0, angle - reach)) + 1e-6
        at = unit[places, k]
        places = places[(at >= low) & (at <= high)]
    return places


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search_bucket(queries: pa.Table, bucket: pa.Table, k: int, coordinates_from: float) -> pa.Table:
    """The ``k`` best rows of a bucket for each query of a block, those under its floor left out."""
    ids, out = queries["id"].type, [[], [], []]
    if queries.num_rows and bucket.num_rows:
        bucket = bucket.sort_by([("length", "descending")])
        rank = np.unique(bucket["id"].to_numpy(), return_inverse=True)[1]  # ids of any type, in order
        width = max(int(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py()) for t in (queries, bucket))
        left, right = _matrix(queries["vector"], width), _matrix(bucket["vector"], width)
        length, reach = queries["length"].to_numpy(), bucket["length"].to_numpy()
        own, rows = queries["row"].to_numpy(), bucket["row"].to_numpy()
        floor = queries["floor"].to_numpy()
        floor = np.where(np.isnan(floor), -np.inf, floor)
        kind = _product_type(length.max() * reach[0] * (1 + 1e-9))
        left, right = left.astype(kind), right.astype(kind)

        def keep(q: int, places: np.ndarray, scores: np.ndarray) -> None:
            if kind is object:
                scores = np.clip(scores, -2**63, 2**63 - 1)
            scores = scores.astype(np.int64)
            best = _best(scores, rank[places], k + 1)
            best = best[(rows[places[best]] != own[q]) & (scores[best] >= floor[q])][:k]
            for column, values in zip(out, (np.full(len(best), q), places[best], scores[best])):
                column.append(values)

        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(floor > 0, floor / length * (1 - 1e-9), 0)  # a shorter candidate stays under the floor
            cosine = np.where(floor > 0, floor / (length * reach[0]) * (1 - 1e-9), 0)
        by_coordinates = (cosine >= coordinates_from) & (length > 0)
        cut = np.searchsorted(-reach, -shortest, side="right")
        if by_coordinates.any():
            unit = np.asfortranarray(right.astype(np.float64) / np.maximum(reach, 1e-300)[:, None], np.float32)
            for q in np.flatnonzero(by_coordinates):
                places = _within_coordinates(unit[:cut[q]], left[q].astype(np.float64) / length[q], cosine[q])
                keep(q, places, right[places] @ left[q])
        rest = np.flatnonzero(~by_coordinates)
        rest = rest[np.argsort(cut[rest], kind="stable")]
        for lo in range(0, len(rest), SLAB):
            slab = rest[lo:lo + SLAB]
            products = left[slab] @ right[:cut[slab].max()].T
            for q, scores in zip(slab, products):
                keep(q, np.arange(cut[q]), scores[:cut[q]])
    q, p, scores = (np.concatenate(c) if c else np.array([], np.int64) for c in out)
    return pa.table({"query_id": queries["id"].take(pa.array(q, pa.int64())), "query_row": queries["row"].take(pa.array(q, pa.int64())),
                     "id": bucket["id"].take(pa.array(p, pa.int64())).cast(ids), "row": bucket["row"].take(pa.array(p, pa.int64())),
                     "score": pa.array(scores, pa.int64())})


def _search(queries: DataFrame, rows: DataFrame, blocks: int, k: int, coordinates_from: float) -> DataFrame:
    """Search every (shell, bucket) that a query names in ``visits``; ``rows`` know theirs."""
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
             .select(*[F.col(c).alias(c) for c in ("id", "row", "vector", "length")], "floor", "block", F.inline("visits"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket")).drop("buckets"))
    held = rows.select("id", "row", "vector", "length", "shell", "bucket", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["shell", "bucket", "block"]
    return asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(
        lambda q, b: _search_bucket(q, b, k, coordinates_from), FOUND.format(rows.schema["id"].dataType.simpleString()))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector: str = "vector",
                 bucket_rows: int = 1 << 15, block_rows: int = 1 << 13, coordinates_from: float = 0.7) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` largest inner products of each query.

    ``vector`` holds whole numbers; ``is_query`` tells which rows are also queries.
    ``coordinates_from``: local cosine threshold from which coordinates prune better than lengths.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = materialize(vectors.where(F.forall("vector", lambda x: x.isNotNull()))
                       .select("*", length.alias("length"), F.monotonically_increasing_id().alias("row"))
                       .withColumn("shell", F.when(F.col("length") > 0, F.floor(F.log("length") / SHELL)).otherwise(-1).cast("int")), "vectors")

    # Lengths of long integers span a few hundred shells at most, so this summary is small at any size.
    shells = rows.groupBy("shell").agg(F.count("*").alias("n"), F.max("length").alias("longest"), F.count_if("asks").alias("asking")).collect()
    buckets = {s.shell: -(-s.n // bucket_rows) for s in shells}
    blocks = max(1, -(-sum(s.asking for s in shells) // block_rows))
    full = [s for s in shells if s.n > k * buckets[s.shell]] or shells
    first = max(full, key=lambda s: s.longest).shell if full else -1
    dealt = F.lit(1)
    for shell, n in buckets.items():
        if n > 1:
            dealt = F.when(F.col("shell") == shell, n).otherwise(dealt)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row", F.lit(1)), dealt).cast("int"))
    queries = rows.where("asks").drop("shell", "bucket")

    visit = lambda shell, n: F.struct(F.lit(shell).alias("shell"), F.lit(n).alias("buckets"))
    start = queries.select("*", F.lit(None).cast("double").alias("floor"), F.array(visit(first, 1)).alias("visits"))
    seeds = materialize(_search(start, rows.where((F.col("shell") == first) & (F.col("bucket") == 0)), blocks, k, coordinates_from), "first-products")

    floors = seeds.groupBy(F.col("query_row").alias("row")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    plan = F.array(*[F.struct(F.lit(s.shell).alias("shell"), F.lit(buckets[s.shell]).alias("buckets"), F.lit(s.longest).alias("longest"))
                     for s in shells]) if shells else F.array(F.struct(F.lit(-1).alias("shell"), F.lit(1).alias("buckets"), F.lit(0.0).alias("longest")))
    can_reach = lambda s: F.col("floor").isNull() | (F.col("length") * s.longest * (1 + 1e-9) >= F.col("floor"))
    later = queries.join(floors, "row", "left").withColumn("visits", F.transform(F.filter(plan, can_reach), lambda s: F.struct(s.shell, s.buckets)))
    rest = _search(later, rows.where((F.col("shell") != first) | (F.col("bucket") != 0)), blocks, k, coordinates_from)

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return (seeds.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
