import random

import pytest
from pyspark.sql import functions as F

from editsurge.llm import retrieval

SCHEMA = "vec_id long, vector array<long>, note string"


def brute(rows, k=5, every=7):
    rows = [(i, v) for i, v, _ in rows if v is not None and None not in v]
    out = []
    for q, (i, v) in enumerate(rows):
        if i is not None and i % every == 0:
            score = lambda w: max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(v, w))))
            found = sorted((-score(w), j) for p, (j, w) in enumerate(rows) if p != q)[:k]
            out += [(i, r, j, -s) for r, (s, j) in enumerate(found, 1)]
    return sorted(out)


def run(spark, rows, **sizes):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(tuple(r) for r in retrieval.top_products(df, F.col("vec_id") % 7 == 0, **sizes).collect())


def made_up(rng, spread):
    """Vectors around a few centres, of lengths that differ by ``spread``, with copies and near copies."""
    centres = [[rng.randint(-99, 99) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(300):
        scale = spread ** rng.random()
        rows.append((i, [int((c + rng.randint(-9, 9)) * scale) for c in rng.choice(centres)], "x"))
    return rows + [(300 + i, rows[i % 9][1], "copy") for i in range(60)]


@pytest.mark.parametrize("spread", [1, 50, 10**6, 10**15])
@pytest.mark.parametrize("sizes", [{}, {"bucket_rows": 40, "block_rows": 10}], ids=["one bucket", "many"])
def test_equals_brute_force(spark, spread, sizes):
    rows = made_up(random.Random(spread), spread)
    assert run(spark, rows, **sizes) == brute(rows)


def test_odd_vectors(spark):
    rows = [(0, [0, 0], ""), (7, [1], ""), (14, [], ""), (21, None, ""), (28, [1, None], ""), (1, [-1, 5], ""), (2, [3, 3, 3], "")]
    assert run(spark, rows) == brute(rows)
    assert run(spark, rows[:1]) == [] and run(spark, []) == []


@pytest.mark.parametrize("limit", [0.0, 2.0], ids=["coordinates", "lengths"])
def test_both_ways_of_pruning_lose_nothing(spark, limit):
    rows = made_up(random.Random(1), 3)
    assert run(spark, rows, bucket_rows=50, coordinates_from=limit) == brute(rows)
