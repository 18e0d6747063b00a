import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from editsurge.llm import manifest

SCHEMA = "doc_id long, source string, lang string, text string, received string"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def digest(*values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top of a tree and, for each node, the digests beside its way up."""
    if len(nodes) < 2:
        return (nodes or [None])[0], [[]] * len(nodes)
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    top, above = tree([H(*r) for r in runs])
    return top, [[n for j, n in enumerate(r) if j != k] + above[i] for i, r in enumerate(runs) for k in range(len(r))]


def brute(rows):
    leaves = sorted(((r[1] is not None, (r[1] or "").encode()), r[0] is not None, r[0] or 0, digest(*r[:4]), digest(*r[:3], r[4])) for r in rows)
    groups = sorted({x[0] for x in leaves})
    tops = [tree([x[3] for x in leaves if x[0] == g]) for g in groups]
    root, outer = tree([t for t, _ in tops])
    found = []
    for g, (top, proofs), above in zip(groups, tops, outer):
        for x, proof in zip([x for x in leaves if x[0] == g], proofs):
            found.append((x[2] if x[1] else None, x[3], top, root, H(*proof, *above), x[3] == x[4]))
    return sorted(found, key=repr)


def run(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    columns = ["doc_id", "source", "lang"]
    got = manifest.prove_rows(df, "doc_id", "source", manifest.row_digest(*columns, "text"), manifest.row_digest(*columns, "received"), **options)
    return sorted((tuple(r) for r in got.select("key", "leaf", "subroot", "root", F.sha2(F.translate("proof", "* ", ""), 256),
                                                F.col("folded") == F.col("root")).collect()), key=repr)


def made_up(n):
    """Rows of which some were altered on the way, with missing values, repeats and groups of every small size."""
    rng = random.Random(n)
    sources = [None, "", "web", "é", "z", *map(str, range(4))]
    rows = []
    for i in range(n):
        text = rng.choice([None, "", "a\nb", "grün", f"text {i}"])
        rows.append((i, rng.choice(sources[:rng.choice([3, 9])]), None, text, text and text.replace("\n", "")))
    return rows


@pytest.mark.parametrize("height", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 2, 200])
def test_equals_trees_built_in_one_piece(spark, height, n):
    assert run(spark, made_up(n), height=height) == brute(made_up(n))


def test_repeated_rows_and_keys(spark):
    rows = [(1, "web", "en", "same", "same")] * 5 + [(1, "web", "en", "other", "changed"), (None, "web", None, "x", "x")]
    got = run(spark, rows)
    assert got == brute(rows) and sum(not r[-1] for r in got) == 1


def test_a_proof_folds_to_the_root_by_itself(spark):
    df = spark.createDataFrame(made_up(30), SCHEMA)
    for r in manifest.prove_rows(df, "doc_id", "source", manifest.row_digest("text")).collect():
        assert manifest.fold(r.leaf, r.proof) == r.root == r.folded
