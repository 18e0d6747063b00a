import random

import numpy as np
import pytest

from editsurge.llm import simhash
from editsurge.llm.components import connected_components


def brute_groups(prints, max_bits=4):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_every_close_pair_meets_at_an_anchor(spark):
    rng = random.Random(3)
    seen = {rng.getrandbits(64) for _ in range(60)}
    for base in list(seen):
        for bits in range(1, 7):
            seen.add(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = np.array(sorted(seen), np.uint64).view(np.int64).tolist()
    got = {(r.a, r.b) for r in simhash.linked_fingerprints(
        spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert got == want and len(want) > 200


def test_copies_at_anchors_are_never_broadcast(spark):
    plan = simhash.linked_fingerprints(spark.range(9).withColumnRenamed("id", "fingerprint"))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_groups_equal_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    base = " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(300))
    texts = [None, "", " \t\n", "one", "ONE", "one two", base, base.upper(), base.replace(" ", "  "), base + " end",
             "x " + base, "other " * 500, "é ß words", base.replace("a", "b", 1)]
    rows = [(i, t, "note") for i, t in enumerate(texts)] + [(6, base, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {i: simhash.fingerprint(t) & (2**64 - 1) for i, t in enumerate(texts)}
    assert {r.id: r.group_id for r in got} == brute_groups(prints) and len(got) == len(rows)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_groups(prints).values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_are_kept_whatever_their_ids(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(200)) for w in ("red", "blue", "green", "grey"))
    # Made-up rows: texts without an id, and two texts that share one, of which the first is also there as a copy.
    rows = [(None, one), (None, two), (None, two.upper()), (7, three), (7, four), (3, three), (None, four)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text.lower() != two) == sorted([(0, one), (3, three), (7, four)])
    assert [r.doc_id for r in kept if r.text.lower() == two] == [None]


def test_fingerprint_counts_repeated_shingles_over_blocks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 64)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("n", [2, 17, 64])
def test_long_chains_become_one_component(spark, n):
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 1000: 1000, 1001: 1000}
