"""Near-duplicate groups by SimHash, found through the anchor points of a covering code.

A text's fingerprint has 64 bits, each the majority vote of its shingles' hashes. Two texts
are linked when at most four bits differ. The bits are cut into three segments, so two linked
fingerprints agree in one segment up to a single bit. In each segment the anchors are the
words of a code that covers the space: the low 15 bits form a Hamming code of radius 1, the
others are free, so every value has exactly one home anchor, at most one bit away. A
fingerprint is filed once under its home anchor and copied to the (at most 15) anchors that
can be home to a value one bit away, which lie within the radius plus that one bit.
Fingerprints that meet at an anchor are compared over all 64 bits.

Only distinct fingerprints are compared, so exact copies cost nothing however many they are,
and the number of anchors visited does not depend on the data.

Defined results: a null or blank text has fingerprint zero and is linked like any other; a
null id never names a group unless all ids of the group are null; repeated rows fall into one
group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.llm.common import map_arrow, words
from editsurge.llm.components import connected_components
from editsurge.session import materialize

#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
#: Shingles hashed at a time; bounds the memory of a very long text.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Majority vote of the XXH64 bits of all word shingles, as a signed 64-bit integer."""
    ws = words(text)
    if not ws:
        return 0
    joined, n = b" ".join(ws), max(1, len(ws) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in ws]).tolist()
    starts = [0, *ends]
    votes = np.zeros(64, np.int64)
    for lo in range(0, n, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], seed) for a, b in
                           zip(starts[lo:min(lo + BLOCK, n)], ends[min(shingle, len(ws)) - 1 + lo:])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (signed) of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return map_arrow(docs, run, f"id {kind}, fingerprint bigint", id_col, text)


def _segment_value(start: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))


def _syndrome(value: Column) -> Column:
    """Position (1 to 15) of the code bit whose flip gives a code word; 0 for a code word."""
    checks = [sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1) for k in range(4)]
    return sum((F.bit_count(value.bitwiseAND(F.lit(m))) % 2 * (1 << k) for k, m in enumerate(checks)), F.lit(0))


def _flips(width: int) -> list[list[int]]:
    """For each syndrome, the bits to flip to reach every anchor that a neighbour may call home."""
    one = lambda i: 1 << (i - 1) if i else 0
    free = [1 << b for b in range(CODE_BITS, width)]
    return [sorted({one(s)} | {one(i) | one(i ^ s) for i in range(1, CODE_BITS + 1) if i ^ s and s}
                   | {one(s) | f for f in free}) for s in range(CODE_BITS + 1)]


def _anchors(k: int, start: int, width: int, flips: list[list[int]]) -> Column:
    """The anchors that ``flips`` (by syndrome) leads to from a fingerprint's segment ``k``."""
    value = _segment_value(start, width)
    table = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in row]) for row in flips])
    return F.transform(F.get(table, _syndrome(value)), lambda flip: F.struct(
        F.lit(k).alias("segment"), value.bitwiseXOR(flip).alias("anchor")))


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits < 2 * len(SEGMENTS):
        raise ValueError("segments differ in at most one bit only up to five bits in all")
    correct = [[1 << s >> 1] for s in range(CODE_BITS + 1)]
    homes = [_anchors(k, start, width, correct) for k, (start, width) in enumerate(SEGMENTS)]
    copies = [_anchors(k, start, width, _flips(width)) for k, (start, width) in enumerate(SEGMENTS)]
    home = prints.select(F.explode(F.concat(*homes)).alias("at"), F.col("fingerprint").alias("a")).select("at.*", "a")
    copy = prints.select(F.explode(F.concat(*copies)).alias("at"), F.col("fingerprint").alias("b")).select("at.*", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Copies outnumber the fingerprints many times, which the size of the table does not tell: never broadcast them.
    return home.join(copy.hint("merge"), ["segment", "anchor"]).where(near).select("a", "b").distinct()


def _group_prints(rows: DataFrame, max_bits: int = 4) -> DataFrame:
    """``fingerprint`` and ``group_id``, the smallest id reachable over links, of every distinct fingerprint."""
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(linked_fingerprints(prints.select("fingerprint"), max_bits))
    member = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    smallest = (member.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("group_id")))
    return materialize(member.join(smallest, "component", "left")
                       .select("fingerprint", F.coalesce("group_id", "first_id").alias("group_id")), "fingerprint-groups")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` and ``group_id``, the smallest id reachable over links, of every row."""
    rows = materialize(fingerprints(docs, id_col, text, shingle), "fingerprints")
    return rows.join(_group_prints(rows, max_bits), "fingerprint").select("id", "fingerprint", "group_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4,
                           max_bits: int = 4) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: that of the smallest id.

    Ids need not be unique or present: rows are told apart by their place in a written copy of
    the table, and a row without an id is kept only where its whole group has none.
    """
    placed = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "placed-rows")
    name = F.col("row").getField(id_col)
    keyed = placed.select(F.struct(name.isNull().alias("nameless"), name.alias("name"), "place").alias("key"),
                          F.col("row").getField(text).alias("text"))
    first = _group_prints(materialize(fingerprints(keyed, "key", "text", shingle), "fingerprints"), max_bits)
    return placed.join(first.select("group_id.place").distinct(), "place", "left_semi").select("row.*")
