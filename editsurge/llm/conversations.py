"""Repair of damaged conversations by the cheapest edits that restore their turn structure.

A sound conversation is an optional system turn followed by pairs of user and assistant turns.
Each turn can be kept (K), given the role that fits (R, cost 2) or deleted (D, cost 3), and an empty
user or assistant turn can be inserted anywhere (I, cost 2). A turn that is blank or repeats an
earlier one of its conversation has to go; one that breaks off costs 1 more unless it is deleted.

Spark deals the turns by conversation and sorts them twice over: first from the last turn to the
first, without texts, then from the first to the last, with texts. One stream through each task
therefore sees the costs of all that follows a turn before it has to decide on that turn. Between
the passes it holds one byte for each turn of the current conversation, which names the best edit
in each of the four states that a conversation can be in; long ones are spilled. A conversation of
any length is thus repaired in bounded memory, in one task.

Defined results: a null role or text counts as empty text, and an empty or unknown role has to be
changed or deleted; turns without a number come first; turns of the same number are ordered by role
and text; conversations without an id are one conversation; extra columns are dropped; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"

#: Edits in ASCII order: of equally cheap repairs the one that comes first is taken.
EDITS = "DIKR"
DELETE, INSERT, KEEP, CHANGE = range(4)
COST = {DELETE: 3, INSERT: 2, KEEP: 0, CHANGE: 2}

#: What the repaired turns so far end with, and what may follow: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The turn that an insertion or a change of role gives in each state.
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of closing a conversation in each state by insertions.
AT_END = (0, 4, 2, 0)

TURN = "conv string, edit string, fault string, turn string, old_role string, role string, text string"


@cache
def best_edits(after: tuple[int, ...], initial: str, must_go: bool, cut_off: bool) -> tuple[int, tuple[int, ...], int]:
    """The best edit at a turn in each state, two bits a state, given the costs of what follows.

    Returns the edits, the new costs less their minimum, and that minimum.
    """
    options = []
    for state in range(4):
        found = {DELETE: COST[DELETE] + after[state]}
        if not must_go:
            found[CHANGE] = COST[CHANGE] + cut_off + after[FITTING[state]]
            if initial in NEXT[state]:
                found[KEEP] = cut_off + after[NEXT[state][initial]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(3):  # an insertion leads to another state at the same turn
        costs = [min(costs[s], COST[INSERT] + costs[FITTING[s]]) for s in range(4)]
    edits = 0
    for state, found in enumerate(options):
        found[INSERT] = COST[INSERT] + costs[FITTING[state]]
        edits |= min(e for e, cost in found.items() if cost == costs[state]) << 2 * state
    least = min(costs)
    return edits, tuple(c - least for c in costs), least


class Trail:
    """A stack of bytes that keeps all but its top in a temporary file of the task."""

    def __init__(self, block: int = 1 << 24):
        self.block, self.top, self.stored, self.file = block, bytearray(), 0, None

    def push(self, value: int) -> None:
        if len(self.top) == self.block:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.stored * self.block)
            self.file.write(self.top)
            self.stored, self.top = self.stored + 1, bytearray()
        self.top.append(value)

    def pop(self) -> int:
        if not self.top:
            self.stored -= 1
            self.file.seek(self.stored * self.block)
            self.top = bytearray(self.file.read(self.block))
        return self.top.pop()


def _repair(batches: Iterator[pd.DataFrame], block: int) -> Iterator[pd.DataFrame]:
    """Edits of a stream in which each conversation comes backwards and then forwards."""
    trail, after, state, conv, forwards = Trail(block), AT_END, START, None, False
    names = [c.split()[0] for c in TURN.split(", ")]

    def closing() -> list[tuple]:
        """The insertions that end the current conversation."""
        out, at = [], state
        while AT_END[at]:
            at = FITTING[at]
            out.append((conv, "I", None, None, None, ROLES[at], ""))
        return out

    for batch in batches:
        out = []
        for key, step, fault, turn, role, text in batch.itertuples(index=False, name=None):
            if step < 0:
                if forwards:
                    out += closing()
                    after, state, forwards = AT_END, START, False
                edits, after, _ = best_edits(after, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
                trail.push(edits)
                continue
            conv, forwards, edits = key, True, trail.pop()
            while (edit := edits >> 2 * state & 3) == INSERT:
                state = FITTING[state]
                out.append((conv, "I", None, None, None, ROLES[state], ""))
            new = role
            if edit == KEEP:
                state = NEXT[state][role[:1]]
            elif edit == CHANGE:
                state = FITTING[state]
                new = ROLES[state]
            out.append((conv, EDITS[edit], fault, turn, role, None if edit == DELETE else new, text))
        yield pd.DataFrame(out, columns=names, dtype=object)
    if forwards:
        yield pd.DataFrame(closing(), columns=names, dtype=object)


def repair_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 block: int = 1 << 24) -> DataFrame:
    """Every turn and insertion with its ``edit``, ``fault`` (blank, duplicate, truncated), old and new role.

    The rows of a conversation come together and in order; deleted turns have no new role.
    ``block``: backpointers held before they are spilled.
    """
    kinds = {"conv": turns.schema[conv].dataType, "turn": turns.schema[turn].dataType}
    word = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), word(role).alias("role"), word(text).alias("text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn")))
    place = F.row_number().over(Window.partitionBy("conv").orderBy(*order, "seen"))
    end = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    # Keys travel as text: a null among them would turn whole numbers into doubles.
    stream = (rows.repartition("conv").withColumn("seen", seen).withColumn("place", place).withColumn("fault", fault)
              .withColumn("step", F.explode(F.array(-F.col("place"), F.col("place"))))
              .sortWithinPartitions("conv", "step")
              .select(F.col("conv").cast("string"), "step", "fault", F.col("turn").cast("string"), "role",
                      F.when(F.col("step") > 0, F.col("text")).alias("text")))
    repaired = stream.mapInPandas(lambda batches: _repair(batches, block), TURN)
    return repaired.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})


SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")


def _summarize(batches: Iterator[pa.RecordBatch], conv: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["conv", *[c.split()[0] for c in SUMMARY.split(", ")]]
    types = [conv, *[pa.int64()] * 6, pa.string(), pa.string()]
    now = None

    def result() -> list:
        gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
        return [now["conv"], gaps, *[now[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                now["audit"].decode(), now["sha"].hexdigest()]

    for batch in batches:
        done = []
        for key, edit, fault, turn, old, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if now is None or key != now["conv"]:
                if now:
                    done.append(result())
                now = dict(conv=key, first=None, last=None, turns=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0,
                           audit=bytearray(), sha=hashlib.sha256(), before=None, any=False)
            now["audit"] += edit.encode()
            now["cost"] += COST[EDITS.index(edit)] + (fault == "truncated" and edit != "D")
            if edit != "I":
                if fault:
                    now[fault] += 1
                if turn is not None and turn != now["last"]:
                    now["first"], now["last"] = turn if now["first"] is None else now["first"], turn
                    now["turns"] += 1
                if now["before"] is not None and now["before"] + old[:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                now["before"] = old[:1]
            if edit != "D":
                now["sha"].update((("\n" if now["any"] else "") + f"{role}:{text}").encode())
                now["any"] = True
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], t) for k, t in enumerate(types)], names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(result(), types)], names)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``: what was wrong with it, the cost and edits, and a checksum.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other;
    ``repaired_sha256`` covers the lines ``role:text`` of the repaired conversation. Reads the rows
    in the order in which the repair gives them, so nothing may reorder them in between.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    conv = repaired.schema["conv"].dataType
    return repaired.mapInArrow(lambda batches: _summarize(batches, to_arrow_type(conv)), f"conv {conv.simpleString()}, {SUMMARY}")
