import hashlib
import random
import re
from itertools import product

import pytest

from editsurge.llm import conversations
from editsurge.llm.conversations import repair_turns, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(turns):
    """Cheapest edits of a short conversation, out of all ways to edit it."""
    seen, rows, faults = set(), [], []
    for t in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = t[1] or "", t[2] or ""
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text))
        faults.append(fault)
    best = None
    options = []
    for (role, text), fault in zip(rows, faults):
        one = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            one += [("K", int(fault == "truncated"), [(role, text)])]
            one += [("R", 2 + (fault == "truncated"), [(r, text)]) for r in ("user", "assistant")]
        options.append(one)
    inserts = [("", 0, []), *[("I", 2, [(r, "")]) for r in ("user", "assistant")],
               ("II", 4, [("user", ""), ("assistant", "")]), ("II", 4, [("assistant", ""), ("user", "")])]
    for plan in product(*[p for o in options for p in (inserts, o)], inserts):
        out = [turn for _, _, turns in plan for turn in turns]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
            found = (sum(c for _, c, _ in plan), "".join(e for e, _, _ in plan), "\n".join(f"{r}:{t}" for r, t in out))
            best = min(best or found, found)
    numbers = [t[0] for t in turns if t[0] is not None]
    initials = [r[:1] for r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest())


def made_up(rng, n):
    """Short conversations, damaged on purpose in every way."""
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv, rng.choice([turn, turn, turn + 5, None]), role, rng.choice(["Yes.", "No!\n", "and then", "", " \n", None, "Why?"])))
    return rows


@pytest.mark.parametrize("block", [1 << 24, 1])
def test_equals_the_best_of_all_edits(spark, block):
    rows = made_up(random.Random(4), 60)
    want = {c: brute([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = summarize_repairs(repair_turns(df, block=block)).collect()
    assert {r.conv: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_repaired_turns_keep_their_texts_and_order(spark):
    rows = [(9007199254740993, 0, "system", "Be kind."), (9007199254740993, 1, "user", "Hi?"), (9007199254740993, 2, "user", "Well?"),
            (None, 0, "assistant", "Hello.")]
    got = repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.edit, r.role, r.text) for r in got if r.conv] == [
        ("K", "system", "Be kind."), ("K", "user", "Hi?"), ("R", "assistant", "Well?")]
    assert {r.conv for r in got} == {None, 9007199254740993}
    assert [(r.edit, r.role, r.text) for r in got if r.conv is None] == [("I", "user", ""), ("K", "assistant", "Hello.")]
    assert repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_giant_conversation_is_spilled_and_stays_whole(spark):
    n = 30_000
    rows = spark.range(n).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    (got,) = summarize_repairs(repair_turns(rows, block=1000)).collect()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(n))
    assert (got.audit, got.cost, got.repaired_sha256) == ("K" * n, 0, hashlib.sha256(text.encode()).hexdigest())


def test_trail_returns_what_was_pushed():
    trail = conversations.Trail(3)
    for n in (10, 2, 7):
        for i in range(n):
            trail.push(i)
        assert [trail.pop() for _ in range(n)] == list(range(n))[::-1]
