"""Conversation repair against a search over all edits. The turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from shoplens.llm.dialogues import repair_report, repair_turns

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, audit and repaired turns by trying edits in order of cost and audit."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, (*out, (new, text))))


def plain_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(WHITE)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, out = cheapest(turns)
    return (gaps, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("chunk_rows", [1 << 16, 2])
def test_repair_equals_a_search_over_all_edits(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    conversations = {i: [(rng.choice([None, 0, 1, 2, 5, 9]),
                          rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                          rng.choice(["Yes.", "No!", "Why?\n", "It stops here", "", " \t", None, f"{rng.random()}."]))
                         for _ in range(rng.randrange(1, 7))] for i in [None, *range(120)]}
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    found = repair_report(repair_turns(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA),
                                       chunk_rows=chunk_rows)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: plain_report(t) for i, t in conversations.items()}


def test_long_conversations_are_stitched(spark):
    """The same edits, however long conversations are cut; one has turns of the user alone."""
    rng = random.Random(5)
    rows = [(1, i, "user", f"Turn {i}.") for i in range(3001)]
    rows += [(2, i, rng.choice(["user", "assistant"]), f"Turn {i}" + rng.choice(".!?x")) for i in range(3000)]
    rows += [(3, i, "user", "The same.") for i in range(2000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    whole, cut = (sorted(repair_report(repair_turns(turns, chunk_rows=n)).collect()) for n in (1 << 33, 50))
    assert whole == cut
    assert [len(r.audit) >= 2000 for r in cut] == [True] * 3


def test_odd_tables(spark):
    schema = "place string, role string, text string, turn long, conv_id string, edits int, fault int"
    found = repair_turns(spark.createDataFrame([("x", "user", "Hm.", 3, "c", 1, 2)] * 3, schema))
    assert sorted(r.edits for r in found.collect()) == ["D", "DI", "K"]
    assert repair_report(found).first().audit == "KDDI"
    assert repair_report(repair_turns(spark.createDataFrame([], schema))).count() == 0
