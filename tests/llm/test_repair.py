"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from tracklake.llm.repair import Prices, fault_of, repair_conversations, repair_digests, repair_turns

TURNS = "conv_id long, turn long, role string, text string, there string, cost long"


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits by Dijkstra's algorithm over (turns read, shape so far); shapes are those of a conversation's start."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, shape = heapq.heappop(waiting)
        if at == len(turns) and shape in ("", "a"):
            return cost, edits
        if (at, shape) in done:
            continue
        done.add((at, shape))
        for role in "ua":
            if (shape, role) in step:
                heapq.heappush(waiting, (cost + 3, edits + "I", at, step[shape, role]))
        if at < len(turns):
            role, fault = turns[at]
            more = 3 if fault == "truncated" else 0
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, shape))
            if fault in (None, "truncated"):
                if (shape, role) in step:
                    heapq.heappush(waiting, (cost + more, edits + "K", at + 1, step[shape, role]))
                for new in "ua":
                    if (shape, new) in step:
                        heapq.heappush(waiting, (cost + more + 3, edits + "R", at + 1, step[shape, new]))
    raise AssertionError("no repair")


def test_repairs_are_the_cheapest_and_first_of_all():
    rng = random.Random(4)
    for _ in range(1500):
        turns = [(i, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["", "One.", "Two!", "Cut", f"{i}?"])) for i in range(rng.randint(0, 12))]
        seen: set = set()
        faults = [(role[:1], fault_of(role, text, seen)) for _, role, text in turns]
        steps = list(repair_turns(1, turns))
        if turns:
            assert (sum(step[7] for step in steps), "".join(step[4][0].upper() for step in steps)) == cheapest(faults)
            roles = "".join(step[5][0] for step in steps if step[5] is not None)
            assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"
        else:
            assert [step[4] for step in steps] == [None]


def test_long_conversations_are_given_out_as_they_are_read():
    read = 0

    def turns():
        nonlocal read
        for i in range(20_000):
            read = i
            yield i, "user" if i % 2 == 0 else "assistant", f"Turn {i}."

    found = repair_turns(1, turns())
    for _ in range(1000):
        next(found)
    assert read < 1100


def test_odd_rows_have_defined_results(spark):
    rows = [
        (1, None, None, "No role.", "x", 1), (1, 0, "user", None, "x", 1), (1, 2, "user", "Hello.", "x", 1), (1, 5, "assistant", "Bye", "x", 1),
        (2, 1, "user", "Same.", "x", 1), (2, 1, "user", "Same.", "x", 1), (2, 2, "assistant", "Yes.", "x", 1),
        (None, 1, "user", "Whose?", "x", 1), (None, 2, "assistant", "Nobody's.", "x", 1),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    named = spark.createDataFrame([(2,), (3,), (3,)], "conv_id long")
    found = {row.conv_id: row[1:] for row in repair_digests(repair_conversations(turns, named)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # The turn without a role is deleted, as is the blank one; the cut one stays.
    assert found[1] == (3, 1, 0, 1, 2, 11, "DDKK", sha("user:Hello.\nassistant:Bye"))
    assert found[2] == (0, 0, 1, 0, 1, 4, "KDK", sha("user:Same.\nassistant:Yes."))
    assert found[3] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Whose?\nassistant:Nobody's."))
    assert repair_digests(repair_conversations(turns.limit(0))).collect() == []


def test_prices_decide_what_is_done():
    turns = [(0, "user", "A question?"), (1, "user", "An answer.")]
    assert [step[4] for step in repair_turns(1, turns)] == ["keep", "rerole"]
    assert [step[4] for step in repair_turns(1, turns, Prices(rerole=30))] == ["keep", "insert", "keep", "insert"]
