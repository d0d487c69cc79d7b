"""Repair of conversations whose turns don't follow each other as they should.

A conversation is nothing, or pairs of a user's and an assistant's turn with
one system turn before them at most:

    conversation: (nothing) | pairs | system pairs
    pairs:        pair | pairs pair
    pair:         user assistant

A generalised LR parser reads the turns.  At each turn every edit is tried on
every stack that is still alive, and stacks with the same states share their
nodes, so there are never more than a few.  Of two ways to the same node, the
cheaper one stays; of two equally cheap ones, the one whose edits come first in
the alphabet.  Edits that all living stacks agree on are given out at once, so
memory holds the last few turns, not the conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, PAIRS, SYSTEM_PAIRS, USER = range(5)
#: Top of a stack and initial of a role: the new top. An assistant's turn completes a pair instead.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (SYSTEM_PAIRS, "u"): USER}
#: What a stack's top becomes when a pair on it is complete.
AFTER_PAIR = {START: PAIRS, SYSTEM: SYSTEM_PAIRS, PAIRS: PAIRS, SYSTEM_PAIRS: SYSTEM_PAIRS}
COMPLETE = (START, PAIRS, SYSTEM_PAIRS)

WHITE = " \t\n\r\f\v"
ENDS = re.compile(r"[.!?]")


@dataclass(frozen=True)
class Prices:
    """What each edit costs. ``truncated`` comes on top for a truncated turn that stays."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Repair:
    """The living stacks of one conversation.

    ``tops`` maps the top of a stack and the state below a user's turn (None
    for other tops) to the cheapest way there: cost and edits, as initials.
    """

    def __init__(self, prices: Prices):
        self.prices = prices
        self.tops = {(START, None): (0, "")}
        self._insert()

    @staticmethod
    def _shift(found: dict, node: tuple, role: str, way: tuple) -> bool:
        """Put a turn on a stack, if the grammar lets it; whether that gave a new or cheaper way."""
        top, below = node
        if top == USER and role == "a":
            node = (AFTER_PAIR[below], None)
        elif (new := SHIFT.get((top, role))) is not None:
            node = (new, top if new == USER else None)
        else:
            return False
        if node in found and found[node] <= way:
            return False
        found[node] = way
        return True

    def _insert(self) -> None:
        waiting = list(self.tops)
        while waiting:
            node = waiting.pop()
            cost, edits = self.tops[node]
            for role in "ua":
                if self._shift(self.tops, node, role, (cost + self.prices.insert, edits + "I")):
                    waiting = list(self.tops)
        # After two insertions and a deletion any stack can go on like any other, so a dearer one never wins.
        most = min(cost for cost, _ in self.tops.values()) + 2 * self.prices.insert + self.prices.delete
        self.tops = {node: way for node, way in self.tops.items() if way[0] <= most}

    def read(self, role: str, fault: str | None) -> None:
        """Try all edits on the next turn."""
        found: dict = {}
        more = self.prices.truncated if fault == "truncated" else 0
        for node, (cost, edits) in self.tops.items():
            way = (cost + self.prices.delete, edits + "D")
            if node not in found or way < found[node]:
                found[node] = way
            if fault in (None, "truncated"):
                self._shift(found, node, role[:1], (cost + more, edits + "K"))
                for new in "ua":
                    self._shift(found, node, new, (cost + more + self.prices.rerole, edits + "R"))
        self.tops = found
        self._insert()

    def agreed(self) -> str:
        """Edits that are the same whatever comes; they are given once."""
        edits = os.path.commonprefix([edits for _, edits in self.tops.values()])
        self.tops = {node: (cost, way[len(edits) :]) for node, (cost, way) in self.tops.items()}
        return edits

    def finish(self) -> str:
        """The remaining edits of the cheapest complete conversation."""
        return min(way for (top, _), way in self.tops.items() if top in COMPLETE)[1]


def fault_of(role: str, text: str, seen: set) -> str | None:
    """'blank', 'duplicate', 'truncated' or None; ``seen`` keeps digests of the conversation's turns."""
    words = text.rstrip(WHITE)
    if not words:
        return "blank"
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    if key in seen:
        return "duplicate"
    seen.add(key)
    return None if ENDS.match(words[-1]) else "truncated"


ACTIONS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
STEPS = "conv_id long, turn long, old_role string, fault string, action string, role string, text string, cost long"
_STEP_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64())] + [(name, pa.string()) for name in ("old_role", "fault", "action", "role", "text")] + [("cost", pa.int64())]
)


def repair_turns(conv_id: int | None, turns: Iterable[tuple[int | None, str, str]], prices: Prices = Prices()) -> Iterator[tuple]:
    """The cheapest edits of one conversation, in order, as rows of ``STEPS``.

    A deleted turn has no new role; an inserted one has no turn and no old
    role.  A conversation without turns gives one row without an action.
    """
    repair, seen, waiting, last, any_turn = Repair(prices), set(), [], "", False

    def apply(edits: str) -> Iterator[tuple]:
        nonlocal last
        done = 0
        for edit in edits:
            turn, old, text, fault = (None, None, "", None) if edit == "I" else waiting[done]
            done += edit != "I"
            role = old if edit == "K" else None if edit == "D" else "assistant" if last == "u" else "user"
            cost = {"K": 0, "R": prices.rerole, "D": prices.delete, "I": prices.insert}[edit]
            if fault == "truncated" and edit != "D":
                cost += prices.truncated
            last = role[:1] if role is not None else last
            yield conv_id, turn, old, fault, ACTIONS[edit], role, text, cost
        del waiting[:done]

    for turn, role, text in turns:
        any_turn = True
        fault = fault_of(role, text, seen)
        waiting.append((turn, role, text, fault))
        repair.read(role, fault)
        yield from apply(repair.agreed())
    yield from apply(repair.finish())
    if not any_turn:
        yield conv_id, None, None, None, None, None, None, 0


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, prices: Prices = Prices()) -> DataFrame:
    """Edit the turns of every conversation into the right order, as cheaply as can be; one row for each edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as one space.  Turns are read in order, null ones first, ties
    by role and text.  Turns without a conv_id form one conversation.  Blank
    turns and repetitions of an earlier turn of the conversation are deleted.
    ``conversations`` may name more in ``conv_id``, which need not have turns.
    The rows of a conversation lie together, in order.
    """

    def run(batches):
        rows: list = []

        def read():
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    yield from zip(*(column.slice(at, 1024).to_pylist() for column in batch.columns))

        from itertools import groupby

        for conv_id, group in groupby(read(), key=lambda row: row[0]):
            found = ((turn, role, text) for _, there, turn, role, text in group if there)
            for row in repair_turns(conv_id, found, prices):
                rows.append(row)
                if len(rows) >= 1024:
                    yield pa.RecordBatch.from_pylist([dict(zip(_STEP_TYPES.names, r)) for r in rows], _STEP_TYPES)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(_STEP_TYPES.names, r)) for r in rows], _STEP_TYPES)

    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("there"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(more.withColumn("there", F.lit(False)), allowMissingColumns=True)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return dealt.mapInArrow(run, STEPS)


DIGESTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation, what was wrong and what the repair cost, with a checksum of the repaired turns.

    ``repaired`` must come straight from ``repair_conversations``: its rows are
    read in the order in which they lie there.  ``gaps`` counts turn numbers
    missing between the first and the last, ``illegal`` neighbouring turns
    that may not follow each other, both before the repair.  ``audit`` has the
    initial of each edit; the checksum covers lines of ``role:text``.
    """
    fields = [field.split()[0] for field in DIGESTS.split(", ")]

    def digest(conv_id, steps):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        distinct = illegal = total = 0
        audit, checksum, between = [], hashlib.sha256(), b""
        for _, turn, old, fault, action, role, text, cost in steps:
            if action is None:
                break
            total += cost
            audit.append(action[0].upper())
            if fault:
                faults[fault] += 1
            if old is not None:
                illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                before = old[:1]
                if turn is not None:
                    distinct += turn != last
                    first, last = turn if first is None else first, turn
            if role is not None:
                checksum.update(between + f"{role}:{text}".encode())
                between = b"\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), checksum.hexdigest()

    def run(batches):
        from itertools import groupby

        def read():
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found: list = []
        for conv_id, steps in groupby(read(), key=lambda row: row[0]):
            found.append(digest(conv_id, steps))
            if len(found) >= 1024:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], fields)
                found = []
        if found:
            types = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], fields)

    return repaired.mapInArrow(run, DIGESTS)
