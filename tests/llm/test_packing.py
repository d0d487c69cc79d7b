"""Packing of made-up ids: nothing is lost, limits hold, and very many short texts are no trouble."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np

from tracklake.llm.packing import Limits, Packer


def packed(examples, limits, step):
    packer = Packer(limits)
    found = [piece for at in range(0, len(examples), step) for piece in packer.add(examples[at : at + step])]
    return [*found, *packer.finish()]


def test_each_id_is_placed_once_within_all_limits():
    rng = random.Random(12)
    examples = []
    for key in range(700):
        size = rng.choice([0, 1, 1, 7, 60, 61, 400])
        examples.append((key, np.arange(size, dtype=np.uint32), rng.randint(0, size)))
    limits = Limits(tokens=64, segments=5, loss_tokens=40)
    pieces = packed(examples, limits, 90)
    ids, rows = defaultdict(dict), defaultdict(list)
    for key, start, some, n, sequence, offset, loss in pieces:
        assert n == len(examples[key][1]) and some.tolist() == list(range(start, start + len(some)))
        assert loss == sum(i >= examples[key][2] for i in some.tolist())
        ids[key] |= {int(i): sequence for i in some}
        rows[sequence].append((offset, len(some), loss))
    assert sum(len(piece[2]) for piece in pieces) == sum(len(found) for found in ids.values()) == sum(len(e[1]) for e in examples)
    for row in rows.values():
        assert [offset for offset, _, _ in row] == [sum(n for _, n, _ in row[:i]) for i in range(len(row))]
        assert sum(n for _, n, _ in row) <= 64 and len(row) <= 5 and sum(loss for _, _, loss in row) <= 40


def test_very_many_short_texts_take_linear_time():
    one = np.ones(1, np.uint32)
    begun = time.process_time()
    pieces = packed([(key, one, 0) for key in range(80_000)], Limits(), 5000)
    assert len(pieces) == 80_000 and len({piece[4] for piece in pieces}) <= 160
    assert time.process_time() - begun < 20
