"""Moved songs and the weekly chart against plain searches over the same tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from tracklake.plans import charts


def test_out_of_order_is_a_smallest_set():
    rng = random.Random(11)
    for _ in range(300):
        places = rng.sample(range(20), rng.randint(0, 7))
        out = charts.out_of_order(places)
        left = [place for i, place in enumerate(places) if i not in out]
        assert left == sorted(left)
        longest = max(k for k in range(len(places) + 1) if any(list(c) == sorted(c) for c in itertools.combinations(places, k)))
        assert len(places) - len(out) == longest
