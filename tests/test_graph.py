"""Connected components on long chains, whatever the order of their ids."""

from __future__ import annotations

import random

import pytest

from tracklake import workspace
from tracklake.operators import graph


@pytest.mark.parametrize("order", ["ascending", "adverse", "random"])
def test_few_rounds_on_a_long_chain(spark, monkeypatch, order):
    n, rounds, merge = 1500, [], graph._merge
    monkeypatch.setattr(graph, "_merge", lambda live, k: rounds.append(k) or merge(live, k))
    ids = list(range(n))
    if order == "adverse":  # the smallest id stands at the far end from the next smallest
        ids = [*range(1, n), 0]
    elif order == "random":
        random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = graph.connected_components(spark.range(n + 1), edges)
    assert {(r.id, r.component) for r in found.collect()} == {(i, 0) for i in range(n)} | {(n, n)}
    assert len(rounds) < 30


def test_null_ends_and_loops_link_nothing(spark):
    edges = spark.createDataFrame([("a", None), (None, "b"), ("a", "a")], "src string, dst string")
    vertices = workspace.materialize(spark.createDataFrame([("a",), ("b",)], "id string"))
    assert sorted(graph.connected_components(vertices, edges).collect()) == [("a", "a"), ("b", "b")]
