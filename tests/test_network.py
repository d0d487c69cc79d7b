"""The collaboration network against dense solutions and plain searches. Artists are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tracklake.plans import network


def test_influence_equals_the_dense_solution(spark):
    rng = random.Random(9)
    ids = [f"a{i:02}" for i in range(60)]
    edges = {tuple(sorted(rng.sample(ids[:50], 2))): rng.choice([1, 1, 2, 9]) for _ in range(90)} | {("a00", x): 1 for x in ids[1:50]} | {("a50", "a51"): 5}
    weight = np.zeros((60, 60))
    for (a, b), w in edges.items():
        weight[int(a[1:]), int(b[1:])] = weight[int(b[1:]), int(a[1:])] = w
    known = np.flatnonzero(weight.sum(axis=0))
    weight = weight[np.ix_(known, known)]
    wanted = np.linalg.solve(np.eye(len(known)) - 0.85 * weight / weight.sum(axis=0), np.full(len(known), 0.15))
    found = {row.id: row for row in network.influence(spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "a string, b string, weight long")).collect()}
    assert set(found) == {ids[i] for i in known}
    for i, score, n in zip(known, wanted, (weight > 0).sum(axis=0)):
        assert abs(found[ids[i]].score / score - 1) < 0.005 and found[ids[i]].n_neighbours == n
    assert network.influence(spark.createDataFrame([], "a string, b string, weight long")).collect() == []


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_same_artists_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(10)
    credits = {(f"i{rng.randrange(60):02}", "".join(rng.choice("ab𝄞") for _ in range(rng.randint(1, 5))), f"t{rng.randrange(8)}") for _ in range(120)}
    credits |= {("odd", None, "t1"), ("odd", "ab", None), (None, "ab", "t1")}
    together = {tuple(sorted(rng.sample([f"i{i:02}" for i in range(60)], 2))) for _ in range(200)}
    full = [c for c in credits if None not in c]
    wanted = {(a, b) for a, name_a, t in full for b, name_b, u in full if a < b and t == u and one_edit(name_a, name_b)} - together
    found = network.same_artists(spark.createDataFrame(sorted(credits, key=str), "id string, name string, title string"), spark.createDataFrame(sorted(together), "a string, b string"))
    assert sorted((row.a, row.b) for row in found.collect()) == sorted(wanted)


def test_plain_text_ignores_case_and_white_space(spark):
    rows = [("  ÉTÉ \t",), ("  ",), (None,), ("A  B",)]
    texts = spark.createDataFrame(rows, "x string").select(network.plain_text("x").alias("x")).collect()
    assert [row.x for row in texts] == ["été", None, None, "a  b"]
