"""Connected components of an undirected graph held as DataFrames.

Every round merges each vertex into the first of its neighbours and itself,
and the next one works on the smaller graph of merged vertices.  "First" is by
id in the first round, so a star around its smallest id is done at once, and by
a hash that differs from round to round later on, so no order of ids along a
long chain can slow the merging down: about half of the vertices go each time.
At least one vertex of every component merges in each round, so the loop ends.

The rounds are written to the shared checkpoint folder, so the lineage stays
one round deep and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake import workspace


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; ``edges`` hold (src, dst) pairs in any direction.

    A component is named by its smallest id.  Both ends of an edge must be
    vertices; an edge with a null end links nothing.
    """
    live = workspace.materialize(_pairs(edges.select("src", "dst")))
    merges: list[DataFrame] = []
    while not live.isEmpty():
        merged = workspace.materialize(_merge(live, len(merges)))
        merges.append(merged)
        ends = merged.select(F.col("id").alias("src"), F.col("into").alias("a"))
        others = merged.select(F.col("id").alias("dst"), F.col("into").alias("b"))
        live = workspace.materialize(_pairs(live.join(ends, "src").join(others, "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    if not merges:
        return vertices.select("id", F.col("id").alias("component"))

    # Follow the merges from the last round back to the first.
    last = merges.pop()
    while merges:
        later = last.select(F.col("id").alias("into"), F.col("into").alias("last"))
        last = merges.pop().join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    last = workspace.materialize(last)
    names = last.groupBy("into").agg(F.min("id").alias("component"))
    named = last.join(names, "into").select("id", "component")
    return vertices.select("id").join(named, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _pairs(edges: DataFrame) -> DataFrame:
    """Each linked pair once, without loops."""
    pair = edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return pair.distinct()


def _merge(live: DataFrame, round_no: int) -> DataFrame:
    """(id, into): the first among each vertex and its neighbours."""

    def ranked(name: str) -> Column:
        rank = F.xxhash64(name, F.lit(round_no)) if round_no else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(name).alias("id"))

    both = live.union(live.select("dst", "src"))
    first = both.groupBy("src").agg(F.min(ranked("dst")).alias("first"))
    return first.select(F.col("src").alias("id"), F.least("first", ranked("src"))["id"].alias("into"))
