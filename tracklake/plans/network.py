"""The collaboration network: influence of artists, and artists listed under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.operators.entries import explode_credits, explode_items
from tracklake.operators.graph import connected_components
from tracklake.plans.artists import artist_collab_edges, collab_pairs
from tracklake.sources.tables import read_pages

#: Share of an artist's score that comes from collaborators.
DAMPING = 0.85


def influence(edges: DataFrame, precision: float = 0.005, damping: float = DAMPING) -> DataFrame:
    """Scores of the ends of weighted edges: (id, n_neighbours, score).

    ``edges`` has each pair once as (a, b, weight).  A score is ``1 - damping``
    plus ``damping`` times the neighbours' scores, each shared out by weight.
    Chebyshev's iteration needs about a third of the rounds of plain repetition,
    as all eigenvalues are real and at most ``damping``.  It ends when the change
    that another round would make proves each score right within ``precision``.
    """
    both = edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))
    strength = both.groupBy("a").agg(F.sum("weight").alias("strength"), F.count(F.lit(1)).alias("n_neighbours"))
    nodes = workspace.materialize(strength.withColumnRenamed("a", "id"))
    both = workspace.materialize(both)
    # ``x`` and ``before`` are the last two scores, divided by strength.
    base = (1 - damping) / F.col("strength")
    scores = nodes.select("id", "strength", "n_neighbours", base.alias("x"), base.alias("before"))
    factor = 1.0
    while True:
        sums = both.join(scores.select(F.col("id").alias("b"), F.col("x").alias("theirs")), "b").groupBy("a").agg(F.sum(F.col("weight") * F.col("theirs")).alias("sum"))
        step = scores.join(sums.withColumnRenamed("a", "id"), "id").withColumn("next", base + damping * F.col("sum") / F.col("strength"))
        step = workspace.materialize(step.withColumn("new", factor * (F.col("next") - F.col("before")) + F.col("before")))
        off, least = step.agg(F.max(F.abs(F.col("next") - F.col("x"))), F.min("next")).first()
        if off is None or off * damping / (1 - damping) <= precision * least:
            return step.select("id", "n_neighbours", (F.col("next") * F.col("strength")).alias("score"))
        factor = 1 / (1 - damping**2 / 2) if factor == 1.0 else 1 / (1 - damping**2 * factor / 4)
        scores = step.select("id", "strength", "n_neighbours", F.col("new").alias("x"), F.col("x").alias("before"))


def artist_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every artist with a collaboration, weighted by the songs made together."""
    edges = artist_collab_edges(spark, root).where("n_songs >= 1")
    found = influence(edges.select(F.col("artist_a").alias("a"), F.col("artist_b").alias("b"), F.col("n_songs").alias("weight")))
    return found.select(F.col("id").alias("artist_id"), F.col("n_neighbours").alias("n_collaborators"), "score")


def plain_text(text: Column) -> Column:
    """A name or title in lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def same_artists(credits: DataFrame, together: DataFrame) -> DataFrame:
    """(a, b) for ids that probably mean one artist.

    ``credits`` has (id, name, title).  The ids share a title, have names that
    differ by one character at most, and never stand in one credit list:
    ``together`` has the (a, b) that do, a < b.  Names that near share their
    first or last half, so ids are compared only under one title and half.
    """
    rows = credits.where("id IS NOT NULL AND name IS NOT NULL AND title IS NOT NULL").distinct()
    size = F.length("name")
    rows = rows.withColumn("shorter", F.explode(F.array(size, size - 1))).where("shorter >= 0")
    halves = F.expr("map(true, left(name, int(shorter / 2)), false, right(name, int(shorter / 2)))")
    keyed = workspace.materialize(rows.select("id", "name", "title", "shorter", F.explode(halves).alias("first", "half")))
    key = ["title", "shorter", "first", "half"]
    pairs = keyed.withColumnsRenamed({"id": "a", "name": "name_a"}).join(keyed.withColumnsRenamed({"id": "b", "name": "name_b"}), key)
    near = pairs.where("a < b").where(F.levenshtein("name_a", "name_b", 1) >= 0)
    return near.select("a", "b").distinct().join(together, ["a", "b"], "left_anti")


def artist_identities(spark: SparkSession, root: str) -> DataFrame:
    """One identity for each artist, however many ids it is listed under."""
    pages = read_pages(spark, root, ["items.track.name", "items.track.artists.id", "items.track.artists.name"])
    entries = explode_items(pages, []).withColumn("title", plain_text(F.col("item.track.name")))
    credits = explode_credits(entries, ["title"]).select(F.col("artist.id").alias("id"), plain_text(F.col("artist.name")).alias("name"), "title")
    credits = workspace.materialize(credits.where("id IS NOT NULL").distinct())
    # An id's names all go with all its titles.
    every = credits.select("id", "name").distinct().join(credits.select("id", "title").distinct(), "id")
    together = collab_pairs(spark, root).select(F.col("artist_a").alias("a"), F.col("artist_b").alias("b")).distinct()
    links = workspace.materialize(same_artists(every, together)).toDF("src", "dst")
    found = workspace.materialize(connected_components(credits.select("id").distinct(), links))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return found.join(sizes, "component").select(F.col("id").alias("artist_id"), F.col("component").alias("identity"), "n_ids")
