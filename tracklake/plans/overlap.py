"""Pairs of playlists whose latest snapshots share many songs.

An exact set-similarity join by prefix filtering.  Songs are ordered
globally from the rarest (held by the fewest playlists) to the most common.
A pair qualifies only if it shares at least ``o(A) = max(min_shared,
ceil(min_jaccard * |A|))`` songs, and then its rarest shared song lies in
the first ``|A| - o(A) + 1`` songs of each set (and of the other set,
likewise).  So candidate pairs are formed only through each playlist's
*prefix* of rare songs: a song held by a large share of all playlists sits at
the end of nearly every set and forms no pairs at all, which keeps the pair
generation away from hot groups.  A length filter drops pairs whose sizes
differ by more than the Jaccard bound allows.

Of two prefixes one ends first in the global order.  The other prefix holds all
shared songs up to there, and these are counted when the pair is formed.  So any
others come after them in both sets.  Pairs for which either set has too few
songs left there are dropped.  For the rest, the few songs after the prefix that
ends first are looked up in the other set, which gives the exact number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.operators import runs as R


def song_sets(spark: SparkSession, root: str) -> DataFrame:
    """(playlist_id, song_id): distinct track ids of each playlist's latest complete run."""
    _, chosen = R.complete_run_pages(spark, root, latest_only=True)
    e = R.selected_entries(spark, root, chosen, ["items.track.id"])
    return e.select("playlist_id", F.col("item.track.id").alias("song_id")).where("song_id IS NOT NULL").distinct()


def similar_sets(sets: DataFrame, min_shared: int = 3, min_jaccard: float = 0.1) -> DataFrame:
    """Pairs of sets (``playlist_id`` -> ``song_id`` members) with at least
    ``min_shared`` common members and Jaccard similarity at least ``min_jaccard``."""
    sets = workspace.materialize(sets)
    # Numbers take far less room in the shuffles; those of songs are in the global order.
    songs = sets.groupBy("song_id").agg(F.count(F.lit(1)).alias("freq")).orderBy("freq", "song_id").select("song_id", F.monotonically_increasing_id().alias("song"))
    playlists = sets.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("size")).withColumn("playlist", F.monotonically_increasing_id())
    playlists = workspace.materialize(playlists)

    def need(size: Column) -> Column:
        return F.greatest(F.lit(min_shared), F.ceil(size * F.lit(min_jaccard)))

    members = Window.partitionBy("playlist_id")
    ranked = sets.join(songs, "song_id").join(playlists, "playlist_id")
    ranked = ranked.withColumn("place", F.row_number().over(members.orderBy("song")))
    ranked = ranked.withColumn("in_prefix", F.col("place") <= F.col("size") - need(F.col("size")) + 1)
    ranked = ranked.withColumn("end", F.max(F.when(F.col("in_prefix"), F.col("song"))).over(members))
    ranked = workspace.materialize(ranked.select("playlist", "song", "size", "place", "in_prefix", "end"))
    prefix = ranked.where("in_prefix")
    # Of each pair, a is the one whose prefix ends first.
    a = prefix.select(F.col("playlist").alias("playlist_a"), "song", F.col("size").alias("size_a"), F.col("end").alias("end_a"))
    b = prefix.select(F.col("playlist").alias("playlist_b"), "song", F.col("size").alias("size_b"), F.col("end").alias("end_b"), "place")
    # Similar sets share so many songs; the small number makes up for rounding.
    least = F.greatest(F.lit(min_shared), F.ceil((F.col("size_a") + F.col("size_b")) * F.lit(min_jaccard / (1 + min_jaccard)) - F.lit(1e-6)))
    candidates = (
        a.join(b, "song")
        .where((F.col("end_a") < F.col("end_b")) | ((F.col("end_a") == F.col("end_b")) & (F.col("playlist_a") < F.col("playlist_b"))))
        .where(F.least("size_a", "size_b") >= F.lit(min_jaccard) * F.greatest("size_a", "size_b"))
        # The songs of a pair are spread over all tasks, so counting in each of them first would only fill their memory.
        .repartition("playlist_a", "playlist_b")
        .groupBy("playlist_a", "playlist_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("met"), F.max("place").alias("last_place"))
        # Further shared songs come after the prefix of a, and after the last song met in b.
        .where(F.col("met") + F.least(need(F.col("size_a")) - 1, F.col("size_b") - F.col("last_place")) >= least)
    )
    candidates = workspace.materialize(candidates)
    further = candidates.join(ranked.where("NOT in_prefix").select(F.col("playlist").alias("playlist_a"), "song"), "playlist_a", "left")
    held = ranked.select(F.col("playlist").alias("playlist_b"), "song", F.lit(True).alias("both"))
    shared = further.join(held, ["playlist_b", "song"], "left")
    counts = shared.groupBy("playlist_a", "playlist_b", "size_a", "size_b").agg((F.max("met") + F.count("both")).alias("n_shared"))
    jaccard = F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))
    similar = counts.withColumn("jaccard", jaccard.cast("double")).where((F.col("n_shared") >= min_shared) & (F.col("jaccard") >= min_jaccard))
    for side in ("a", "b"):
        similar = similar.join(playlists.select(F.col("playlist").alias(f"playlist_{side}"), F.col("playlist_id").alias(side)), f"playlist_{side}")
    return similar.select(F.least("a", "b").alias("playlist_a"), F.greatest("a", "b").alias("playlist_b"), "n_shared", "jaccard")


def playlist_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Playlist pairs sharing at least 3 songs with Jaccard similarity at least 0.1."""
    return similar_sets(song_sets(spark, root))
