"""Playlists compared by the songs they hold: the origin of raw documents, and suggestions of further songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.operators import runs as R
from tracklake.operators.entries import explode_items
from tracklake.sources.documents import scan_documents
from tracklake.sources.tables import read_landed, read_pages

#: Groups of like playlists that each playlist is in.
GROUPS = 24
#: Songs of a group that are looked at for suggestions.
GROUP_SONGS = 200
#: Playlists from which on the songs of a group are counted by several tasks.
LARGE_GROUP = 10_000
SUGGESTIONS = 10


def best_matches(sets: DataFrame, others: DataFrame) -> DataFrame:
    """For each set, the most similar one of ``others`` by Jaccard similarity: (id, other, n_shared, jaccard).

    Both sides hold distinct (id, member) rows.  Ties go to the smallest
    ``other``; a set that shares nothing with any has no row.

    A set's rarest member gives it a first match.  Any better one must share
    more members than that match allows to miss, so it shares one of the rarest
    members, up to a number that follows from the first match; only these are
    looked up.  That also counts how many of them a candidate shares, so only
    the set's further members are left to compare with it.
    """
    others = others.select(F.col("id").alias("other"), "member")
    rarity = others.groupBy("member").agg(F.count(F.lit(1)).alias("held"))
    sizes = workspace.materialize(others.groupBy("other").agg(F.count(F.lit(1)).alias("other_size")))
    order = Window.partitionBy("id").orderBy(F.coalesce("held", F.lit(0)), "member")
    ranked = sets.join(rarity, "member", "left").select(
        "id", "member", "held", F.row_number().over(order).alias("place"), F.count(F.lit(1)).over(Window.partitionBy("id")).alias("size")
    )
    ranked = workspace.materialize(ranked)

    def compared(pairs: DataFrame) -> DataFrame:
        """Exact similarity of (id, other) pairs that are known to share ``met`` of the set's first ``upto`` members."""
        further = ranked.select(F.col("id").alias("of"), "member", "place")
        left = pairs.join(further, (F.col("id") == F.col("of")) & (F.col("place") > F.col("upto")), "left")
        shared = left.join(others.withColumn("both", F.lit(True)), ["other", "member"], "left").groupBy("id", "other", "size").agg((F.max("met") + F.count("both")).alias("n_shared"))
        union = F.col("size") + F.col("other_size") - F.col("n_shared")
        return shared.join(sizes, "other").select("id", "other", "size", "n_shared", union.alias("n_union"), (F.col("n_shared") / union).alias("jaccard"))

    def best(found: DataFrame) -> DataFrame:
        rank = F.min(F.struct((-F.col("jaccard")).alias("j"), "other", "n_shared", "n_union", "size"))
        return found.groupBy("id").agg(rank.alias("b")).select("id", "b.other", "b.n_shared", "b.n_union", "b.size", (-F.col("b.j")).alias("jaccard"))

    rarest = ranked.where("held IS NOT NULL").groupBy("id", "size").agg(F.min_by("member", "place").alias("member"), F.min("place").alias("upto"))
    # Not written in between, so the lookups below use the same shuffled members as these.
    first = best(compared(rarest.join(others, "member").select("id", "other", "size", "upto", F.lit(1).alias("met"))))
    # At least as similar means at least so many shared members, so at most the others can be missing.
    least = F.ceil(F.col("size") * F.col("n_shared") / F.col("n_union") - F.lit(1e-9))
    bounds = first.select("id", "n_shared", "n_union", (F.col("size") - least + 1).alias("upto"))
    asked = ranked.join(bounds, "id").where("held IS NOT NULL AND place <= upto").select("id", "member", "size", "upto", "n_shared", "n_union")
    pairs = asked.join(others, "member").join(sizes, "other")
    # Sizes too far apart can't be as similar either.
    possible = F.least("size", "other_size") * F.col("n_union") >= F.greatest("size", "other_size") * F.col("n_shared")
    met = pairs.where(possible).groupBy("id", "other", "size", "upto").agg(F.count(F.lit(1)).alias("met"))
    return best(compared(met)).select("id", "other", "n_shared", "jaccard")


def playlist_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct songs of each playlist over all its pages: (id, member)."""
    entries = explode_items(read_pages(spark, root, ["playlist_id", "items.track.id"]), ["playlist_id"])
    return entries.select(F.col("playlist_id").alias("id"), F.col("item.track.id").alias("member")).where("member IS NOT NULL").distinct()


def identify_document_playlists(spark: SparkSession, root: str) -> DataFrame:
    """The playlist that each valid raw document most probably came from, by the songs they share."""
    scanned = workspace.materialize(scan_documents(read_landed(spark, root, ["doc_uid", "body"])).where("valid").select("doc_uid", F.transform("items", lambda i: i["track"]["id"]).alias("ids")))
    songs = scanned.select(F.col("doc_uid").alias("id"), F.explode("ids").alias("member")).where("member IS NOT NULL").distinct()
    found = best_matches(songs, workspace.materialize(playlist_songs(spark, root)))
    return scanned.select("doc_uid").join(found.withColumnRenamed("id", "doc_uid"), "doc_uid", "left").select(
        "doc_uid", F.col("other").alias("playlist_id"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"), "jaccard"
    )


def _group_songs(lists: DataFrame, sizes: DataFrame) -> DataFrame:
    """The most frequent songs of each group in ``sizes``, with the number of its playlists that hold them: (group, size, songs, counts).

    Whole song lists are dealt to the groups and counted where they meet.  Only
    the songs of large groups are dealt one by one, so none fills a single task.
    """
    dealt = lists.select("songs", F.explode("groups").alias("group"))
    large = F.col("size") > LARGE_GROUP

    def most_frequent(found: DataFrame) -> DataFrame:
        counted = found.select("group", "size", F.explode("songs").alias("song")).groupBy("group", "size", "song").agg(F.count(F.lit(1)).cast("int").alias("n"))
        best = Window.partitionBy("group").orderBy(F.col("n").desc(), "song")
        first = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= GROUP_SONGS)
        return first.groupBy("group", "size").agg(F.collect_list("song").alias("songs"), F.collect_list("n").alias("counts"))

    # A merge join leaves each group in one partition, where its songs are counted without another shuffle.
    together = most_frequent(dealt.join(sizes.where(~large).hint("merge"), "group"))
    return together.unionByName(most_frequent(dealt.join(F.broadcast(sizes.where(large)), "group")))


def suggestions(held: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """Songs that like playlists hold and a playlist lacks: (playlist_id, rank, song_id, score).

    ``held`` has distinct (playlist_id, song_id) rows.  In each of ``GROUPS``
    groupings a playlist goes to the group of its song with the smallest hash,
    so two playlists meet as often as their songs overlap.  A song scores its
    share of each group's playlists.  A playlist whose groups have too little
    to offer gets the most widespread songs, so each one gets ``count`` songs if
    there are as many that it lacks.
    """
    # Numbers in the order of the ids are compared alike and take far less room in the shuffles.
    songs = workspace.materialize(held.select("song_id").distinct().orderBy("song_id").withColumn("song", F.monotonically_increasing_id()))
    smallest = [F.min(F.struct(F.xxhash64("song_id", F.lit(g)).alias("hash"), "song"))["song"] * GROUPS + g for g in range(GROUPS)]
    lists = held.join(songs, "song_id").groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_songs"), F.collect_list("song").alias("songs"), F.array(*smallest).alias("groups")
    )
    lists = workspace.materialize(lists)
    members = lists.select("playlist_id", F.explode("groups").alias("group"))
    sizes = workspace.materialize(members.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    offers = members.join(_group_songs(lists, sizes), "group").select("playlist_id", "songs", "counts", "size")
    # A playlist's own songs count 0, which tells them from those on offer.
    own = lists.select("playlist_id", "songs", F.array_repeat(F.lit(0), F.size("songs")).alias("counts"), F.lit(1).cast("long").alias("size"))
    offers = offers.unionByName(own).repartition("playlist_id").select("playlist_id", "size", F.inline(F.arrays_zip("songs", "counts")).alias("song", "n"))
    # Rounded, as the order of adding must not part equal scores.
    score = F.round(F.sum(F.col("n") / F.col("size")), 12).alias("score")
    scored = offers.groupBy("playlist_id", "song").agg(score, F.min("n").alias("least")).where("least > 0")
    best = Window.partitionBy("playlist_id").orderBy(F.col("score").desc(), "song")
    ranked = workspace.materialize(scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))
    ranked = workspace.materialize(ranked.join(songs, "song").select("playlist_id", "song_id", "score", "rank"))

    short = lists.join(ranked.groupBy("playlist_id").count(), "playlist_id", "left").where(F.coalesce("count", F.lit(0)) < count)
    short = workspace.materialize(short.select("playlist_id", "n_songs"))
    most = short.agg(F.max("n_songs")).first()[0]
    if most is None:
        return ranked.select("playlist_id", "rank", "song_id", "score")
    # Of the first n + 2 * count songs, a playlist with n songs and less than count suggestions lacks count others.
    spread = held.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "song_id").limit(most + 2 * count)
    spread = workspace.materialize(spread.withColumn("place", F.row_number().over(Window.orderBy(F.col("n").desc(), "song_id"))))
    fill = short.select("playlist_id", F.explode(F.sequence(F.lit(1), F.col("n_songs").cast("int") + 2 * count)).alias("place")).join(spread, "place")
    fill = fill.select("playlist_id", "song_id", (-F.col("place")).cast("double").alias("score"))
    fill = fill.join(held, ["playlist_id", "song_id"], "left_anti").join(ranked, ["playlist_id", "song_id"], "left_anti")
    every = ranked.select("playlist_id", "song_id", "score").unionByName(fill)
    top = Window.partitionBy("playlist_id").orderBy(F.col("score").desc(), "song_id")
    return every.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= count).select("playlist_id", "rank", "song_id", "score")


def recommend_songs(spark: SparkSession, root: str) -> DataFrame:
    """Ten further songs for each playlist, from playlists that share songs with its latest complete run."""
    _, chosen = R.complete_run_pages(spark, root, latest_only=True)
    entries = R.selected_entries(spark, root, chosen, ["items.track.id"])
    held = entries.select("playlist_id", F.col("item.track.id").alias("song_id")).where("song_id IS NOT NULL").distinct()
    return suggestions(workspace.materialize(held))
