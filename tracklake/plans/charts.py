"""Playlists over time: songs moved within them, and the weekly chart of the songs that most of them hold."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.operators import runs as R

CHART_LENGTH = 100


def out_of_order(places: list[int]) -> list[int]:
    """Indexes of a smallest set of elements without which the others ascend (all are different)."""
    ends, tails, before = [], [], []
    for i, place in enumerate(places):
        at = bisect_left(ends, place)
        before.append(tails[at - 1] if at else -1)
        ends[at : at + 1], tails[at : at + 1] = [place], [i]
    kept, i = set(), tails[-1] if tails else -1
    while i >= 0:
        kept.add(i)
        i = before[i]
    return [i for i in range(len(places)) if i not in kept]


def _moved(songs) -> list[str]:
    """Songs to set aside from a run's songs, given in order with their places in the run before."""
    return [songs[i]["song_id"] for i in out_of_order([song["old"] for song in songs])]


def playlist_moves(spark: SparkSession, root: str) -> DataFrame:
    """Songs moved within each playlist between consecutive complete runs, as few as explain the new order."""
    runs, chosen = R.complete_run_pages(spark, root, latest_only=False)
    order = Window.partitionBy("playlist_id").orderBy("first_fetched_at", "run_id")
    runs = runs.select("run_id", "playlist_id", F.lag("run_id").over(order).alias("prev_run_id"))
    entries = R.selected_entries(spark, root, chosen, ["items.track.id"], numbered=True)
    places = entries.select("run_id", F.col("item.track.id").alias("song_id"), "entry_no").where("song_id IS NOT NULL")
    places = workspace.materialize(places.groupBy("run_id", "song_id").agg(F.min("entry_no").alias("place")))
    runs = workspace.materialize(runs.where("prev_run_id IS NOT NULL"))
    old = places.select(F.col("run_id").alias("prev_run_id"), "song_id", F.col("place").alias("old"))
    shared = places.join(runs, "run_id").join(old, ["prev_run_id", "song_id"])
    # A playlist's songs make one row, as the order of all of them counts.
    per = shared.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("place", "old", "song_id"))).alias("songs"))
    per = per.select("run_id", F.size("songs").cast("long").alias("n_shared"), F.udf(_moved, "array<string>")("songs").alias("moved"))
    moved = F.coalesce("moved", F.array().cast("array<string>"))
    return runs.join(per, "run_id", "left").select(
        "run_id", "playlist_id", "prev_run_id", F.coalesce("n_shared", F.lit(0)).alias("n_shared"), F.size(moved).cast("long").alias("n_moved"), moved.alias("moved")
    )


def weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each week's songs held by the most playlists, with last week's rank and the weeks on the chart so far.

    A playlist counts with its last complete run up to the week's end.  A
    song's count changes only where playlists change, so changes are summed up
    instead of counting every week anew.
    """
    runs, chosen = R.complete_run_pages(spark, root, latest_only=False)
    # Weeks are numbered from Monday, 5 January 1970.
    week = F.floor((F.floor(F.unix_micros("first_fetched_at") / F.lit(86_400_000_000)) - 4) / 7).cast("int")
    last_runs = runs.groupBy("playlist_id", week.alias("week")).agg(F.max(F.struct("first_fetched_at", "run_id"))["run_id"].alias("run_id"))
    later = F.lead("week").over(Window.partitionBy("playlist_id").orderBy("week"))
    last_runs = workspace.materialize(last_runs.select("run_id", "week", later.alias("until")))
    final = last_runs.agg(F.max("week")).first()[0]
    entries = R.selected_entries(spark, root, chosen.join(last_runs, "run_id", "left_semi"), ["items.track.id"])
    held = entries.select("run_id", F.col("item.track.id").alias("song_id")).where("song_id IS NOT NULL").distinct()
    changes = F.array(F.struct("week", F.lit(1).alias("change")), F.struct(F.col("until"), F.lit(-1)).cast("struct<week:int,change:int>"))
    changed = held.join(last_runs, "run_id").select("song_id", F.explode(changes).alias("c")).where("c.week IS NOT NULL")
    changed = changed.groupBy("song_id", "c.week").agg(F.sum("c.change").alias("change"))
    song = Window.partitionBy("song_id").orderBy("week")
    stretches = changed.select("song_id", "week", F.sum("change").over(song).alias("n_playlists"), F.coalesce(F.lead("week").over(song) - 1, F.lit(final)).alias("to"))
    counts = stretches.where("n_playlists > 0").select("song_id", "n_playlists", F.explode(F.sequence("week", "to")).alias("week"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.col("n_playlists").desc(), "song_id"))
    chart = workspace.materialize(counts.withColumn("rank", place).where(F.col("rank") <= CHART_LENGTH))
    previous = F.when(F.lag("week").over(song) == F.col("week") - 1, F.lag("rank").over(song))
    return chart.select(
        F.date_from_unix_date(F.col("week") * 7 + 4).alias("week"), "rank", "song_id", "n_playlists", previous.alias("prev_rank"), F.row_number().over(song).alias("weeks_on_chart")
    )
