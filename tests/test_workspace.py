"""The size-checked key filter and the shared folders, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.plans import overlap


@pytest.mark.parametrize("max_rows", [100, 3, 0])
def test_keep_keys_paths_agree(spark, max_rows):
    big = spark.createDataFrame([(i % 10, f"v{i}") for i in range(40)], "k int, v string")
    # Repeated keys on the kept side, as a semi join must tolerate.
    keys = spark.createDataFrame([(k,) for k in [1, 2, 2, 3, 5, 7, 8, 9]], "k int")
    universe = spark.createDataFrame([(k,) for k in range(10)], "k int")
    got = sorted(tuple(r) for r in workspace.keep_keys(big, keys, "k", universe, max_rows).collect())
    want = sorted((i % 10, f"v{i}") for i in range(40) if i % 10 in {1, 2, 3, 5, 7, 8, 9})
    assert got == want


def test_new_folders_are_distinct_and_shared(spark):
    a, b = workspace.new_folder(spark, "job"), workspace.new_folder(spark, "job")
    assert a != b and a.startswith(workspace.shared_root(spark))


def test_run_together_returns_in_order_and_raises(spark):
    assert workspace.run_together(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]

    def boom():
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError, match="made-up failure"):
        workspace.run_together(lambda: 1, boom)


def test_few_wide_rows_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_MAX_BYTES", 100_000)
    wide = workspace.materialize(spark.range(100).withColumn("text", F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: F.sha2(F.concat("id", i), 256)))))
    assert not workspace.is_small(wide)
    assert workspace.is_small(workspace.materialize(spark.range(100)))
    assert not workspace.is_small(workspace.materialize(spark.range(100)), max_rows=99)
    assert workspace.join_bounded(spark.range(200), wide, "id").count() == 100


def test_repeated_values_count_by_their_size_in_memory(spark):
    """Files hold a repeated value once, a broadcast holds it in every row."""
    same = workspace.materialize(spark.range(20_000).withColumn("text", F.lit("word " * 500)))
    assert not workspace.is_small(same)
    assert workspace.join_bounded(spark.range(10), same, "id").count() == 10


def test_common_songs_alone_make_no_candidates(spark, monkeypatch):
    sets = [(f"p{p:02}", f"own{p}-{s}") for p in range(40) for s in range(20)] + [(f"p{p:02}", f"hit{s}") for p in range(40) for s in range(3)]
    sets += [("twin", song) for playlist, song in sets if playlist == "p07"]
    staged, write = [], workspace.materialize
    monkeypatch.setattr(workspace, "materialize", lambda df: staged.append(write(df)) or staged[-1])
    found = overlap.similar_sets(spark.createDataFrame(sets, "playlist_id string, song_id string")).collect()
    assert [tuple(row) for row in found] == [("p07", "twin", 23, 1.0)]
    assert [df.count() for df in staged if "playlist_b" in df.columns] == [1]


def test_a_short_playlist_is_not_compared_with_a_long_one_it_hardly_meets(spark, monkeypatch):
    short, long = [f"c{s}" for s in range(8)] + ["x1", "x2", "z1", "z2"], ["x1", "x2"] + [f"y{s:02}" for s in range(98)]
    sets = [("short", song) for song in short] + [("long", song) for song in long]
    # Each further song is in two playlists as well, so all are equally rare.
    sets += [(f"only {song}", song) for song in {*short} ^ {*long}]
    staged, write = [], workspace.materialize
    monkeypatch.setattr(workspace, "materialize", lambda df: staged.append(write(df)) or staged[-1])
    assert overlap.similar_sets(spark.createDataFrame(sets, "playlist_id string, song_id string")).collect() == []
    assert [df.count() for df in staged if "playlist_b" in df.columns] == [0]


def test_rows_without_a_playlist_or_song_make_no_pairs(spark):
    sets = [("q", song) for song in "abc"] + [("p", song) for song in ["a", "b", "c", None]] + [(None, song) for song in "abc"]
    found = overlap.similar_sets(spark.createDataFrame(sets, "playlist_id string, song_id string")).collect()
    assert found == [("p", "q", 3, 0.75)]
