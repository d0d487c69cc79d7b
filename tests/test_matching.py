"""Playlists compared by their songs: against plain comparisons of all pairs. Playlists are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import os
import random
import re
from collections import Counter, defaultdict

from tracklake.plans import matching
from tracklake.sources.tables import read_pages


def best(own: set, others: dict[str, set]):
    found = [(-len(own & other) / len(own | other), key, len(own & other)) for key, other in others.items() if own & other]
    return (min(found)[1], min(found)[2], -min(found)[0]) if found else None


def test_best_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    hot = ["hot1", "hot2"]
    others = {f"p{i:02}": {*rng.sample(range(30), rng.randint(1, 12)), *rng.sample(hot, rng.randint(0, 2))} for i in range(40)}
    sets = {i: {*rng.sample(range(34), rng.randint(1, 12)), *rng.sample(hot, rng.randint(0, 2))} for i in range(150)} | {900: {"nowhere"}, 901: set(hot)}
    sets |= {1000 + i: set(other) for i, other in enumerate(others.values())}
    rows = lambda some: [(key, str(member)) for key, members in some.items() for member in members]
    found = matching.best_matches(spark.createDataFrame(rows(sets), "id long, member string"), spark.createDataFrame(rows(others), "id string, member string"))
    got = {row.id: (row.other, row.n_shared, row.jaccard) for row in found.collect()}
    assert got == {key: match for key, own in sets.items() if (match := best(own, others))}


def test_members_counted_for_a_candidate_are_not_compared_again(spark):
    sets = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c")], "id long, member string")
    others = spark.createDataFrame([("p", "a"), ("p", "b"), ("q", "a"), ("q", "c"), ("q", "b")], "id string, member string")
    found = matching.best_matches(sets, others)
    assert found.collect() == [(1, "q", 3, 1.0)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert re.search(r"place#\d+ > upto#\d+", plan.getvalue())


def test_rows_without_an_id_match_nothing(spark):
    sets = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (2, "c")], "id long, member string")
    others = spark.createDataFrame([("p", "a"), (None, "a"), (None, "c"), ("q", "d")], "id string, member string")
    assert matching.best_matches(sets, others).collect() == [(1, "p", 1, 0.5)]


def test_documents_without_songs_match_nothing(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        if not os.path.isdir(root):
            continue
        songs = defaultdict(set)
        for row in read_pages(spark, root, ["playlist_id", "items.track.id"]).collect():
            songs[row.playlist_id] |= {item.track.id for item in row["items"] or [] if item is not None and item.track is not None} - {None}
        from tracklake.plans.normalize import document_entries, json_scan

        documents = defaultdict(set)
        for row in document_entries(spark, root).where("song_id IS NOT NULL").collect():
            documents[row.doc_uid].add(row.song_id)
        found = {row.doc_uid: row[1:] for row in matching.identify_document_playlists(spark, root).collect()}
        valid = {row.doc_uid for row in json_scan(spark, root).where("valid").collect()}
        assert found == {uid: best(documents[uid], songs) or (None, 0, None) for uid in valid}


def test_suggestions_come_from_like_playlists(spark):
    rng = random.Random(8)
    held = {}
    for group in range(6):
        songs = [f"g{group}s{i}" for i in range(40)]
        held |= {f"g{group}p{i}": set(rng.sample(songs, 20)) for i in range(20)}
    found = matching.suggestions(spark.createDataFrame([(p, s) for p, songs in held.items() for s in songs], "playlist_id string, song_id string")).collect()
    assert Counter(row.playlist_id for row in found) == {p: 10 for p in held}
    assert all(row.song_id not in held[row.playlist_id] for row in found)
    assert sum(row.playlist_id[:2] == row.song_id[:2] for row in found) > 0.95 * len(found)


def test_every_playlist_gets_as_many_suggestions_as_there_are(spark):
    held = {"all": {f"s{i:02}" for i in range(30)}, "most": {f"s{i:02}" for i in range(24)}, "one": {"x"}, "two": {"x", "y"}}
    found = matching.suggestions(spark.createDataFrame([(p, s) for p, songs in held.items() for s in songs], "playlist_id string, song_id string")).collect()
    assert Counter(row.playlist_id for row in found) == {"all": 2, "most": 8, "one": 10, "two": 10}
    assert len({(row.playlist_id, row.song_id) for row in found}) == len(found)
    assert all(sorted(row.rank for row in found if row.playlist_id == p) == list(range(1, n + 1)) for p, n in {"all": 2, "most": 8, "one": 10}.items())
    assert matching.suggestions(spark.createDataFrame([], "playlist_id string, song_id string")).collect() == []


def test_songs_of_groups_are_counted_where_their_lists_meet(spark, monkeypatch):
    monkeypatch.setattr(matching, "LARGE_GROUP", 3)
    rng = random.Random(9)
    lists = [(f"p{i}", rng.sample(range(30), 12), rng.sample(range(12), 3)) for i in range(30)]
    groups = defaultdict(list)
    for _, songs, of in lists:
        for group in of:
            groups[group].append(songs)
    groups[99] = [[1, 2], [2, 3]]
    lists += [("a", [1, 2], [99]), ("b", [2, 3], [99])]
    sizes = spark.createDataFrame([(group, len(found)) for group, found in groups.items()], "group long, size long")
    assert {len(found) > 3 for found in groups.values()} == {True, False}
    found = matching._group_songs(spark.createDataFrame(lists, "playlist_id string, songs array<long>, groups array<long>"), sizes)
    # Only large groups have their songs dealt one by one.
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    dealt = [line for line in plan.getvalue().splitlines() if "Exchange hashpartitioning" in line and "song#" in line]
    assert len(dealt) == 1
    got = {row["group"]: dict(zip(row["songs"], row["counts"])) for row in found.collect()}
    assert got == {group: dict(Counter(song for songs in found for song in songs)) for group, found in groups.items()}
