"""Page fetching on executors, with a fetch function built here over made-up pages."""

from __future__ import annotations

import pytest

from tracklake.sources.api import as_page_rows, fetch_pages
from tracklake.sources.reader import PageStreamReader, page_source
from tracklake import workspace
from tracklake.plans import normalize
from tracklake.operators.entries import explode_items

# Made-up API pages: playlist "p1" has three pages, "p2" one page with no items body.
PAGES = {
    ("p1", None): {"items": [{"track": {"id": "t1"}}, {"track": {"id": "t2"}}], "next": "p1?page=1", "total": 5},
    ("p1", "p1?page=1"): {"items": [{"track": {"id": "t3"}}, {"track": None}], "next": "p1?page=2", "total": 5},
    ("p1", "p1?page=2"): {"items": [{"track": {"id": "t1", "name": "Ünïcode"}}], "next": None, "total": 5},
    ("p2", None): {"items": None, "next": None, "total": 0},
}


def fake_fetch(playlist_id, link):
    return PAGES[(playlist_id, link)]


def test_fetch_follows_next_links(spark):
    ids = spark.createDataFrame([("p1",), ("p2",), ("p1",), ("",)], "playlist_id string")
    pages = as_page_rows(fetch_pages(ids, fake_fetch, partitions=2)).collect()
    got = sorted((r.playlist_id, r.page_no, r.next, None if r.items is None else len(r.items)) for r in pages)
    assert got == [("p1", 0, "p1?page=1", 2), ("p1", 1, "p1?page=2", 2), ("p1", 2, None, 1), ("p2", 0, None, None)]
    assert len({r.run_id for r in pages if r.playlist_id == "p1"}) == 1
    assert len({r.page_uid for r in pages}) == 4


def test_fetched_pages_normalize(spark):
    ids = spark.createDataFrame([("p1",)], "playlist_id string")
    pages = as_page_rows(fetch_pages(ids, fake_fetch, partitions=1))
    songs = normalize.songs_table(explode_items(pages, ["fetched_at", "page_uid"]), ["fetched_at", "page_uid"])
    assert sorted(r.song_id for r in songs.collect()) == ["t1", "t2", "t3"]


def test_fetch_errors_propagate(spark):
    def broken(playlist_id, link):
        raise RuntimeError("made-up outage")

    ids = spark.createDataFrame([("p1",)], "playlist_id string")
    with pytest.raises(Exception, match="made-up outage"):
        fetch_pages(ids, broken, partitions=1).collect()


def test_cycles_in_next_links_fail(spark):
    def cyclic(playlist_id, link):
        return {"items": [], "next": "again", "total": 1}

    ids = spark.createDataFrame([("p1",)], "playlist_id string")
    with pytest.raises(Exception, match="cycle"):
        fetch_pages(ids, cyclic, partitions=1).collect()


def made_up_pages(playlist_id, link):
    """Two pages for every playlist; a function without outside names, so that other processes can run it."""
    if link is None:
        return {"items": [{"track": {"id": playlist_id + "-1"}}], "next": "second", "total": 2}
    return {"items": [{"track": {"id": playlist_id + "-2"}}], "next": None, "total": 2}


def _tracks(pages):
    return sorted((r.playlist_id, r.page_no, r["items"][0].track.id) for r in as_page_rows(pages).collect())


def test_pages_as_a_data_source(spark):
    spark.dataSource.register(page_source(lambda playlist_id, link: {"items": [{"track": {"id": f"{playlist_id}-{2 if link else 1}"}}], "next": None if link else "second", "total": 2}))
    want = [(p, n, f"{p}-{n + 1}") for p in ("a", "b", "c") for n in (0, 1)]
    source = lambda reader: reader.format("playlist_pages").option("playlists", "a, b,,c,a").option("partitions", 2)
    pages = source(spark.read).load()
    assert _tracks(pages) == want
    assert spark.read.format("playlist_pages").load().count() == 0

    folder = workspace.new_folder(spark, "test-page-stream")
    for _ in range(2):  # The second run finds nothing new in the same period.
        stream = source(spark.readStream).option("every", 10**9).load().writeStream.format("parquet")
        stream.option("checkpointLocation", f"{folder}/state").trigger(once=True).start(f"{folder}/pages").awaitTermination(60)
        assert _tracks(spark.read.parquet(f"{folder}/pages")) == want


def test_a_period_fetched_again_keeps_its_run():
    reader = PageStreamReader(made_up_pages, {"playlists": "a,b", "every": "60"})
    runs = [[row[:3] for part in reader.partitions({"period": 4}, {"period": 7}) for row in reader.read(part)] for _ in range(2)]
    assert runs[0] == runs[1] and {row[2].timestamp() for row in runs[0]} == {420}
