"""Loads stopped after each of their writes and run again, on small made-up rows."""

from __future__ import annotations

import os

import pytest

from tracklake import model, workspace
from tracklake.plans import serving
from tracklake.sources.tables import read_known

ROWS = {
    "artist": [{"artist_id": "a1", "artist_name": "One"}, {"artist_id": "a2", "artist_name": "Two"}, {"artist_id": "a3"}],
    "album": [{"album_id": "b1", "album_name": "First"}, {"album_name": "No id"}],
    "song": [
        {"song_id": "s1", "song_name": "Kept", "album_id": "b1", "artist_id": "a1"},
        {"song_id": "s2", "song_name": "No such artist", "album_id": "b1", "artist_id": "a3"},
        {"song_id": "s3", "song_name": "Alone"},
    ],
}


class Stopped(Exception):
    pass


def _state(spark, srv, decisions):
    tables = {s.name: sorted(map(str, srv.table(spark, s.name).collect())) for s in model.SERVING_TABLES}
    return tables, sorted(map(str, decisions.collect())), sorted(map(str, serving.quarantined(spark, srv).collect()))


def _open(spark):
    folder = workspace.new_folder(spark, "test-load")
    srv = serving.open_serving(spark, folder, serving.namespace_for(folder))
    return srv


def _stop_after(monkeypatch, n):
    """Let ``n`` writes of a load happen, then stop it."""
    left = [n]

    def counted(write):
        def run(*args):
            write(*args)
            left[0] -= 1
            if left[0] == 0:
                raise Stopped

        return run

    monkeypatch.setattr(serving, "_finish_step", counted(serving._finish_step))
    monkeypatch.setattr(serving, "_quarantine", counted(serving._quarantine))
    monkeypatch.setattr(serving.store, "append", counted(serving.store.append))


@pytest.mark.parametrize("strict", [False, True])
def test_a_load_stopped_after_any_write_is_completed(spark, monkeypatch, strict):
    rows = {name: [r for r in found if not strict or r.get("song_id") != "s2" and len(r) > 1] for name, found in ROWS.items()}
    batch = {s.name: spark.createDataFrame(rows[s.name], s.ddl()) for s in model.SERVING_TABLES}
    srv = _open(spark)
    whole = _state(spark, srv, serving.load(spark, batch, srv, "x", strict))
    assert [len(whole[0][name]) for name in ("artist", "album", "song")] == [2, 1, 2]
    assert len(whole[2]) == (0 if strict else 3)
    for n in range(1, 10) if not strict else (4, 6):
        srv = _open(spark)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_after(patch, n)
            serving.load(spark, batch, srv, "x", strict)
        assert _state(spark, srv, serving.load(spark, batch, srv, "x", strict)) == whole, n


def test_the_increment_mark_keeps_microseconds(spark):
    state = workspace.new_folder(spark, "test-mark")
    docs = spark.sql("SELECT 7L AS doc_uid, 'x' AS path, timestamp '2024-01-02 03:04:05.123456' AS landed_at, '{\"items\":[]}' AS body")
    serving.normalize_increment(spark, docs, state)
    assert serving.last_commit(spark, state)["mark_at"] == docs.first()["landed_at"]
