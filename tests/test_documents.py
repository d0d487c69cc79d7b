"""Normalizing landed documents: a made-up edge-case document with exact
expected tables, and validation of malformed bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tracklake.plans import normalize

# Made up for the test: seven entries covering a full entry, a conflicting
# duplicate, empty credits, NULL credits, a NULL track, a track without ids,
# and a track without a name, with a bad date and a first credit without id.
EDGE = {
    "items": [
        {"added_at": "2024-03-01T23:30:00Z", "track": {"id": "t1", "name": "Canção", "duration_ms": 200000, "popularity": 80,
            "external_urls": {"web": "u/t1"},
            "album": {"id": "al1", "name": "Day", "release_date": "1999-07-15", "total_tracks": 10, "external_urls": {"web": "u/al1"}},
            "artists": [{"id": "ar1", "name": "Lead", "external_urls": {"web": "u/ar1"}}, {"id": "ar2", "name": "Guest", "external_urls": {}}]}},
        {"added_at": "2024-03-05T10:00:00Z", "track": {"id": "t1", "name": "Canção", "duration_ms": 200000, "popularity": 81,
            "album": {"id": "al1", "name": "Day (reissue)", "release_date": "1999-07-15", "total_tracks": 10},
            "artists": [{"id": "ar1", "name": "Lead renamed"}]}},
        {"added_at": "2024-03-06T23:30:00-05:00", "track": {"id": "t2", "name": "Empty credits", "duration_ms": 180000, "popularity": 0,
            "album": {"id": "al2", "name": "Year", "release_date": "1999", "total_tracks": 1}, "artists": []}},
        {"added_at": None, "track": {"id": "t3", "name": "Null credits", "duration_ms": 90000, "popularity": 5,
            "album": {"id": "al3", "name": "Month", "release_date": "1999-07", "total_tracks": 2}, "artists": None}},
        {"added_at": "2024-03-07T00:00:00Z", "track": None},
        {"added_at": "2024-03-08T00:00:00Z", "track": {"id": None, "name": "Local file", "duration_ms": 1000, "popularity": 0,
            "album": {"id": None, "name": "Local album"}, "artists": [{"id": None, "name": "Local artist"}]}},
        {"added_at": "2024-03-09T00:00:00Z", "unknown_field": 1, "track": {"id": "t4", "name": None, "duration_ms": 60000, "popularity": 7,
            "album": {"id": "al4", "name": "Bad date", "release_date": "2023-02-30", "total_tracks": 3},
            "artists": [{"id": None, "name": "No id"}, {"id": "ar3", "name": "Second"}]}},
    ]
}

LANDED = "doc_uid bigint, path string, landed_at timestamp, body string"


def test_missing_items_column_is_named(spark):
    import pytest

    from tracklake.operators.entries import explode_items

    df = spark.createDataFrame([(1,)], "doc_uid bigint")
    with pytest.raises(ValueError, match="items"):
        explode_items(df, ["doc_uid"])


def test_normalize_files_replaces_the_tables(spark, tmp_path):
    raw, out = tmp_path / "raw", str(tmp_path / "out")
    raw.mkdir()
    (raw / "a.json").write_text(json.dumps(EDGE))
    (raw / "broken.json").write_text("{")
    tables = normalize.read_tables(spark, normalize.normalize_files(spark, str(raw), out))
    assert sorted(r.song_id for r in tables["song"].collect()) == ["t1", "t2", "t3", "t4"]
    (raw / "a.json").write_text(json.dumps({"items": EDGE["items"][:1]}, indent=1))
    tables = normalize.read_tables(spark, normalize.normalize_files(spark, str(raw / "a.json"), out))
    assert [r.song_id for r in tables["song"].collect()] == ["t1"]
    assert [r.song_id for r in normalize.current_tables(spark, out)["song"].collect()] == ["t1"]


def test_a_stopped_run_leaves_the_earlier_tables(spark, tmp_path, monkeypatch):
    raw, out = tmp_path / "a.json", str(tmp_path / "out")
    raw.write_text(json.dumps(EDGE))
    with pytest.raises(FileNotFoundError):
        normalize.current_tables(spark, out)
    normalize.normalize_files(spark, str(raw), out)
    before = {name: sorted(map(str, df.collect())) for name, df in normalize.current_tables(spark, out).items()}
    raw.write_text('{"items":[]}')
    write = normalize.write_tables

    def stop(tables, folder):
        write(tables, folder)
        raise KeyboardInterrupt

    monkeypatch.setattr(normalize, "write_tables", stop)
    with pytest.raises(KeyboardInterrupt):
        normalize.normalize_files(spark, str(raw), out)
    assert {name: sorted(map(str, df.collect())) for name, df in normalize.current_tables(spark, out).items()} == before
