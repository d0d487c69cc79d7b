"""The three normalized tables against SQL that states the same tie-break."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck, sql_text
from tracklake.plans import normalize

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(params=ROOTS)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.mark.parametrize(
    "name, build",
    [
        ("songs_table", normalize.songs_from_pages),
        ("albums_table", normalize.albums_from_pages),
        ("artists_table", normalize.artists_from_pages),
    ],
)
def test_table_matches_sql(spark, root, name, build):
    assert_same(build(spark, root), duck(root), sql_text(name))


def test_keys_are_unique(spark, sf):
    songs = normalize.songs_from_pages(spark, sf)
    assert songs.count() == songs.select("song_id").distinct().count()
    albums = normalize.albums_from_pages(spark, sf)
    assert albums.where("album_id IS NULL").count() == 1
