"""Fetching playlists from stored answers and from a web service. Answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from tracklake.plans import fetching
from tracklake.sources.api import live_pages

RESPONSES = "response_uid long, url string, responded_at timestamp, status int, body string"


def page(next_url, *items, **more):
    return json.dumps({"items": list(items), "next": next_url, **more})


def walk(answers: dict[str, tuple], first: str):
    """Pages from a first URL on, and whether the end was reached."""
    found, url, seen = [], first, set()
    while url and url in answers and url not in seen:
        seen.add(url)
        found.append(answers[url])
        url = answers[url][1]
    return found, bool(found) and not url


def test_pages_of_all_playlists_are_followed_to_their_end(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [
        ("u/a", 500, page(None)), ("u/a", 200, '{"items":[1'), ("u/a", 200, page("a2", {"x": 1.5, "new": None})), ("u/a", 200, page(None)),
        ("a2", 200, page("a3")), ("a3", 200, page("", {"id": "ü"})),
        ("u/loop", 200, page("l2")), ("l2", 200, page("l3")), ("l3", 200, page("l2")),
        ("u/gap", 200, page("g2", "text")), ("g2", 200, page("nowhere")),
        ("u/into", 200, page("a2")), ("u/none", 404, page(None)), ("u/odd", 200, '{"items":"[1]","next":null}'), ("u/odd", 200, '{"items":[1]}'),
        *[(f"u/long{i or ''}".replace("u/long", "u/long" if not i else "long"), 200, page(f"long{i + 1}" if i < 36 else None)) for i in range(37)],
    ]
    responses = spark.createDataFrame([(i, url, first + dt.timedelta(seconds=i), status, body) for i, (url, status, body) in enumerate(rows)], RESPONSES)
    ids = spark.createDataFrame([(x,) for x in ("a", "loop", "gap", "into", "none", "odd", "long", "unknown")], "playlist_id string")
    pages = fetching.recorded_pages(responses, "u/%s")(ids).orderBy("playlist_id", "page_no").collect()
    found = defaultdict(list)
    for row in pages:
        assert row.page_no == len(found[row.playlist_id]) and row.n_items == len(json.loads(row.items_json))
        found[row.playlist_id].append((row.response_uid, row.complete))
    assert found == {
        "a": [(2, True), (4, True), (5, True)], "loop": [(6, False), (7, False), (8, False)], "gap": [(9, False), (10, False)], "into": [(11, True), (4, True), (5, True)],
        "long": [(i, True) for i in range(15, 52)],
    }
    assert json.loads(next(row.items_json for row in pages if row.response_uid == 2)) == [{"x": 1.5, "new": None}]
    table = spark.createDataFrame(pages, fetching.PAGES)
    assert {tuple(row) for row in fetching.broken_playlists(ids, table).collect()} == {("loop", 3), ("gap", 2), ("none", 0), ("odd", 0), ("unknown", 0)}


def test_a_web_service_with_faults(spark, tmp_path):
    service = {
        ("good", None): {"items": [{"new": 1}], "next": "2"}, ("good", "2"): {"items": [], "next": None},
        ("cycle", None): {"items": [1], "next": "2"}, ("cycle", "2"): {"items": [2], "next": "2"}, ("stops", None): {"items": [1], "next": "2"},
    }

    def fetch(playlist_id, link):
        if (playlist_id, link) not in service:
            raise ConnectionError("made-up fault")
        return service[playlist_id, link]

    ids = spark.createDataFrame([("good",), ("cycle",), ("stops",), ("missing",), ("good",), ("",)], "playlist_id string")
    for _ in range(2):  # The same fetch again replaces its own pages.
        pages = fetching.store_pages(ids, live_pages(fetch, partitions=2), str(tmp_path), "first")
    assert sorted((r.playlist_id, r.page_no, r.items_json, r.complete) for r in pages.collect()) == [
        ("cycle", 0, "[1]", False), ("cycle", 1, "[2]", False), ("good", 0, '[{"new": 1}]', True), ("good", 1, "[]", True), ("stops", 0, "[1]", False),
    ]
