"""Fetching playlist pages from a paged web API on the executors.

For each playlist id the first page is requested, then every ``next`` link
until there is none; errors of the fetch function propagate and fail the
task (Spark retries it).  The playlists are spread over ``partitions`` tasks
with ``mapInPandas``, so fetching runs in parallel on the executors and the
driver only plans.  The fetch function is supplied by the caller: it is the
single place that knows the API, its authentication and its rate limits.

A retried task fetches its playlists again, so land the result (append it to
the page table) before reusing it; page resolution then keeps one copy of
every page.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake import model

# (playlist_id, next link or None for the first page) -> {"items": [...], "next": str | None, "total": int}
PageFetcher = Callable[[str, "str | None"], Mapping]

FETCHED = "playlist_id string, page_no int, run_started_at timestamp, fetched_at timestamp, total bigint, next string, items_json string"


COLUMNS = [field.split()[0] for field in FETCHED.split(", ")]


def playlist_pages(fetch: PageFetcher, playlist_id: str, started: dt.datetime) -> Iterator[tuple]:
    """Every page of one playlist, as rows of ``FETCHED``."""
    link, seen, page_no = None, set(), 0
    while True:
        page = fetch(playlist_id, link)
        items = page.get("items")
        text = None if items is None else json.dumps(items, ensure_ascii=False)
        link = page.get("next")
        yield playlist_id, page_no, started, dt.datetime.now(dt.timezone.utc), page.get("total"), link, text
        if not link:
            return
        if link in seen:
            raise ValueError(f"page links of playlist {playlist_id} form a cycle at {link}")
        seen.add(link)
        page_no += 1


def _fetch_all(fetch: PageFetcher) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for playlist_id in batch["playlist_id"]:
                yield pd.DataFrame(playlist_pages(fetch, playlist_id, dt.datetime.now(dt.timezone.utc)), columns=COLUMNS)

    return run


def fetch_pages(ids: DataFrame, fetch: PageFetcher, partitions: int | None = None) -> DataFrame:
    """One row per fetched page of every distinct, non-empty ``playlist_id`` of ``ids``.

    Each distinct id is fetched once.  ``items_json`` is the page's item list
    as JSON text (NULL when the body had none).
    """
    distinct = ids.select("playlist_id").where(F.col("playlist_id") != "").distinct()
    n = partitions or ids.sparkSession.sparkContext.defaultParallelism
    return distinct.repartition(n, "playlist_id").mapInPandas(_fetch_all(fetch), FETCHED)


def as_page_rows(fetched: DataFrame) -> DataFrame:
    """Fetched pages in the page-table layout, items parsed with the declared schema.

    A fetch run is one playlist fetched by one task; ``run_id`` and
    ``page_uid`` are hashes of the playlist id, the run start and the page
    number.
    """
    run_id = F.xxhash64("playlist_id", "run_started_at")
    return fetched.select(
        F.xxhash64("playlist_id", "run_started_at", "page_no").alias("page_uid"),
        run_id.alias("run_id"),
        "playlist_id",
        "page_no",
        "fetched_at",
        "total",
        "next",
        F.from_json("items_json", model.ITEMS).alias("items"),
    )


def live_pages(fetch: PageFetcher, attempts: int = 3, partitions: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """A function from playlist ids to fetched pages, for ``plans.fetching``, that asks a web service.

    A page that can't be had (an ``OSError`` or ``ValueError`` of ``fetch``, or
    no list of items) is asked for again up to ``attempts`` times.  After that,
    or where links lead back to a page, the playlist ends there and is marked
    as incomplete; the pages before stay.  Items keep all their fields.
    """

    def page_of(playlist_id: str, link: str | None) -> Mapping | None:
        for _ in range(attempts):
            try:
                page = fetch(playlist_id, link)
            except (OSError, ValueError):
                continue
            if isinstance(page.get("items"), list):
                return page
        return None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for playlist_id in batch["playlist_id"]:
                rows, link, seen = [], None, {None}
                while page := page_of(playlist_id, link):
                    now = dt.datetime.now(dt.timezone.utc)
                    rows.append((playlist_id, len(rows), None, now, len(page["items"]), json.dumps(page["items"], ensure_ascii=False)))
                    link = page.get("next") or None
                    if link in seen:
                        break
                    seen.add(link)
                pages = pd.DataFrame(rows, columns=["playlist_id", "page_no", "response_uid", "fetched_at", "n_items", "items_json"])
                yield pages.assign(complete=bool(page) and link is None)

    def pages(ids: DataFrame) -> DataFrame:
        distinct = ids.select("playlist_id").where(F.col("playlist_id") != "").distinct()
        return distinct.repartition(partitions or ids.sparkSession.sparkContext.defaultParallelism, "playlist_id").mapInPandas(run, LIVE_PAGES)

    return pages


LIVE_PAGES = "playlist_id string, page_no int, response_uid long, fetched_at timestamp, n_items long, items_json string, complete boolean"
