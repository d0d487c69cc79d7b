"""The paged web API as a Spark data source, for batches and for streams.

    spark.dataSource.register(page_source(fetch))
    spark.read.format("playlist_pages").option("playlists", "id1,id2").load()
    spark.readStream.format("playlist_pages").option("playlists", "id1,id2").option("every", 3600).load()

The rows are those of ``sources.api.fetch_pages``, which is the way to go for
playlist ids that lie in a table.  Options:

* ``playlists``: ids, with commas between them; repeated and empty ones count once and not at all.
* ``partitions``: number of tasks that fetch side by side (8).
* ``every``: seconds from one fetch of a stream to the next (3600).

A stream fetches all playlists once a period.  Its offsets are the numbers of the
periods since 1970, so a batch that runs again after a failure gives its runs the
same ``run_started_at``, and page resolution keeps one copy of each page.  After a
pause one fetch stands for all periods missed, as the API tells the present only.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tracklake.sources.api import FETCHED, PageFetcher, playlist_pages


@dataclass
class Playlists(InputPartition):
    """Playlists that one task fetches, and when their runs count as started (seconds since 1970)."""

    ids: list[str]
    started: float


class _Pages:
    """What batches and streams share."""

    def __init__(self, fetch: PageFetcher, options: dict[str, str]):
        self.fetch = fetch
        self.ids = sorted({name.strip() for name in options.get("playlists", "").split(",")} - {""})
        self.tasks = int(options.get("partitions", 8))
        self.every = int(options.get("every", 3600))
        if self.tasks < 1 or self.every < 1:
            raise ValueError("partitions and every must be 1 or more")

    def split(self, started: float) -> list[Playlists]:
        parts = [Playlists(self.ids[k :: self.tasks], started) for k in range(min(self.tasks, len(self.ids)))]
        return parts or [Playlists([], started)]

    def read(self, partition: Playlists) -> Iterator[tuple]:
        started = dt.datetime.fromtimestamp(partition.started, dt.timezone.utc)
        for playlist_id in partition.ids:
            yield from playlist_pages(self.fetch, playlist_id, started)


class PageReader(_Pages, DataSourceReader):
    """All pages of the playlists as they are now."""

    def partitions(self) -> list[Playlists]:
        return self.split(time.time())


class PageStreamReader(_Pages, DataSourceStreamReader):
    """All pages of the playlists, again in every period."""

    def initialOffset(self) -> dict:
        return {"period": int(time.time()) // self.every - 1}

    def latestOffset(self) -> dict:
        return {"period": int(time.time()) // self.every}

    def partitions(self, start: dict, end: dict) -> list[Playlists]:
        return self.split(end["period"] * self.every)


def page_source(fetch: PageFetcher, name: str = "playlist_pages") -> type[DataSource]:
    """A data source called ``name`` that gets its pages from ``fetch``; the function must be picklable."""

    class PageSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return FETCHED

        def reader(self, schema) -> DataSourceReader:
            return PageReader(fetch, self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return PageStreamReader(fetch, self.options)

    return PageSource
