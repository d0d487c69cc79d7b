"""Fetching whole playlists, page by page, and keeping what came back.

How pages are fetched is up to the caller: a function from a table of playlist
ids to a table of pages (``PAGES``).  ``sources.api.live_pages`` asks a web
service from the executors; ``recorded_pages`` follows the links in answers
that were stored earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake import model, workspace
from tracklake.functions import strip_blanks
from tracklake.plans.runs import requested_playlists
from tracklake.sources.api import LIVE_PAGES
from tracklake.sources.documents import STRICT
from tracklake.sources.tables import read_links, table_path

#: One fetched page. ``complete`` tells whether its playlist was fetched to the end.
PAGES = LIVE_PAGES

Fetch = Callable[[DataFrame], DataFrame]

FIRST_PAGE = "https://api.example.test/v1/playlists/%s/tracks?offset=0&limit=100"


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Answers of the web API as received."""
    return spark.read.schema("response_uid long, url string, responded_at timestamp, status int, body string").parquet(table_path(root, "api_responses"))


def usable_answers(responses: DataFrame) -> DataFrame:
    """Each URL's earliest answer that is a page: ``url``, ``response_uid`` and ``next``, null on a last page.

    A page is one JSON object with an ``items`` array and a ``next`` member,
    answered with status 200.
    """
    body = strip_blanks("body")
    # As the only element of an array, a text with anything after its object is no longer valid.
    objects = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<items:array<string>,next:string>>", STRICT)
    found = responses.where("status = 200").select("url", "responded_at", "response_uid", body.alias("body"), objects.alias("o"))
    page = F.col("body").startswith("{") & (F.size("o") == 1) & F.col("o")[0]["items"].isNotNull() & F.array_contains(F.json_object_keys("body"), "next")
    first = F.min(F.struct("responded_at", "response_uid", F.nullif(F.col("o")[0]["next"], F.lit("")).alias("next")))
    return found.where(page).groupBy("url").agg(first.alias("a")).select("url", "a.response_uid", "a.next")


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Walk from each start along links: (playlist_id, page_no, url) for every page reached.

    ``starts`` has ``playlist_id`` and ``url``, ``links`` each known page's
    ``url`` and ``next``.  A walk ends at a page without a next one, before an
    unknown page, and before a page that it met already.  Every round doubles
    the pages known of each walk, so the longest one sets the number of rounds
    by its logarithm.
    """
    walks = workspace.materialize(starts.join(links, "url", "left_semi").select("playlist_id", F.lit(0).alias("page_no"), "url"))
    known = links.select(F.col("url").alias("to"))
    jumps = workspace.materialize(links.select("url", F.col("next").alias("to")).join(known, "to", "left_semi").select("url", "to"))
    size, closed = 1, []
    while True:
        more = workspace.materialize(walks.join(jumps, "url").select("playlist_id", (F.col("page_no") + size).alias("page_no"), F.col("to").alias("url")))
        if more.isEmpty():
            break
        size *= 2
        met = walks.unionByName(more).withColumn("first", F.min("page_no").over(Window.partitionBy("playlist_id", "url")))
        again = F.min(F.when(F.col("first") < F.col("page_no"), F.col("page_no"))).over(Window.partitionBy("playlist_id"))
        met = workspace.materialize(met.select("playlist_id", "page_no", "url", again.alias("again")))
        closed.append(met.where("page_no < again").drop("again"))
        walks = met.where("again IS NULL").drop("again")
        ahead = jumps.select(F.col("url").alias("to"), F.col("to").alias("later"))
        jumps = workspace.materialize(jumps.join(ahead, "to").select("url", F.col("later").alias("to")))
    for part in closed:
        walks = walks.unionByName(part)
    return walks


def recorded_pages(responses: DataFrame, first_page: str = FIRST_PAGE) -> Fetch:
    """Fetches playlists from stored answers. ``first_page`` is the URL of a first page, with %s for the playlist's id."""

    def fetch(ids: DataFrame) -> DataFrame:
        before, after = first_page.split("%s")
        starts = ids.select("playlist_id", F.concat(F.lit(before), "playlist_id", F.lit(after)).alias("url"))
        answers = workspace.materialize(usable_answers(responses))
        reached = follow_links(starts, answers).join(answers, "url")
        ended = F.max(F.col("next").isNull()).over(Window.partitionBy("playlist_id"))
        reached = reached.select("playlist_id", "page_no", "response_uid", ended.alias("complete"))
        items = F.get_json_object("body", "$.items")
        pages = workspace.join_bounded(responses.select("response_uid", F.col("responded_at").alias("fetched_at"), "body"), reached, "response_uid")
        pages = pages.withColumn("items_json", items).withColumn("n_items", F.json_array_length("items_json").cast("long"))
        return pages.select(*[field.split()[0] for field in PAGES.split(", ")])

    return fetch


def store_pages(ids: DataFrame, fetch: Fetch, folder: str, fetch_id: str) -> DataFrame:
    """Fetch playlists, append their pages to the page table in ``folder``, and give those of this fetch.

    The fetch's id names its part of the table, so a fetch that is done again
    replaces its own pages alone.
    """
    part = f"{folder}/pages/fetch={fetch_id}"
    fetch(ids).write.mode("overwrite").parquet(part)
    return ids.sparkSession.read.schema(PAGES).parquet(part)


def broken_playlists(ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Playlists that were not fetched to the end, with the number of pages that did arrive."""
    per = pages.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n_pages"), F.max("complete").alias("complete"))
    found = ids.select("playlist_id").join(per, "playlist_id", "left").where("complete IS NOT TRUE")
    return found.select("playlist_id", F.coalesce("n_pages", F.lit(0)).alias("n_pages"))


def page_items(pages: DataFrame) -> DataFrame:
    """Stored pages with their entries parsed as ``items``, in the declared schema."""
    return pages.withColumn("items", F.from_json("items_json", model.ITEMS, STRICT))


def fetch_live_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every requested playlist to its end, store all pages and report the playlists whose fetch broke."""
    folder = workspace.new_folder(spark, "live_pages")
    ids = workspace.materialize(requested_playlists(read_links(spark, root)))
    pages = store_pages(ids, recorded_pages(read_responses(spark, root)), folder, "0")
    broken_playlists(ids, pages).write.parquet(f"{folder}/broken")
    return pages.drop("fetched_at")
