"""Row-level views of the raw feed: ids, names, dates and unnested entries.

Each is a projection (plus at most one distinct or count per value), so it
runs in the scan's code-generated stage with one partial-aggregated shuffle
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import first_artist_id, link_to_id, parse_date_text, snapshot_name
from tracklake.operators.entries import explode_credits, explode_items
from tracklake.sources.tables import read_links, read_pages


def link_ids(spark: SparkSession, root: str) -> DataFrame:
    """Playlist id of every distinct submitted link text, with its request count."""
    links = read_links(spark, root)
    return links.groupBy("link").agg(F.count(F.lit(1)).alias("n_requests")).select(
        "link", link_to_id(F.col("link")).alias("playlist_id"), "n_requests"
    )


def run_snapshot_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot name of each fetch run, from the run's earliest fetch time in UTC."""
    pages = read_pages(spark, root, ["run_id", "fetched_at"])
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    return runs.select("run_id", "fetched_at", snapshot_name(F.col("fetched_at")).alias("snapshot"))


def release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw album release text with the date it stands for."""
    pages = read_pages(spark, root, ["items.track.album.release_date"])
    texts = explode_items(pages, []).select(F.col("item.track.album.release_date").alias("release_text"))
    texts = texts.where(F.col("release_text").isNotNull()).distinct()
    return texts.select("release_text", parse_date_text(F.col("release_text")).alias("parsed_date"))


def added_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw added-at text with the calendar date written in it."""
    pages = read_pages(spark, root, ["items.added_at"])
    texts = explode_items(pages, []).select(F.col("item.added_at").alias("added_text"))
    texts = texts.where(F.col("added_text").isNotNull()).distinct()
    return texts.select("added_text", parse_date_text(F.col("added_text")).alias("added_date"))


def first_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's track id and the id of its first credited artist."""
    pages = read_pages(spark, root, ["page_uid", "items.track.id", "items.track.artists.id"])
    return explode_items(pages, ["page_uid"]).select(
        "page_uid",
        "pos",
        F.col("item.track.id").alias("song_id"),
        first_artist_id(F.col("item.track")).alias("artist_id"),
    )


def playlist_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every page row, with its place in the playlist."""
    pages = read_pages(
        spark,
        root,
        ["page_uid", "run_id", "playlist_id", "page_no", "items.added_at", "items.track.id", "items.track.album.id"],
    )
    return explode_items(pages, ["page_uid", "run_id", "playlist_id", "page_no"]).select(
        "page_uid",
        "pos",
        "run_id",
        "playlist_id",
        (F.col("page_no").cast("bigint") * 100 + F.col("pos")).alias("entry_no"),
        F.col("item.track.id").alias("song_id"),
        F.col("item.track.album.id").alias("album_id"),
        F.col("item.added_at").alias("added_at"),
        F.col("item.track").isNull().alias("is_null_track"),
    )


def song_artist_credits(spark: SparkSession, root: str) -> DataFrame:
    """Bridge of entries to credited artists with credit position; an entry
    without credits keeps one row with NULL artist columns."""
    pages = read_pages(spark, root, ["page_uid", "items.track.id", "items.track.artists.id", "items.track.artists.name"])
    entries = explode_items(pages, ["page_uid"]).withColumn("song_id", F.col("item.track.id"))
    credits = explode_credits(entries, ["page_uid", "pos", "song_id"], outer=True)
    return credits.select(
        "page_uid",
        "pos",
        "artist_pos",
        "song_id",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
    )
