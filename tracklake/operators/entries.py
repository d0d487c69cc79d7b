"""Unnesting of playlist entries and artist credits.

An *entries* frame has one row per element of an ``items`` array: the page
(or document) columns the caller keeps, ``pos`` (0-based array position) and
``item`` (the element struct).  A *credits* frame adds one row per element of
``item.track.artists`` with ``artist_pos``.

These are narrow transformations: explode and projection fuse into the scan's
code-generated stage and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions import first_artist_id, parse_date_text


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` unchanged, or ``ValueError`` naming the missing top-level columns
    (case-sensitive), raised while the plan is built, before any job runs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no column {missing} among {df.columns}")
    return df


def explode_items(df: DataFrame, keep: list[str], items: str = "items") -> DataFrame:
    """One row per element of ``items``; NULL or empty arrays give no rows."""
    require_columns(df, [*keep, items])
    return df.select(*keep, F.posexplode(items).alias("pos", "item"))


def explode_credits(entries: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per credited artist of each entry.

    With ``outer`` an entry whose track is NULL or whose artists are NULL or
    empty keeps exactly one row with NULL ``artist_pos`` and ``artist``.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    return entries.select(*keep, gen(F.col("item.track.artists")).alias("artist_pos", "artist"))


def song_columns() -> list[Column]:
    """The songs table columns of an entry."""
    t = F.col("item.track")
    return [
        t["id"].alias("song_id"),
        t["name"].alias("song_name"),
        t["duration_ms"].alias("duration_ms"),
        t["external_urls"]["web"].alias("url"),
        t["popularity"].alias("popularity"),
        parse_date_text(F.col("item.added_at")).alias("song_added"),
        t["album"]["id"].alias("album_id"),
        first_artist_id(t).alias("artist_id"),
    ]


def album_columns() -> list[Column]:
    """The albums table columns of an entry (all NULL for a NULL track)."""
    a = F.col("item.track.album")
    return [
        a["id"].alias("album_id"),
        a["name"].alias("album_name"),
        parse_date_text(a["release_date"]).alias("release_date"),
        a["total_tracks"].alias("total_tracks"),
        a["external_urls"]["web"].alias("url"),
    ]


def artist_columns() -> list[Column]:
    """The artists table columns of a credit."""
    a = F.col("artist")
    return [a["id"].alias("artist_id"), a["name"].alias("artist_name"), a["external_urls"]["web"].alias("external_url")]


# Item fields each table needs, for pruned reads.
SONG_FIELDS = [
    "items.added_at",
    "items.track.id",
    "items.track.name",
    "items.track.duration_ms",
    "items.track.popularity",
    "items.track.external_urls.web",
    "items.track.album.id",
    "items.track.artists.id",
]
ALBUM_FIELDS = [
    "items.track.album.id",
    "items.track.album.name",
    "items.track.album.release_date",
    "items.track.album.total_tracks",
    "items.track.album.external_urls.web",
]
ARTIST_FIELDS = [
    "items.track.artists.id",
    "items.track.artists.name",
    "items.track.artists.external_urls.web",
]
