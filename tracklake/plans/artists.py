"""Artist-centred reports: song and playlist reach, orphans, first sightings,
album-artist links and the co-credit graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions import first_artist_id, parse_date_text
from tracklake.operators.entries import explode_credits, explode_items
from tracklake.operators.graph import connected_components
from tracklake.sources.tables import read_known, read_pages


def credits_with_lead(spark: SparkSession, root: str, fields: list[str], keep: list[str]) -> DataFrame:
    """Credits with a non-NULL artist id over every page row, with ``is_lead``
    (the artist is the entry's first artist) and the entry's ``song_id``."""
    pages = read_pages(spark, root, [*keep, "items.track.id", "items.track.artists.id", *fields])
    entries = explode_items(pages, keep).withColumn("lead_id", first_artist_id(F.col("item.track")))
    credits = explode_credits(entries.withColumn("song_id", F.col("item.track.id")), [*keep, "pos", "song_id", "lead_id", "item"])
    return credits.where(F.col("artist.id").isNotNull()).select(
        *keep,
        "pos",
        "item",
        "song_id",
        F.col("artist.id").alias("artist_id"),
        F.coalesce(F.col("artist.id") == F.col("lead_id"), F.lit(False)).alias("is_lead"),
    )


def artist_song_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per credited artist: songs it leads, songs it appears on, playlists it reaches."""
    c = credits_with_lead(spark, root, [], ["playlist_id"])
    # One row for each song of an artist and one for each playlist leave the map tasks, not one for each credit.
    songs = c.groupBy("artist_id", "song_id").agg(F.max("is_lead").alias("leads"))
    songs = songs.groupBy("artist_id").agg(
        F.count_if(F.col("leads") & F.col("song_id").isNotNull()).alias("n_lead"), F.count("song_id").alias("n_any")
    )
    return songs.join(artist_playlist_reach(spark, root), "artist_id")


def artist_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    c = credits_with_lead(spark, root, [], ["playlist_id"])
    return c.groupBy("artist_id").agg(F.countDistinct("playlist_id").alias("n_playlists"))


def top_artists_by_playlists(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` artists credited by the most distinct playlists (ties: lower id).

    Ordering plus limit plans as a per-partition top-k merged once, so only
    ``k`` rows per partition ever leave their task.
    """
    reach = artist_playlist_reach(spark, root)
    top = reach.orderBy(F.col("n_playlists").desc(), F.col("artist_id").asc()).limit(k)
    order = Window.orderBy(F.col("n_playlists").desc(), F.col("artist_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "artist_id", "n_playlists")


def orphan_artists(spark: SparkSession, root: str) -> DataFrame:
    """Credited artists never credited first on any entry, with their credit count."""
    c = credits_with_lead(spark, root, [], [])
    per = c.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_credits"), F.max("is_lead").alias("ever_lead"))
    return per.where(~F.col("ever_lead")).select("artist_id", "n_credits")


def artist_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Earliest added date and earliest fetch time of entries crediting each artist."""
    c = credits_with_lead(spark, root, ["items.added_at"], ["fetched_at"])
    return c.groupBy("artist_id").agg(
        F.min(parse_date_text(F.col("item.added_at"))).alias("first_added"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def album_artists(spark: SparkSession, root: str) -> DataFrame:
    """Albums linked to the artists credited first on their tracks."""
    pages = read_pages(spark, root, ["items.track.id", "items.track.album.id", "items.track.artists.id"])
    e = explode_items(pages, []).select(
        F.col("item.track.album.id").alias("album_id"),
        first_artist_id(F.col("item.track")).alias("artist_id"),
        F.col("item.track.id").alias("song_id"),
    )
    e = e.where(F.col("album_id").isNotNull() & F.col("artist_id").isNotNull())
    return e.groupBy("album_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.countDistinct("song_id").alias("n_songs")
    )


def collab_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(artist_a, artist_b, song_id) for every entry crediting both, a < b.

    Pairs are formed inside each entry's own credit list, which is bounded by
    the length of that list, never across entries.
    """
    pages = read_pages(spark, root, ["items.track.id", "items.track.artists.id"])
    e = explode_items(pages, [])
    ids = F.array_sort(F.array_distinct(F.filter(F.col("item.track.artists.id"), lambda x: x.isNotNull())))
    e = e.select(F.col("item.track.id").alias("song_id"), ids.alias("ids")).where(F.size("ids") >= 2)
    pairs = F.flatten(
        F.transform(
            "ids",
            lambda x, i: F.transform(
                F.slice("ids", i + 2, F.size("ids") - i - 1), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )
    return e.select("song_id", F.explode(pairs).alias("p")).select(
        F.col("p.a").alias("artist_a"), F.col("p.b").alias("artist_b"), "song_id"
    )


def artist_collab_edges(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of artists credited together, weighted by shared songs and entries."""
    return collab_pairs(spark, root).groupBy("artist_a", "artist_b").agg(
        F.countDistinct("song_id").alias("n_songs"), F.count(F.lit(1)).alias("n_items")
    )


def artist_collab_components(spark: SparkSession, root: str) -> DataFrame:
    """Collaboration clusters: connected components of the co-credit graph,
    each named by its smallest artist id."""
    pages = read_pages(spark, root, ["items.track.artists.id"])
    vertices = (
        explode_credits(explode_items(pages, []), [])
        .select(F.col("artist.id").alias("id"))
        .where("id IS NOT NULL")
        .distinct()
    )
    edges = collab_pairs(spark, root).select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst")).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("artist_id"), "component", "component_size")


def approx_artist_reach(spark: SparkSession, root: str, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct playlists crediting each artist (HyperLogLog sketches with
    ``2 ** log2_buckets`` buckets: a standard error of 0.8 % at 14).  The sketch of an
    artist on few playlists stays small and exact."""
    c = credits_with_lead(spark, root, [], ["playlist_id"])
    return c.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("playlist_id", log2_buckets)).alias("approx_playlists"))


def artist_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Each served artist with its songs, albums, playing time, popularity, release span and most popular song."""
    songs = read_known(spark, root, "song").where("artist_id IS NOT NULL")
    # Popular songs first, songs without popularity last, ties by id.
    rank = F.struct(F.col("popularity").isNull().alias("unknown"), (-F.col("popularity")).alias("p"), "song_id")
    per_song = songs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.sum("duration_ms").alias("total_ms"),
        F.avg(F.col("popularity").cast("double")).alias("avg_popularity"),
        F.min(rank)["song_id"].alias("top_song_id"),
    )
    albums = songs.select("artist_id", "album_id").where("album_id IS NOT NULL").distinct()
    released = read_known(spark, root, "album").groupBy("album_id").agg(F.min("release_date").alias("lo"), F.max("release_date").alias("hi"))
    per_album = albums.join(released, "album_id", "left").groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_albums"), F.min("lo").alias("first_release"), F.max("hi").alias("last_release")
    )
    known = read_known(spark, root, "artist").select("artist_id", "artist_name")
    found = known.join(per_song, "artist_id", "left").join(per_album, "artist_id", "left")
    return found.fillna(0, ["n_songs", "n_albums", "total_ms"]).select(
        "artist_id", "artist_name", "n_songs", "n_albums", "total_ms", "avg_popularity", "first_release", "last_release", "top_song_id"
    )
