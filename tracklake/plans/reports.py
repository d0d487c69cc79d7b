"""Album, release and popularity reports, and the approximate summaries.

The approximate queries use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): each map task
builds a sketch per group and only sketches cross the shuffle, so a playlist
holding a large share of all rows never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.functions import parse_date_text, release_precision, utc_date
from tracklake.operators.entries import explode_items
from tracklake.sources.tables import read_pages


def album_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per album: distinct tracks seen against its reported track count."""
    pages = read_pages(spark, root, ["items.track.id", "items.track.album.id", "items.track.album.total_tracks"])
    e = explode_items(pages, []).where(F.col("item.track.album.id").isNotNull())
    per = e.groupBy(F.col("item.track.album.id").alias("album_id")).agg(
        F.max("item.track.album.total_tracks").alias("total_tracks"),
        F.countDistinct("item.track.id").alias("n_songs"),
    )
    coverage = F.when(F.col("total_tracks") != 0, F.col("n_songs") / F.col("total_tracks"))
    return per.select("album_id", "total_tracks", "n_songs", coverage.cast("double").alias("coverage"))


def release_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct albums per release decade (earliest parsed release date per album)."""
    pages = read_pages(spark, root, ["items.track.album.id", "items.track.album.release_date"])
    e = explode_items(pages, []).where(F.col("item.track.album.id").isNotNull())
    albums = e.groupBy(F.col("item.track.album.id").alias("album_id")).agg(
        F.min(parse_date_text(F.col("item.track.album.release_date"))).alias("released")
    )
    decade = (F.floor(F.year("released") / 10) * 10).cast("int").alias("decade")
    return albums.groupBy(decade).agg(F.count(F.lit(1)).alias("n_albums"))


def release_precision_profile(spark: SparkSession, root: str) -> DataFrame:
    """How precisely albums state their release date: day, month, year, bad or missing."""
    pages = read_pages(spark, root, ["items.track.album.id", "items.track.album.release_date"])
    pairs = (
        explode_items(pages, [])
        .select(F.col("item.track.album.id").alias("album_id"), F.col("item.track.album.release_date").alias("t"))
        .where("album_id IS NOT NULL")
        .distinct()
    )
    return pairs.groupBy(release_precision(F.col("t")).alias("precision")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.countDistinct("album_id").alias("n_albums")
    )


def popularity_observations(spark: SparkSession, root: str) -> DataFrame:
    """(song_id, popularity, fetched_at, page_uid, pos) of every entry with both values."""
    pages = read_pages(spark, root, ["page_uid", "fetched_at", "items.track.id", "items.track.popularity"])
    e = explode_items(pages, ["page_uid", "fetched_at"])
    return e.select(
        F.col("item.track.id").alias("song_id"),
        F.col("item.track.popularity").alias("popularity"),
        "fetched_at",
        "page_uid",
        "pos",
    ).where("song_id IS NOT NULL AND popularity IS NOT NULL")


def song_popularity_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily (UTC) popularity range, mean and observation count of every song."""
    obs = popularity_observations(spark, root)
    return obs.groupBy("song_id", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.min("popularity").alias("min_pop"),
        F.max("popularity").alias("max_pop"),
        F.avg(F.col("popularity").cast("double")).alias("avg_pop"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def popularity_versions(obs: DataFrame) -> DataFrame:
    """Type-2 versions of each song's popularity from observations
    (song_id, popularity, fetched_at, page_uid, pos).

    Consecutive observations (ordered by fetched_at, page_uid, pos) with equal
    popularity form one version.  No window ever spans all observations of a
    song: windows run per (song, UTC day) bucket, and the day boundaries are
    stitched through per-song windows over one summary row per day.  A song
    observed in a large share of all entries is thereby split across its
    days instead of being sorted in one task.
    """
    key = ["fetched_at", "page_uid", "pos"]
    bucket = ["song_id", "day"]
    obs = obs.withColumn("day", utc_date(F.col("fetched_at")))

    # One shuffle of the observations: every later step on them runs where
    # the (song, day) buckets already are.
    in_bucket = Window.partitionBy(*bucket).orderBy(*key)
    flagged = obs.select(*bucket, *key, "popularity", F.lag("popularity").over(in_bucket).alias("prev"))
    # Candidates: changes inside a bucket, and the first observation of each bucket.
    candidates = flagged.where(F.col("prev").isNull() | (F.col("prev") != F.col("popularity")))
    # The popularity each bucket ends with, and the one the bucket before ended with.
    ends = flagged.groupBy(*bucket).agg(F.max(F.struct(*key, "popularity")).alias("last"))
    by_day = Window.partitionBy("song_id").orderBy("day")
    ends = ends.select(*bucket, F.lag(F.col("last.popularity")).over(by_day).alias("before"))
    starts = (
        candidates.join(ends, bucket)
        .where(F.col("prev").isNotNull() | F.col("before").isNull() | (F.col("before") != F.col("popularity")))
        .select(*bucket, *key, "popularity")
    )
    starts = workspace.materialize(starts)

    # Number the starts and link each to the next one, again bucket by bucket.
    per_day = starts.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("n_starts"), F.min(F.struct(*key)).alias("first_start")
    )
    per_day = per_day.select(
        *bucket,
        F.coalesce(F.sum("n_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead(F.col("first_start.fetched_at")).over(by_day).alias("next_day_start"),
    )
    nxt = F.lead("fetched_at").over(in_bucket)
    return starts.join(per_day, bucket).select(
        "song_id",
        (F.col("offset") + F.row_number().over(in_bucket)).cast("int").alias("version"),
        "popularity",
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(nxt, F.col("next_day_start")).alias("valid_to"),
        (nxt.isNull() & F.col("next_day_start").isNull()).alias("is_current"),
    )


def song_popularity_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned popularity history: one version per run of equal consecutive
    observations, with validity intervals (type-2 slowly changing dimension)."""
    return popularity_versions(popularity_observations(spark, root))


def approx_distinct_songs_per_playlist(spark: SparkSession, root: str, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct songs each playlist ever held (HyperLogLog sketches, standard error 0.8 %), with its exact page-row count."""
    pages = read_pages(spark, root, ["playlist_id", "items.track.id"])
    e = pages.select("playlist_id", F.posexplode_outer("items").alias("pos", "item"))
    return e.groupBy("playlist_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("item.track.id", log2_buckets)), F.lit(0)).cast("bigint").alias("approx_songs"),
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).cast("bigint").alias("n_rows"),
    )


def approx_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of track duration per playlist
    (rank error at most n / ``accuracy``)."""
    pages = read_pages(spark, root, ["playlist_id", "items.track.duration_ms"])
    e = explode_items(pages, ["playlist_id"]).select("playlist_id", F.col("item.track.duration_ms").alias("d"))
    e = e.where("d IS NOT NULL")
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return e.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "playlist_id", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms")
    )


def approx_top_songs(spark: SparkSession, root: str, support: float = 0.0015) -> DataFrame:
    """Songs holding at least ``support`` of all entries with a track id.

    Counts are partial-aggregated per map task before the shuffle (a song in
    every entry still costs one row per task), and are exact, so every song
    above the share is reported and none far below it.
    """
    pages = read_pages(spark, root, ["items.track.id"])
    ids = explode_items(pages, []).select(F.col("item.track.id").alias("song_id")).where("song_id IS NOT NULL")
    counts = workspace.materialize(ids.groupBy("song_id").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(support * total))
