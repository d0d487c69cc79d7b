"""A model of track popularity from what the feed says about a track.

Features per song: duration, explicit flag, release year of its album,
number of credited artists, and playlist reach (distinct playlists holding
it).  The label is the popularity of the song's newest entry.  Songs are
split into training and held-out sets by a hash of their id, so the split is
stable across runs and partitionings; a regularized linear regression from
Spark ML is fitted on the training songs and scores every song.

Feature building is one pass of aggregates over the entries; fitting runs as
distributed passes over the feature table, which has one row per song.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.functions import parse_date_text
from tracklake.operators.dedup import keep_newest
from tracklake.operators.entries import explode_items
from tracklake.sources.tables import read_pages

FEATURES = ["duration_ms", "explicit", "release_year", "has_release_year", "n_credits", "n_playlists"]

# Share of songs held out for evaluation.
HOLDOUT = 0.2


def song_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per song: newest popularity, the features, and its split."""
    pages = read_pages(
        spark,
        root,
        [
            "page_uid",
            "fetched_at",
            "playlist_id",
            "items.track.id",
            "items.track.popularity",
            "items.track.duration_ms",
            "items.track.explicit",
            "items.track.album.release_date",
            "items.track.artists.id",
        ],
    )
    e = explode_items(pages, ["page_uid", "fetched_at", "playlist_id"]).where(F.col("item.track.id").isNotNull())
    rows = e.select(
        F.col("item.track.id").alias("song_id"),
        "playlist_id",
        "fetched_at",
        "page_uid",
        "pos",
        F.col("item.track.popularity").alias("popularity"),
        F.col("item.track.duration_ms").alias("duration_ms"),
        F.col("item.track.explicit").alias("explicit"),
        F.year(parse_date_text(F.col("item.track.album.release_date"))).alias("release_year"),
        F.when(F.col("item.track.artists").isNotNull(), F.size("item.track.artists")).otherwise(0).alias("n_credits"),
    )
    newest = keep_newest(
        rows.where("popularity IS NOT NULL"),
        "song_id",
        F.struct("fetched_at", "page_uid", -F.col("pos")),
        ["popularity", "duration_ms", "explicit", "release_year", "n_credits"],
    )
    reach = rows.groupBy("song_id").agg(F.countDistinct("playlist_id").alias("n_playlists"))
    held_out = (F.abs(F.xxhash64("song_id")) % 1000) < int(HOLDOUT * 1000)
    return newest.join(reach, "song_id").select(
        "song_id",
        F.col("popularity").cast("double").alias("popularity"),
        F.coalesce(F.col("duration_ms").cast("double"), F.lit(0.0)).alias("duration_ms"),
        F.coalesce(F.col("explicit").cast("double"), F.lit(0.0)).alias("explicit"),
        F.coalesce(F.col("release_year").cast("double"), F.lit(0.0)).alias("release_year"),
        F.col("release_year").isNotNull().cast("double").alias("has_release_year"),
        F.col("n_credits").cast("double").alias("n_credits"),
        F.col("n_playlists").cast("double").alias("n_playlists"),
        F.when(held_out, "test").otherwise("train").alias("split"),
    )


def popularity_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted popularity of every song from a model fitted on the training songs.

    Columns: song_id, split ('train' or 'test'), popularity (observed),
    prediction, and the features used.
    """
    features = workspace.materialize(song_features(spark, root))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="popularity", regParam=0.1, elasticNetParam=0.0),
        ]
    )
    fitted = pipeline.fit(features.where("split = 'train'"))
    scored = fitted.transform(features)
    return scored.select("song_id", "split", "popularity", "prediction", *FEATURES)
