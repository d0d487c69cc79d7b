"""Data-quality jobs: constraint reports, rule counts, landing repeats, name
variants, drift and staleness of the serving tables, link resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import model
from tracklake.functions import first_artist_id, link_to_id, parse_date_text
from tracklake.operators.constraints import foreign_key_violations, primary_key_violations
from tracklake.operators.entries import explode_credits, explode_items
from tracklake.plans.normalize import songs_from_pages
from tracklake.sources.documents import field_profile
from tracklake.sources.tables import read_known, read_landed, read_links, read_pages


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Song ids of the raw batch that would break the songs primary key."""
    pages = read_pages(spark, root, ["items.track.id"])
    batch = explode_items(pages, []).select(F.col("item.track.id").alias("song_id"))
    return primary_key_violations(batch, "song_id", read_known(spark, root, "song").select("song_id"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose song, album or credited artist name is NULL, before any filtering.

    One pass over the pages: each entry yields an array of its violations
    (song, album, and one per credit with a NULL name), which is exploded.
    """
    pages = read_pages(
        spark, root, ["page_uid", "items.track.name", "items.track.album.name", "items.track.artists.name"]
    )
    entries = explode_items(pages, ["page_uid"])
    t = F.col("item.track")
    none = F.lit(None).cast("int")

    def one(entity: str, bad) -> F.Column:
        return F.when(bad, F.array(F.struct(F.lit(entity).alias("entity"), none.alias("artist_pos")))).otherwise(
            F.array().cast("array<struct<entity:string,artist_pos:int>>")
        )

    credits = F.filter(
        F.transform(
            F.coalesce(t["artists"], F.array().cast("array<struct<name:string>>")),
            lambda a, i: F.struct(F.lit("artist").alias("entity"), i.alias("artist_pos"), a["name"].isNull().alias("bad")),
        ),
        lambda c: c["bad"],
    )
    credits = F.transform(credits, lambda c: F.struct(c["entity"].alias("entity"), c["artist_pos"].alias("artist_pos")))
    found = F.concat(one("song", t["name"].isNull()), one("album", t["album"]["name"].isNull()), credits)
    return entries.select("page_uid", "pos", F.explode(found).alias("v")).select(
        "v.entity", "page_uid", "pos", "v.artist_pos"
    )


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Song references to albums or artists the serving tables do not hold yet.

    One pass over the pages: both references of an entry are stacked as
    (ref_column, missing_id) rows and checked in one anti join against the
    parent keys tagged the same way.
    """
    pages = read_pages(spark, root, ["items.track.id", "items.track.album.id", "items.track.artists.id"])
    songs = explode_items(pages, []).where(F.col("item.track.id").isNotNull())
    refs = songs.select(
        F.col("item.track.id").alias("song_id"),
        F.explode(
            F.array(
                F.struct(F.lit("album_id").alias("ref_column"), F.col("item.track.album.id").alias("missing_id")),
                F.struct(F.lit("artist_id").alias("ref_column"), first_artist_id(F.col("item.track")).alias("missing_id")),
            )
        ).alias("r"),
    ).select("song_id", "r.ref_column", "r.missing_id")
    parents = (
        read_known(spark, root, "album")
        .select(F.lit("album_id").alias("ref_column"), F.col("album_id").alias("missing_id"))
        .unionByName(
            read_known(spark, root, "artist").select(
                F.lit("artist_id").alias("ref_column"), F.col("artist_id").alias("missing_id")
            )
        )
    )
    return (
        refs.where(F.col("missing_id").isNotNull())
        .distinct()
        .join(parents, ["ref_column", "missing_id"], "left_anti")
        .select("song_id", "ref_column", "missing_id")
    )


def _unpivot(row_frame: DataFrame, rules: list[str]) -> DataFrame:
    return row_frame.unpivot([], rules, "rule", "n").select("rule", F.col("n").cast("bigint").alias("n"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of named data-quality problems in the fetched pages, zero included.

    Entry rules and page rules are counted in one aggregate over one scan.
    """
    pages = read_pages(
        spark,
        root,
        [
            "run_id",
            "page_no",
            "items.added_at",
            "items.is_local",
            "items.track.id",
            "items.track.album.id",
            "items.track.album.release_date",
            "items.track.artists.id",
        ],
    )
    # One pass: every page row yields its entries, or one empty row when it has none.
    rows = pages.select(
        "run_id", "page_no", F.col("items").isNull().alias("unreadable"), F.posexplode_outer("items").alias("pos", "item")
    )
    page_row = F.coalesce(F.col("pos") == 0, F.lit(True))
    t = F.col("item.track")
    artists = t["artists"]
    release = t["album"]["release_date"]
    is_entry = F.col("pos").isNotNull()
    counts = rows.agg(
        F.count_if(is_entry & t.isNull()).alias("null_track"),
        F.count_if(F.col("item.is_local")).alias("local_file"),
        F.count_if(t.isNotNull() & t["id"].isNull()).alias("null_song_id"),
        F.count_if(t.isNotNull() & t["album"]["id"].isNull()).alias("null_album_id"),
        F.count_if(t.isNotNull() & artists.isNull()).alias("null_artists"),
        F.count_if(t.isNotNull() & (F.size(artists) == 0)).alias("empty_artists"),
        F.count_if((F.size(artists) > 0) & first_artist_id(t).isNull()).alias("null_first_artist_id"),
        F.count_if(release.isNotNull() & parse_date_text(release).isNull()).alias("bad_release_date"),
        F.count_if(is_entry & parse_date_text(F.col("item.added_at")).isNull()).alias("bad_added_at"),
        F.count_if(page_row & F.col("unreadable")).alias("unreadable_page"),
        (F.count_if(page_row) - F.count_distinct("run_id", "page_no")).alias("retried_page"),
    )
    rules = [
        "null_track",
        "local_file",
        "null_song_id",
        "null_album_id",
        "null_artists",
        "empty_artists",
        "null_first_artist_id",
        "bad_release_date",
        "bad_added_at",
        "unreadable_page",
        "retried_page",
    ]
    return _unpivot(counts, rules)


def repeated_landings(spark: SparkSession, root: str) -> DataFrame:
    """Paths landed more than once, telling true repeats from name collisions.

    Bodies are compared through their SHA-256 digest and length, so multi-MB
    texts never cross a shuffle.
    """
    landed = read_landed(spark, root)
    digest = F.concat_ws(":", F.sha2("body", 256), F.length("body").cast("string"))
    per = landed.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct(digest).alias("n_bodies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per.where("n_copies >= 2").select(
        "path", "n_copies", "n_bodies", (F.col("n_bodies") > 1).alias("collision"), "first_landed_at", "last_landed_at"
    )


def fold_name(c) -> F.Column:
    """A name with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids seen under more than one exact spelling in credits and the serving table."""
    pages = read_pages(spark, root, ["items.track.artists.id", "items.track.artists.name"])
    credits = explode_credits(explode_items(pages, []), []).select(
        F.col("artist.id").alias("artist_id"), F.col("artist.name").alias("name")
    )
    known = read_known(spark, root, "artist").select("artist_id", F.col("artist_name").alias("name"))
    pairs = credits.unionByName(known).where(F.col("artist_id").isNotNull() & F.col("name").isNotNull()).distinct()
    per = pairs.groupBy("artist_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return per.where(F.size("names") >= 2).select(
        "artist_id",
        F.size("names").alias("n_names"),
        F.size(F.array_distinct(F.transform("names", fold_name))).alias("n_folded"),
        "names",
    )


def stale_serving_songs(spark: SparkSession, root: str) -> DataFrame:
    """Served songs that no fetched page mentions any more."""
    pages = read_pages(spark, root, ["items.track.id"])
    seen = explode_items(pages, []).select(F.col("item.track.id").alias("song_id")).where("song_id IS NOT NULL")
    known = read_known(spark, root, "song").select("song_id", "song_name", "album_id", "artist_id")
    return known.join(seen.distinct(), "song_id", "left_anti")


def _as_text(c: str, dtype: str) -> F.Column:
    if dtype == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def batch_vs_serving_drift(spark: SparkSession, root: str) -> DataFrame:
    """For served songs, the columns whose newest fetched value differs from the served one."""
    spec = model.SONG_TABLE
    new = songs_from_pages(spark, root)
    known = read_known(spark, root, "song")
    cols = spec.columns[1:]
    joined = known.alias("k").join(new.alias("n"), "song_id")
    stacked = joined.select(
        "song_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.name).alias("column_name"),
                        _as_text(f"k.{c.name}", c.ddl_type).alias("known_value"),
                        _as_text(f"n.{c.name}", c.ddl_type).alias("new_value"),
                        (~F.col(f"k.{c.name}").eqNullSafe(F.col(f"n.{c.name}"))).alias("differs"),
                    )
                    for c in cols
                ]
            )
        ).alias("d"),
    )
    return stacked.where("d.differs").select("song_id", "d.column_name", "d.known_value", "d.new_value")


def link_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Submitted links grouped by the playlist id they yield, and whether that id was fetched."""
    links = read_links(spark, root).select(link_to_id(F.col("link")).alias("playlist_id"), "link", "requested_at")
    per = links.groupBy("playlist_id").agg(
        F.countDistinct("link").alias("n_links"),
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    fetched = read_pages(spark, root, ["playlist_id"]).select("playlist_id").distinct().withColumn("fetched", F.lit(True))
    return per.join(fetched, "playlist_id", "left").select(
        "playlist_id", "n_links", "n_requests", "first_requested_at", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def serving_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Health of the serving tables: violations of every key, not-null and
    reference rule, one row per (table, rule), zero included.

    Rules: 'null_key', 'duplicate_key' (rows whose key occurs more than once),
    'null_name', and for songs 'missing_album' / 'missing_artist' (non-NULL
    references absent from the parent table).  Each rule is one aggregate or
    one anti join over the tables.
    """
    parts = []
    tables = {spec.name: read_known(spark, root, spec.name) for spec in model.SERVING_TABLES}
    for spec in model.SERVING_TABLES:
        df = tables[spec.name]
        key, name = F.col(spec.key), F.col(spec.name_column)
        dup = df.where(key.isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        counts = df.agg(
            F.count_if(key.isNull()).cast("bigint").alias("null_key"),
            F.count_if(name.isNull()).cast("bigint").alias("null_name"),
        )
        rows = [
            counts.select(F.lit(spec.name).alias("table_name"), F.lit("null_key").alias("rule"), F.col("null_key").alias("n")),
            dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(
                F.lit(spec.name).alias("table_name"), F.lit("duplicate_key").alias("rule"), "n"
            ),
            counts.select(F.lit(spec.name).alias("table_name"), F.lit("null_name").alias("rule"), F.col("null_name").alias("n")),
        ]
        for column, parent in spec.references:
            pkey = model.TABLES_BY_NAME[parent].key
            missing = foreign_key_violations(df.select(column), column, tables[parent], pkey)
            rows.append(
                missing.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(spec.name).alias("table_name"), F.lit(f"missing_{parent}").alias("rule"), "n"
                )
            )
        parts.extend(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed raw documents by path and type, to notice when the source changes its schema."""
    return field_profile(read_landed(spark, root, ["landed_at", "body"]))
