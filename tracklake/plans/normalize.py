"""The normalizing job: entries to de-duplicated artists, albums and songs.

The same three table builders serve every entry source: fetched pages,
landed documents, or a stream.  Each builder is one projection and one keyed
de-duplication (``keep_newest``), so each table costs one shuffle of at most
one row per key per map task.  Among the entries of one key the newest wins:
latest fetch (or landing), then the higher landing id, then the earlier
array position, then the earlier credit position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracklake import model, workspace
from tracklake.operators.dedup import keep_newest
from tracklake.operators.entries import (
    ALBUM_FIELDS,
    ARTIST_FIELDS,
    SONG_FIELDS,
    album_columns,
    artist_columns,
    explode_credits,
    explode_items,
    song_columns,
)
from tracklake.sources import documents
from tracklake.sources.tables import read_landed, read_pages

PAGE_ORDER = ["fetched_at", "page_uid"]
DOC_ORDER = ["landed_at", "doc_uid"]


def _rank(order: list[str], extra: list[Column] | None = None) -> Column:
    return F.struct(*[F.col(c) for c in order], -F.col("pos"), *(extra or []))


def songs_table(entries: DataFrame, order: list[str]) -> DataFrame:
    """One row per non-NULL track id, all values from its newest entry."""
    spec = model.SONG_TABLE
    rows = entries.select(*order, "pos", *song_columns()).where(F.col("song_id").isNotNull())
    return keep_newest(rows, spec.key, _rank(order), spec.column_names[1:])


def albums_table(entries: DataFrame, order: list[str]) -> DataFrame:
    """One row per album id, plus one row for entries without an album id."""
    spec = model.ALBUM_TABLE
    rows = entries.select(*order, "pos", *album_columns())
    return keep_newest(rows, spec.key, _rank(order), spec.column_names[1:])


def artists_table(entries: DataFrame, order: list[str]) -> DataFrame:
    """One row per non-NULL credited artist id, at any credit position."""
    spec = model.ARTIST_TABLE
    credits = explode_credits(entries, [*order, "pos"])
    rows = credits.select(*order, "pos", "artist_pos", *artist_columns()).where(F.col("artist_id").isNotNull())
    return keep_newest(rows, spec.key, _rank(order, [-F.col("artist_pos")]), spec.column_names[1:])


def normalized_tables(entries_for, order: list[str]) -> dict[str, DataFrame]:
    """The three tables; ``entries_for(fields)`` yields entries holding ``fields``."""
    return {
        "artist": artists_table(entries_for(ARTIST_FIELDS), order),
        "album": albums_table(entries_for(ALBUM_FIELDS), order),
        "song": songs_table(entries_for(SONG_FIELDS), order),
    }


def tagged_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the three tables as (table_name, row_key, name)."""
    parts = []
    for spec in model.SERVING_TABLES:
        df = tables[spec.name]
        parts.append(
            df.select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key).alias("row_key"),
                F.col(spec.name_column).alias("name"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(tables: dict[str, DataFrame], folder: str, mode: str = "overwrite") -> dict[str, str]:
    """Write each table as Parquet under ``folder`` (``<folder>/artists`` and so on).

    ``mode`` is a Spark save mode: 'overwrite' (replace earlier output, the
    default), 'append', 'ignore' (keep existing output) or 'error' (fail if
    output exists).  The three writes are independent and run as concurrent jobs.
    """
    paths = {spec.name: f"{folder}/{spec.name}s" for spec in model.SERVING_TABLES}

    def writer(name: str):
        return lambda: tables[name].write.mode(mode).parquet(paths[name])

    workspace.run_together(*[writer(name) for name in paths])
    return paths


def read_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {
        spec.name: spark.read.schema(spec.ddl()).parquet(paths[spec.name]) for spec in model.SERVING_TABLES
    }


# ---------------------------------------------------------------------------
# Entries of fetched pages


def page_entries(spark: SparkSession, root: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Entries of every page row (retried copies included), reading only ``fields``."""
    keep = keep or PAGE_ORDER
    pages = read_pages(spark, root, [*keep, *fields])
    return explode_items(pages, keep)


def page_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return normalized_tables(lambda fields: page_entries(spark, root, fields), PAGE_ORDER)


def songs_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Songs table built from every entry of the fetched pages."""
    return songs_table(page_entries(spark, root, SONG_FIELDS), PAGE_ORDER)


def albums_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Albums table built from every entry of the fetched pages."""
    return albums_table(page_entries(spark, root, ALBUM_FIELDS), PAGE_ORDER)


def artists_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Artists table built from every credit of the fetched pages."""
    return artists_table(page_entries(spark, root, ARTIST_FIELDS), PAGE_ORDER)


def normalize_pages_direct(spark: SparkSession, root: str) -> DataFrame:
    """Normalize straight from the fetched pages, write the three Parquet tables
    and report their rows as (table_name, row_key, name)."""
    folder = workspace.new_folder(spark, "normalize_pages")
    paths = write_tables(page_tables(spark, root), folder)
    return tagged_keys(read_tables(spark, paths))


# ---------------------------------------------------------------------------
# Entries of landed documents


json_scan_documents = documents.scan_documents


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Validate every landed document: JSON object with an ``items`` array (or null)."""
    scanned = json_scan_documents(read_landed(spark, root, ["doc_uid", "body"]))
    return scanned.select("doc_uid", "valid", "reason", "n_items")


def document_tables(spark: SparkSession, scanned_path: str) -> dict[str, DataFrame]:
    """The three tables from scanned documents staged as Parquet at ``scanned_path``
    (repeated files included).

    Invalid documents carry NULL items and so contribute no entries.  Each
    table reads only the item fields it needs from the staged files.
    """
    staged = model.T.StructType(
        [
            model.T.StructField("doc_uid", model.T.LongType()),
            model.T.StructField("landed_at", model.T.TimestampType()),
            model.T.StructField("items", model.ITEMS),
        ]
    )

    def entries_for(fields: list[str]) -> DataFrame:
        schema = model.pruned(staged, ["doc_uid", "landed_at", *fields])
        return explode_items(spark.read.schema(schema).parquet(scanned_path), DOC_ORDER)

    return normalized_tables(entries_for, DOC_ORDER)


def normalize_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The normalizing job over landed documents.

    Valid documents are normalized; invalid ones are reported by ``json_scan``
    and left out here, before any table is written.  The three tables are
    written as Parquet (replacing earlier output) and reported as
    (table_name, row_key, name).  The raw layer is only read.
    """
    folder = workspace.new_folder(spark, "normalize_snapshots")
    scanned = documents.scan_documents(read_landed(spark, root))
    scanned.where("valid").write.mode("overwrite").parquet(f"{folder}/scanned")
    paths = write_tables(document_tables(spark, f"{folder}/scanned"), f"{folder}/tables")
    return tagged_keys(read_tables(spark, paths))


def normalize_files(spark: SparkSession, raw_path: str, output: str, whole_files: bool = True) -> dict[str, str]:
    """Normalize the raw documents in a file or folder into ``output`` and give the paths of its three tables.

    Each run writes a version of its own, and one line in the log of ``output``
    then replaces all three earlier tables together, so readers
    (``current_tables``) never see some old and some new ones, also after a run
    that stopped.  ``whole_files`` tells whether a file is one document or has
    one on each line.  A file that is not a valid document adds nothing; before
    any table, such files are listed with their reason in ``invalid_files`` of
    the version.
    """
    version = f"{output}/versions/{uuid.uuid4().hex}"
    staged = workspace.new_folder(spark, "scanned_files")
    documents.scan_documents(documents.read_document_files(spark, raw_path, whole_files)).write.parquet(staged)
    spark.read.parquet(staged).where("NOT valid").select("path", "reason").write.parquet(f"{version}/invalid_files")
    paths = write_tables(document_tables(spark, staged), version)
    last = current_version(spark, output)
    line = spark.createDataFrame([(last[0] + 1 if last else 1, version)], VERSION)
    line.coalesce(1).write.mode("append").json(f"{output}/log")
    return paths


#: A line in the log of an output folder.
VERSION = "run long, version string"


def current_version(spark: SparkSession, output: str) -> tuple[int, str] | None:
    """Number and folder of the last run that wrote all its tables to ``output``, if any."""
    try:
        log = spark.read.schema(VERSION).json(f"{output}/log")
    except AnalysisException:
        return None
    last = log.orderBy(F.col("run").desc(), "version").first()
    return (last["run"], last["version"]) if last else None


def current_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The artists, albums and songs that ``output`` holds now."""
    last = current_version(spark, output)
    if last is None:
        raise FileNotFoundError(f"no run has completed in {output}")
    return read_tables(spark, {spec.name: f"{last[1]}/{spec.name}s" for spec in model.SERVING_TABLES})


def document_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every valid landed document, as the normalizing job sees it."""
    from tracklake.functions import first_artist_id

    scanned = documents.scan_documents(read_landed(spark, root, ["doc_uid", "body"])).where("valid")
    return explode_items(scanned, ["doc_uid"]).select(
        "doc_uid",
        "pos",
        F.col("item.track.id").alias("song_id"),
        F.col("item.track.album.id").alias("album_id"),
        first_artist_id(F.col("item.track")).alias("artist_id"),
        F.col("item.added_at").alias("added_at"),
    )
