"""Schemas of the raw feed and descriptions of the three serving tables.

The raw item schema is declared once here and is used for every read of the
page table and every parse of a landed document, so no job ever infers a
schema.  ``pruned`` narrows a schema to the leaves a job needs, which lets the
Parquet reader skip every other nested column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


LINKS = T.StructType([_f("web", _S)])

ARTIST = T.StructType([_f("id", _S), _f("name", _S), _f("external_urls", LINKS)])

ALBUM = T.StructType(
    [
        _f("id", _S),
        _f("name", _S),
        _f("release_date", _S),
        _f("total_tracks", _L),
        _f("external_urls", LINKS),
    ]
)

TRACK = T.StructType(
    [
        _f("id", _S),
        _f("name", _S),
        _f("duration_ms", _L),
        _f("popularity", _L),
        _f("explicit", T.BooleanType()),
        _f("track_number", _L),
        _f("external_urls", LINKS),
        _f("album", ALBUM),
        _f("artists", T.ArrayType(ARTIST, True)),
    ]
)

ITEM = T.StructType([_f("added_at", _S), _f("is_local", T.BooleanType()), _f("track", TRACK)])

ITEMS = T.ArrayType(ITEM, True)

# One API page as received and stored.
PAGES = T.StructType(
    [
        _f("page_uid", _L),
        _f("run_id", _L),
        _f("playlist_id", _S),
        _f("page_no", T.IntegerType()),
        _f("fetched_at", T.TimestampType()),
        _f("total", _L),
        _f("next", _S),
        _f("items", ITEMS),
    ]
)

# One landed raw file.
LANDED = T.StructType(
    [_f("doc_uid", _L), _f("path", _S), _f("landed_at", T.TimestampType()), _f("body", _S)]
)

# One submitted playlist link.
LINK_REQUESTS = T.StructType(
    [_f("link", _S), _f("requested_at", T.TimestampType()), _f("requested_by", _S)]
)


def pruned(schema: T.StructType, paths: list[str] | tuple[str, ...]) -> T.StructType:
    """Keep only the fields named by dotted ``paths`` (arrays are walked through).

    ``pruned(PAGES, ["page_uid", "items.track.id"])`` gives
    ``struct<page_uid, items: array<struct<track: struct<id>>>>``.  Reading
    Parquet with such a schema reads just those leaf columns.
    """
    tree: dict = {}
    for p in paths:
        node = tree
        for part in p.split("."):
            node = node.setdefault(part, {})

    def walk(dtype: T.DataType, sub: dict) -> T.DataType:
        if not sub:
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(walk(dtype.elementType, sub), dtype.containsNull)
        if isinstance(dtype, T.StructType):
            unknown = set(sub) - set(dtype.fieldNames())
            if unknown:
                raise ValueError(f"unknown fields {sorted(unknown)} in {dtype.simpleString()}")
            return T.StructType(
                [
                    T.StructField(f.name, walk(f.dataType, sub[f.name]), f.nullable)
                    for f in dtype.fields
                    if f.name in sub
                ]
            )
        raise ValueError(f"cannot descend into {dtype.simpleString()}")

    return walk(schema, tree)


@dataclass(frozen=True)
class Column:
    name: str
    ddl_type: str


@dataclass(frozen=True)
class TableSpec:
    """A serving table: its typed columns, key, required names and references."""

    name: str
    columns: tuple[Column, ...]
    key: str
    not_null: tuple[str, ...]
    references: tuple[tuple[str, str], ...] = field(default=())  # (column, parent table)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def name_column(self) -> str:
        return next(c for c in self.not_null if c != self.key)

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.ddl_type}" for c in self.columns)


ARTIST_TABLE = TableSpec(
    name="artist",
    columns=(Column("artist_id", "string"), Column("artist_name", "string"), Column("external_url", "string")),
    key="artist_id",
    not_null=("artist_id", "artist_name"),
)

ALBUM_TABLE = TableSpec(
    name="album",
    columns=(
        Column("album_id", "string"),
        Column("album_name", "string"),
        Column("release_date", "date"),
        Column("total_tracks", "bigint"),
        Column("url", "string"),
    ),
    key="album_id",
    not_null=("album_id", "album_name"),
)

SONG_TABLE = TableSpec(
    name="song",
    columns=(
        Column("song_id", "string"),
        Column("song_name", "string"),
        Column("duration_ms", "bigint"),
        Column("url", "string"),
        Column("popularity", "bigint"),
        Column("song_added", "date"),
        Column("album_id", "string"),
        Column("artist_id", "string"),
    ),
    key="song_id",
    not_null=("song_id", "song_name"),
    references=(("album_id", "album"), ("artist_id", "artist")),
)

# Parents come before children: this is the load order.
SERVING_TABLES = (ARTIST_TABLE, ALBUM_TABLE, SONG_TABLE)
TABLES_BY_NAME = {t.name: t for t in SERVING_TABLES}
