"""Column expressions used across jobs.

All are built from native Spark functions, so they run inside whole-stage
code generation, never in Python, and behave the same with ANSI mode on or
off and under any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date at the start of a text: Y, Y-M or Y-M-D (four-digit year, one- or
# two-digit month and day), followed by the end of the text, 'T' or a space.
DATE_HEAD = r"^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[T ]|\z)"

# Characters removed from both ends of a text before it is parsed.
BLANKS = " \t\n\r\f\u000b"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(BLANKS))


def link_to_id(link: Column | str) -> Column:
    """Playlist id of a link: the text after the last '/', cut before the first '?'.

    No trimming or validation: a trailing '/' gives '', fragments stay and a
    '/' inside the query wins, exactly as the text says.
    """
    return F.substring_index(F.substring_index(_col(link), "/", -1), "?", 1)


def date_head(text: Column | str) -> Column:
    """The 'Y[-M[-D]]' part a date text starts with, or '' when it has none."""
    return F.regexp_extract(strip_blanks(text), DATE_HEAD, 1)


def parse_date_text(text: Column | str) -> Column:
    """Date written at the start of a text: '1999' -> 1999-01-01, '1999-7' -> 1999-07-01.

    Surrounding blanks are ignored and anything after 'T' or a space is
    dropped, so an ISO timestamp gives its calendar date as written, whatever
    its offset or the session time zone.  Dates that do not exist, year 0000,
    eight bare digits, words and empty text give NULL.  One regular
    expression is evaluated per value.
    """
    parts = F.split(date_head(text), "-")
    year = parts[0]

    def two(part: Column) -> Column:
        return F.lpad(F.coalesce(part, F.lit("1")), 2, "0")

    iso = F.concat_ws("-", year, two(F.get(parts, 1)), two(F.get(parts, 2)))
    return F.when((year != "") & (year != "0000"), iso.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_stamp(ts: Column | str) -> Column:
    """An instant as 'yyyyMMdd_HHmmss' in UTC; fractions of a second are dropped."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    second_of_day = F.floor((micros - days * F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_SECOND))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyyMMdd"),
        F.lit("_"),
        two(F.floor(second_of_day / 3600)),
        two(F.floor(second_of_day / 60) % 60),
        two(second_of_day % 60),
    )


def snapshot_name(fetched_at: Column | str, name: Column | str | None = None) -> Column:
    """Raw snapshot file name: a given non-empty name, else playlist_<UTC stamp>.json."""
    generated = F.concat(F.lit("playlist_"), utc_stamp(fetched_at), F.lit(".json"))
    if name is None:
        return generated
    return F.coalesce(F.nullif(_col(name), F.lit("")), generated)


def first_artist_id(track: Column | str) -> Column:
    """Id of element 0 of ``track.artists``; NULL for a NULL track or empty credits.

    A NULL first id does not fall through to the second artist.
    """
    return F.get(_col(track).getField("artists"), 0).getField("id")


def items_document(items: Column | str) -> Column:
    """One-line JSON text ``{"items": [...]}`` keeping null fields and raw non-ASCII text."""
    return F.to_json(F.struct(_col(items).alias("items")), {"ignoreNullFields": "false"})


def release_precision(text: Column | str) -> Column:
    """'missing', 'bad', 'year', 'month' or 'day' for a raw release text."""
    dashes = F.size(F.split(date_head(text), "-")) - 1
    return (
        F.when(_col(text).isNull(), "missing")
        .when(parse_date_text(text).isNull(), "bad")
        .when(dashes == 0, "year")
        .when(dashes == 1, "month")
        .otherwise("day")
    )
