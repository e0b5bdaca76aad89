"""Folder slugs and object paths of the chunk-file store.

Layout of one race in the store::

    <year>/<meeting_slug>/race/meeting.json
    <year>/<meeting_slug>/race/session.json
    <year>/<meeting_slug>/race/drivers.json
    <year>/<meeting_slug>/race/telemetry/<name_acronym>/chunk_<NNN>.json

The slug is the meeting name lower-cased with every space turned into '_'
(nothing trimmed, other characters kept). Chunk numbers are zero-padded to
at least three digits, wider when larger.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A chunk file exactly: <year>/<slug>/race/telemetry/<acronym>/chunk_<digits>.json
CHUNK_PATH_PATTERN = r"^([0-9]+)/([^/]+)/race/telemetry/([^/]+)/chunk_([0-9]+)\.json$"
# The three catalog files of a race: <year>/<slug>/race/{meeting,session,drivers}.json
CATALOG_PATH_PATTERN = r"^([0-9]+)/([^/]+)/race/(meeting|session|drivers)\.json$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meeting_slug(name: Column | str) -> Column:
    """Meeting name -> store folder slug (Unicode lower case, each space as '_')."""
    return F.replace(F.lower(_col(name)), F.lit(" "), F.lit("_"))


def chunk_file_name(chunk_number: Column | str) -> Column:
    """Chunk ordinal -> 'chunk_NNN.json' (7 gives chunk_007.json, 1000 gives chunk_1000.json)."""
    return F.format_string("chunk_%03d.json", _col(chunk_number))


def race_folder(year: Column | str, slug: Column | str) -> Column:
    """'<year>/<slug>/race'."""
    return F.concat_ws("/", _col(year).cast("string"), _col(slug), F.lit("race"))


def chunk_path(year: Column | str, slug: Column | str, acronym: Column | str, chunk_number: Column | str) -> Column:
    """Store path of one chunk file of one car."""
    return F.concat_ws(
        "/", race_folder(year, slug), F.lit("telemetry"), _col(acronym), chunk_file_name(chunk_number)
    )


def parse_chunk_path(path: Column | str) -> Column:
    """Store path -> struct(year, meeting_slug, name_acronym, chunk_number); null when not a chunk file."""
    p = _col(path)
    ok = p.rlike(CHUNK_PATH_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(p, CHUNK_PATH_PATTERN, i)

    return F.when(
        ok,
        F.struct(
            part(1).cast("bigint").alias("year"),
            part(2).alias("meeting_slug"),
            part(3).alias("name_acronym"),
            part(4).cast("bigint").alias("chunk_number"),
        ),
    )


def parent_folder(path: Column | str) -> Column:
    """Path up to (not including) its last '/'; empty for a bare file name."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)
