"""Catalog jobs: resolve requests, races and rosters; check the catalog for faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.paths import meeting_slug as slug_of
from pitlane.operators import catalog as cat
from pitlane.plans.sql_fragments import RESOLVED_RACES_CTE, SLUG, utc
from pitlane.sources.tables import Tables


def meeting_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store folder slug of every meeting."""
    m = Tables(spark, data_dir).meetings
    return m.select("meeting_key", slug_of("meeting_name").alias("meeting_slug"))


MEETING_SLUG_SQL = f"SELECT meeting_key, {SLUG.format(name='meeting_name')} AS meeting_slug FROM meetings"


def resolve_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every (year, country) of the catalog, plus one unknown country per year.

    The unknown '<country> (none)' requests show how a request without a
    match is flagged rather than dropped.
    """
    m = Tables(spark, data_dir).meetings
    known = cat.default_requests(m)
    unknown = known.select(
        "year", F.concat(F.col("country_name"), F.lit(" (none)")).alias("country_name")
    )
    return cat.resolve_meeting(known.unionByName(unknown), m)


RESOLVE_MEETING_SQL = """
WITH req AS (
  SELECT DISTINCT year, country_name FROM meetings
  UNION
  SELECT DISTINCT year, country_name || ' (none)' FROM meetings
),
q AS (
  SELECT r.year, r.country_name, count(m.meeting_key) AS n_matches, min(m.meeting_key) AS k
  FROM req r LEFT JOIN meetings m ON m.year = r.year AND m.country_name = r.country_name
  GROUP BY r.year, r.country_name
)
SELECT year, country_name, n_matches,
       CASE WHEN n_matches = 1 THEN 'ok' WHEN n_matches = 0 THEN 'missing' ELSE 'ambiguous' END AS status,
       CASE WHEN n_matches = 1 THEN k END AS meeting_key
FROM q
"""


def resolve_race_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The race session of every meeting, flagging meetings without one."""
    t = Tables(spark, data_dir)
    return cat.resolve_race_session(t.meetings, t.sessions)


RESOLVE_RACE_SESSION_SQL = f"""
WITH c AS (
  SELECT meeting_key, session_key,
         row_number() OVER (PARTITION BY meeting_key ORDER BY {utc('date_start')} NULLS LAST, session_key) AS rn,
         count(*) OVER (PARTITION BY meeting_key) AS n_race
  FROM sessions WHERE session_name = 'Race'
)
SELECT m.meeting_key, c.session_key, coalesce(c.n_race, 0) AS n_race,
       CASE WHEN c.session_key IS NULL THEN 'no_race' ELSE 'ok' END AS status
FROM (SELECT DISTINCT meeting_key FROM meetings) m
LEFT JOIN c ON c.meeting_key = m.meeting_key AND c.rn = 1
"""


def race_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per car per resolved race."""
    t = Tables(spark, data_dir)
    return cat.race_roster(t.meetings, t.sessions, t.drivers)


RACE_ROSTER_SQL = f"""
WITH {RESOLVED_RACES_CTE}
SELECT r.year, r.meeting_key, r.meeting_slug, r.session_key, o.driver_number, o.name_acronym
FROM races r JOIN roster o ON o.session_key = r.session_key
"""


def session_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """All roster entries of the race of every resolving request, repeated entries kept."""
    t = Tables(spark, data_dir)
    chosen = cat.resolved_races(t.meetings, t.sessions)
    return cat.session_roster(chosen, t.drivers).select(
        "session_key",
        "meeting_key",
        "driver_number",
        "name_acronym",
        "full_name",
        "broadcast_name",
        "team_name",
        "team_colour",
        "country_code",
    )


SESSION_ROSTER_SQL = f"""
WITH {RESOLVED_RACES_CTE}
SELECT d.session_key, d.meeting_key, d.driver_number, d.name_acronym, d.full_name, d.broadcast_name,
       d.team_name, d.team_colour, d.country_code
FROM drivers d WHERE d.session_key IN (SELECT session_key FROM races)
"""


def first_meeting_request(spark: SparkSession, data_dir: str) -> tuple[int, str]:
    """(year, country_name) of the meeting with the lowest key: the demo parameters of single-race jobs."""
    row = Tables(spark, data_dir).meetings.orderBy("meeting_key").select("year", "country_name").first()
    return int(row["year"]), row["country_name"]


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog lookups of one download, for the (year, country) of the first meeting."""
    t = Tables(spark, data_dir)
    year, country = first_meeting_request(spark, data_dir)
    return cat.scan_catalog(t.meetings, t.sessions, t.drivers, year, country)


SCAN_CATALOG_SQL = """
WITH p AS (SELECT year, country_name FROM meetings ORDER BY meeting_key LIMIT 1)
SELECT m.meeting_key, m.meeting_name, s.session_key, s.session_name, s.date_start, s.date_end,
       d.driver_number, d.name_acronym
FROM meetings m JOIN p ON p.year = m.year AND p.country_name = m.country_name
JOIN sessions s ON s.meeting_key = m.meeting_key
LEFT JOIN drivers d ON d.session_key = s.session_key
"""


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog faults that would stop a download."""
    t = Tables(spark, data_dir)
    return cat.validate_catalog(t.meetings, t.sessions, t.drivers)


VALIDATE_CATALOG_SQL = f"""
WITH b AS (SELECT session_key, meeting_key, date_end, {utc('date_start')} AS s, {utc('date_end')} AS e FROM sessions),
nr AS (
  SELECT m.meeting_key, count(s.session_key) AS n
  FROM (SELECT DISTINCT meeting_key FROM meetings) m
  LEFT JOIN sessions s ON s.meeting_key = m.meeting_key AND s.session_name = 'Race'
  GROUP BY m.meeting_key
)
SELECT DISTINCT * FROM (
  SELECT 'ambiguous_country' AS kind, meeting_key AS key FROM (
    SELECT meeting_key, count(*) OVER (PARTITION BY year, country_name) AS n FROM meetings) WHERE n > 1
  UNION ALL SELECT 'no_race', meeting_key FROM nr WHERE n = 0
  UNION ALL SELECT 'several_races', meeting_key FROM nr WHERE n > 1
  UNION ALL SELECT 'missing_end', session_key FROM b WHERE date_end IS NULL
  UNION ALL SELECT 'empty_session', session_key FROM b WHERE e <= s
  UNION ALL SELECT 'unknown_meeting', session_key FROM b WHERE NOT EXISTS (SELECT 1 FROM meetings m WHERE m.meeting_key = b.meeting_key)
  UNION ALL SELECT 'empty_roster', session_key FROM b WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.session_key = b.session_key)
)
"""


def duplicate_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions where different cars share an acronym, so their chunk folders would collide."""
    return cat.duplicate_acronyms(Tables(spark, data_dir).drivers)


DUPLICATE_ACRONYMS_SQL = """
SELECT session_key, name_acronym, count(*) AS n_cars, list_sort(list(driver_number)) AS driver_numbers
FROM (SELECT DISTINCT session_key, name_acronym, driver_number FROM drivers)
GROUP BY session_key, name_acronym HAVING count(*) >= 2
"""
