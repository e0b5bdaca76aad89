"""Catalog resolution: requests -> meeting -> race session -> roster.

A download request names a (year, country_name). It resolves when exactly
one meeting matches both exactly (case, accents and spaces count). The
meeting's race is its session named ``Race`` (the name is a parameter)
that starts first, ties going to the lower session key. Everything here is
a join or a grouped aggregate over the small catalog tables, so one request
and a table of thousands of requests run the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.paths import meeting_slug
from pitlane.functions.timestamps import parse_instant

RACE_SESSION_NAME = "Race"


def default_requests(meetings: DataFrame) -> DataFrame:
    """Every distinct (year, country_name) present in the catalog."""
    return meetings.select("year", "country_name").distinct()


def resolve_meeting(requests: DataFrame, meetings: DataFrame, strict: bool = False) -> DataFrame:
    """One row per request: n_matches, status ('ok', 'missing', 'ambiguous') and meeting_key when 'ok'.

    With ``strict`` a request that is not 'ok' raises an error when the
    result is computed, as a single-race download would.
    """
    req = requests.select("year", "country_name").distinct()
    matches = (
        meetings.select("year", "country_name", "meeting_key")
        .groupBy("year", "country_name")
        .agg(F.count("meeting_key").alias("n_matches"), F.min("meeting_key").alias("any_key"))
    )
    out = req.join(matches, ["year", "country_name"], "left").select(
        "year",
        "country_name",
        F.coalesce(F.col("n_matches"), F.lit(0)).alias("n_matches"),
        F.col("any_key"),
    )
    status = (
        F.when(F.col("n_matches") == 1, F.lit("ok"))
        .when(F.col("n_matches") == 0, F.lit("missing"))
        .otherwise(F.lit("ambiguous"))
    )
    out = out.select(
        "year",
        "country_name",
        F.col("n_matches").cast("bigint").alias("n_matches"),
        status.alias("status"),
        F.when(F.col("n_matches") == 1, F.col("any_key")).alias("meeting_key"),
    )
    if strict:
        out = out.where(
            F.when(
                F.col("status") != "ok",
                F.raise_error(
                    F.concat(
                        F.lit("request "),
                        F.col("year").cast("string"),
                        F.lit(" / "),
                        F.col("country_name"),
                        F.lit(" is "),
                        F.col("status"),
                    )
                ),
            ).isNull()
        )
    return out


def resolve_race_session(
    meetings: DataFrame, sessions: DataFrame, session_name: str = RACE_SESSION_NAME, strict: bool = False
) -> DataFrame:
    """One row per meeting: its race session_key (earliest start, ties to lower key), n_race and status."""
    cands = sessions.where(F.col("session_name") == F.lit(session_name)).select(
        "meeting_key", "session_key", parse_instant("date_start").alias("start")
    )
    picked = cands.groupBy("meeting_key").agg(
        F.count("*").alias("n_race"),
        # nulls last: an unparseable start never beats a parseable one
        F.min(F.struct(F.col("start").isNull().alias("no_start"), "start", "session_key")).alias("first"),
    )
    out = meetings.select("meeting_key").distinct().join(picked, "meeting_key", "left")
    n_race = F.coalesce(F.col("n_race"), F.lit(0)).cast("bigint")
    out = out.select(
        "meeting_key",
        F.col("first.session_key").alias("session_key"),
        n_race.alias("n_race"),
        F.when(n_race > 0, F.lit("ok")).otherwise(F.lit("no_race")).alias("status"),
    )
    if strict:
        out = out.where(
            F.when(
                F.col("status") != "ok",
                F.raise_error(F.concat(F.lit("no race session for meeting "), F.col("meeting_key").cast("string"))),
            ).isNull()
        )
    return out


def request_status(
    requests: DataFrame,
    meetings: DataFrame,
    sessions: DataFrame,
    session_name: str = RACE_SESSION_NAME,
) -> DataFrame:
    """Per request: status 'ok' / 'missing' / 'ambiguous' / 'no_race', with meeting_key and session_key when 'ok'."""
    met = resolve_meeting(requests, meetings)
    race = resolve_race_session(meetings, sessions, session_name).select(
        "meeting_key", F.col("session_key").alias("race_session_key")
    )
    j = met.join(race, "meeting_key", "left")
    status = F.when(
        (F.col("status") == "ok") & F.col("race_session_key").isNull(), F.lit("no_race")
    ).otherwise(F.col("status"))
    return j.select(
        "year",
        "country_name",
        status.alias("status"),
        F.when(F.col("status") == "ok", F.col("meeting_key")).alias("meeting_key"),
        F.when(F.col("status") == "ok", F.col("race_session_key")).alias("session_key"),
    )


def resolved_races(
    meetings: DataFrame,
    sessions: DataFrame,
    requests: DataFrame | None = None,
    session_name: str = RACE_SESSION_NAME,
) -> DataFrame:
    """The race of every request that resolves, with its meeting, slug and parsed bounds.

    Columns: year, country_name, meeting_key, meeting_name, meeting_slug,
    session_key, date_start, date_end (text as given), race_start, race_end
    (instants; race_end null when the end is missing or unparseable).
    """
    if requests is None:
        requests = default_requests(meetings)
    ok = request_status(requests, meetings, sessions, session_name).where(F.col("status") == "ok")
    m = meetings.select("meeting_key", "meeting_name")
    s = sessions.select("session_key", "date_start", "date_end")
    return (
        ok.join(m, "meeting_key")
        .join(s, "session_key")
        .select(
            "year",
            "country_name",
            "meeting_key",
            "meeting_name",
            meeting_slug("meeting_name").alias("meeting_slug"),
            "session_key",
            "date_start",
            "date_end",
            parse_instant("date_start").alias("race_start"),
            parse_instant("date_end").alias("race_end"),
        )
    )


def roster(drivers: DataFrame) -> DataFrame:
    """Distinct (session_key, driver_number) roster entries, each with the lowest acronym of the pair."""
    return drivers.groupBy("session_key", "driver_number").agg(F.min("name_acronym").alias("name_acronym"))


def race_roster(meetings: DataFrame, sessions: DataFrame, drivers: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """One row per resolved race and roster car (repeated roster entries once)."""
    races = resolved_races(meetings, sessions, requests).select("year", "meeting_key", "meeting_slug", "session_key")
    return races.join(roster(drivers), "session_key").select(
        "year", "meeting_key", "meeting_slug", "session_key", "driver_number", "name_acronym"
    )


def session_roster(chosen_sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """All drivers rows of the chosen sessions, repeated entries kept."""
    return drivers.join(chosen_sessions.select("session_key").distinct(), "session_key", "left_semi")


def scan_catalog(meetings: DataFrame, sessions: DataFrame, drivers: DataFrame, year: int, country_name: str) -> DataFrame:
    """Meetings matching (year, country_name) exactly, with every session and its roster entries."""
    matching = (F.col("year") == F.lit(year)) & (F.col("country_name") == F.lit(country_name))
    return list_catalog(meetings.where(matching), sessions, drivers)


def list_catalog(meetings: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Meetings with every session and its roster entries.

    Sessions without roster entries appear once with null driver columns.
    """
    m = meetings.select("meeting_key", "meeting_name")
    s = sessions.select("meeting_key", "session_key", "session_name", "date_start", "date_end")
    d = drivers.select("session_key", "driver_number", "name_acronym")
    return (
        m.join(s, "meeting_key")
        .join(d, "session_key", "left")
        .select(
            "meeting_key",
            "meeting_name",
            "session_key",
            "session_name",
            "date_start",
            "date_end",
            "driver_number",
            "name_acronym",
        )
    )


def duplicate_acronyms(drivers: DataFrame) -> DataFrame:
    """Sessions where two or more distinct cars share an acronym (case counts)."""
    pairs = drivers.select("session_key", "name_acronym", "driver_number").distinct()
    return (
        pairs.groupBy("session_key", "name_acronym")
        .agg(F.count("*").alias("n_cars"), F.array_sort(F.collect_list("driver_number")).alias("driver_numbers"))
        .where(F.col("n_cars") >= 2)
    )


def validate_catalog(meetings: DataFrame, sessions: DataFrame, drivers: DataFrame, session_name: str = RACE_SESSION_NAME) -> DataFrame:
    """One row per catalog fault that would stop a download: (kind, key)."""
    w = Window.partitionBy("year", "country_name")
    ambiguous = (
        meetings.select("meeting_key", F.count("*").over(w).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("ambiguous_country").alias("kind"), F.col("meeting_key").alias("key"))
    )
    n_race = resolve_race_session(meetings, sessions, session_name)
    no_race = n_race.where(F.col("n_race") == 0).select(F.lit("no_race").alias("kind"), F.col("meeting_key").alias("key"))
    several = n_race.where(F.col("n_race") > 1).select(
        F.lit("several_races").alias("kind"), F.col("meeting_key").alias("key")
    )
    bounds = sessions.select(
        "session_key", "meeting_key", "date_end", parse_instant("date_start").alias("s"), parse_instant("date_end").alias("e")
    )
    missing_end = bounds.where(F.col("date_end").isNull()).select(
        F.lit("missing_end").alias("kind"), F.col("session_key").alias("key")
    )
    empty = bounds.where(F.col("e") <= F.col("s")).select(F.lit("empty_session").alias("kind"), F.col("session_key").alias("key"))
    unknown = bounds.join(meetings.select("meeting_key"), "meeting_key", "left_anti").select(
        F.lit("unknown_meeting").alias("kind"), F.col("session_key").alias("key")
    )
    no_roster = bounds.join(drivers.select("session_key"), "session_key", "left_anti").select(
        F.lit("empty_roster").alias("kind"), F.col("session_key").alias("key")
    )
    return (
        ambiguous.unionByName(no_race)
        .unionByName(several)
        .unionByName(missing_end)
        .unionByName(empty)
        .unionByName(unknown)
        .unionByName(no_roster)
        .distinct()
    )
