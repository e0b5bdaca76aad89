"""Keep the stored catalog as last downloaded, from the answers of many download runs.

A run looks up a meeting, then its race session, then that session's cars. Only
when all three succeed do their records replace what is stored for the meeting;
a failed lookup leaves it as it was. All runs and races are resolved at once: the
latest complete lookup of each meeting wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.json_types import fields_by_name, records_as_sent
from pitlane.functions.paths import meeting_slug
from pitlane.functions.timestamps import parse_instant
from pitlane.operators.catalog import RACE_SESSION_NAME
from pitlane.sources.chunk_store import ChunkStore


def complete_lookups(answers: DataFrame) -> DataFrame:
    """The races that runs looked up without a failure: (run_number, meeting_key, meeting, session, drivers).

    ``answers`` has run_number, reply_id, request, status_code and body. Of
    equal requests in a run the last answer counts. A lookup succeeds with
    status 200 and exactly one meeting, with a session (the one that starts
    first, ties to the lower key), and with any list of drivers.
    """
    last = answers.groupBy("run_number", "request").agg(
        F.max_by(F.struct("status_code", "body"), "reply_id").alias("answer"), F.max("reply_id").alias("reply_id")
    )
    found = last.where("answer.status_code = 200").select(
        "run_number", "request", "reply_id", records_as_sent("answer.body").alias("records")
    )
    key = lambda record, name: record[name].try_cast("bigint")
    meetings = found.where(F.col("request").startswith("meetings?") & (F.size("records") == 1)).select(
        "run_number", "reply_id", F.col("records")[0].alias("meeting"), key(F.col("records")[0], "meeting_key").alias("meeting_key")
    )
    races = meetings.withColumn(
        "request", F.format_string(f"sessions?meeting_key=%d&session_name={RACE_SESSION_NAME}", "meeting_key")
    )
    starts = lambda s: F.struct(
        parse_instant(s["date_start"]).isNull().alias("unknown"), parse_instant(s["date_start"]).alias("start"), key(s, "session_key").alias("session_key")
    )
    ordered = F.array_sort(F.transform("records", lambda s: F.struct(starts(s).alias("place"), F.map_entries(s).alias("record"))))
    sessions = found.where(F.size("records") > 0).select("run_number", "request", ordered[0].alias("first"))
    raced = races.join(sessions, ["run_number", "request"]).select(
        "run_number", "reply_id", "meeting_key", "meeting",
        F.map_from_entries("first.record").alias("session"),
        F.format_string("drivers?session_key=%d", "first.place.session_key").alias("request"),
    )
    rosters = found.select("run_number", "request", F.col("records").alias("drivers"))
    return raced.join(rosters, ["run_number", "request"]).drop("request")


def catalog_from_lookups(lookups: DataFrame) -> DataFrame:
    """The latest complete lookup of each meeting as a row of the store's catalog."""
    latest = Window.partitionBy("meeting_key").orderBy(F.desc("run_number"), F.desc("reply_id"))
    chosen = lookups.withColumn("place", F.row_number().over(latest)).where("place = 1")
    record = lambda kind, r: F.struct(F.lit(kind).alias("kind"), fields_by_name(r).alias("fields"))
    meeting, session = F.col("meeting"), F.col("session")
    entry = lambda d: F.struct(d["driver_number"].try_cast("bigint").alias("driver_number"), d["name_acronym"].alias("name_acronym"))
    return chosen.select(
        "meeting_key",
        "run_number",
        meeting["year"].try_cast("bigint").alias("year"),
        meeting_slug(meeting["meeting_name"]).alias("meeting_slug"),
        meeting["meeting_name"].alias("meeting_name"),
        session["session_key"].try_cast("bigint").alias("session_key"),
        session["date_start"].alias("date_start"),
        session["date_end"].alias("date_end"),
        F.array_sort(F.transform("drivers", entry)).alias("roster"),
        F.concat(
            F.array(record("meeting", meeting), record("session", session)), F.transform("drivers", lambda d: record("driver", d))
        ).alias("records"),
    )


def sync_catalog(store: ChunkStore, answers: DataFrame) -> DataFrame:
    """Bring the stored catalog up to date with the answers of some runs, and return its records.

    Races that the runs didn't ask for, or looked up in vain, stay as they are,
    and so do races that a later run has stored. Returns (meeting_key, kind,
    run_number, fields), one row per stored record.
    """
    stored = store.catalog().select("meeting_key", F.col("run_number").alias("stored_by"))
    new = catalog_from_lookups(complete_lookups(answers)).join(stored, "meeting_key", "left")
    store.write_catalog(new.where("stored_by is null or stored_by < run_number"))
    return stored_records(store.catalog())


def stored_records(catalog: DataFrame) -> DataFrame:
    """Every meeting, session and driver record of the catalog, whole."""
    return catalog.select("meeting_key", "run_number", F.explode("records").alias("r")).select(
        "meeting_key", F.col("r")["kind"].alias("kind"), "run_number", F.col("r")["fields"].alias("fields")
    )
