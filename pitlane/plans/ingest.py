"""Download jobs: single race, many requests, resume and repeat-until-complete.

In these jobs the ``car_samples`` table plays the timing service
(:class:`TableSampleSource`); the same runs take a
:class:`pitlane.sources.remote.RemoteSampleSource` against the live
service. Each job writes to a new store folder under the session's
checkpoint root and returns what it stored, read back from the store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import catalog as cat
from pitlane.operators import catalog_sync
from pitlane.operators.chunks import race_tasks
from pitlane.operators.ingest import (
    ADOPTED,
    TableSampleSource,
    adopt_listing,
    catalog_rows,
    ingest_summary,
    run_ingest,
)
from pitlane.plans.sql_fragments import RACE_TASKS_CTE, RESOLVED_RACES_CTE
from pitlane.session import fresh_folder
from pitlane.sources.chunk_store import ChunkStore
from pitlane.sources.remote import DownloadStopped
from pitlane.sources.tables import CHANNELS, Tables

log = logging.getLogger(__name__)

STORED_COLUMNS = (
    "year",
    "meeting_slug",
    "name_acronym",
    "session_key",
    "driver_number",
    "chunk_number",
    "date",
    *CHANNELS,
)


def single_request(spark: SparkSession, year: int, country_name: str) -> DataFrame:
    return spark.createDataFrame([(int(year), country_name)], "year bigint, country_name string")


def ingest_race(
    store: ChunkStore,
    tables: Tables,
    year: int,
    country_name: str,
    source=None,
) -> DataFrame:
    """Download one race into ``store`` and return its stored rows.

    Raises ``ValueError`` when the request matches no meeting, several
    meetings, or a meeting without a race session.
    """
    spark = tables.spark
    req = single_request(spark, year, country_name)
    st = cat.request_status(req, tables.meetings, tables.sessions).first()
    if st is None or st["status"] != "ok":
        raise ValueError(f"cannot download {country_name} {year}: {st['status'] if st else 'missing'}")
    source = source or TableSampleSource(tables.car_samples)
    run_ingest(store, tables.meetings, tables.sessions, tables.drivers, req, source)
    return store.samples().where(F.col("session_key") == F.lit(st["session_key"])).select(*STORED_COLUMNS)


def first_resolving_request(tables: Tables) -> tuple[int, str]:
    """(year, country_name) of the resolving request with the lowest meeting key."""
    races = cat.resolved_races(tables.meetings, tables.sessions)
    row = races.orderBy("meeting_key").select("year", "country_name").first()
    if row is None:
        raise ValueError("no request resolves to a race")
    return int(row["year"]), row["country_name"]


def ingest_race_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the first resolvable race into a new store and return its stored rows."""
    t = Tables(spark, data_dir)
    year, country = first_resolving_request(t)
    store = ChunkStore(spark, fresh_folder(spark, "ingest_race"))
    return ingest_race(store, t, year, country)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every (year, country) request of the catalog at once; one status row per request."""
    t = Tables(spark, data_dir)
    requests = cat.default_requests(t.meetings)
    store = ChunkStore(spark, fresh_folder(spark, "incremental_ingest"))
    run_ingest(store, t.meetings, t.sessions, t.drivers, requests, TableSampleSource(t.car_samples))
    return ingest_summary(store, t.meetings, t.sessions, t.drivers, requests)


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a stopped download whose chunk files are listed in ``chunk_files_stopped``.

    The rows of the listed chunks are taken over; the run then fetches exactly
    the missing tasks. Returns one row per task fetched by the resumed run.
    """
    t = Tables(spark, data_dir)
    requests = cat.default_requests(t.meetings)
    store = ChunkStore(spark, fresh_folder(spark, "resume_ingest"))
    tasks = race_tasks(t.meetings, t.sessions, t.drivers, requests)
    source = TableSampleSource(t.car_samples)
    adopt_listing(store, tasks, t.chunk_files_stopped, source)
    run_ingest(store, t.meetings, t.sessions, t.drivers, requests, source)
    fetched = store.manifest().where(~F.col("run_id").startswith(ADOPTED))
    return fetched.select("session_key", "driver_number", "chunk_number", "chunk_start", "chunk_end", "n_records")


def ingest_until_complete_rounds(store: ChunkStore, tables: Tables, requests: DataFrame, source) -> list[int]:
    """Repeat download runs until no task is pending; returns and logs the tasks fetched per round.

    A stopped run is followed by another as long as runs make progress; a
    stopped run that stored nothing new raises its error. Other errors are
    never retried.
    """
    fetched_per_round = []
    while True:
        before, stopped = store.manifest().count(), None
        try:
            run_ingest(store, tables.meetings, tables.sessions, tables.drivers, requests, source)
        except DownloadStopped as error:
            stopped = error
        fetched_per_round.append(store.manifest().count() - before)
        log.info("round %d fetched %d tasks", len(fetched_per_round), fetched_per_round[-1])
        if stopped is None:
            return fetched_per_round
        if fetched_per_round[-1] == 0:
            raise stopped


def ingest_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete a partly stored download: every planned task with its record count."""
    t = Tables(spark, data_dir)
    requests = cat.default_requests(t.meetings)
    source = TableSampleSource(t.car_samples)
    store = ChunkStore(spark, fresh_folder(spark, "ingest_until_complete"))
    tasks = race_tasks(t.meetings, t.sessions, t.drivers, requests)
    adopt_listing(store, tasks, t.chunk_files_stopped, source)
    ingest_until_complete_rounds(store, t, requests, source)
    return store.manifest().select("session_key", "driver_number", "chunk_number", "n_records")


def write_samples_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resolved race's rows written as JSON Lines by year, meeting and car, read back."""
    t = Tables(spark, data_dir)
    requests = cat.default_requests(t.meetings)
    store = ChunkStore(spark, fresh_folder(spark, "samples_jsonl"), fmt="json")
    run_ingest(store, t.meetings, t.sessions, t.drivers, requests, TableSampleSource(t.car_samples))
    return store.samples().select(
        "year", "meeting_slug", "name_acronym", "chunk_number", "session_key", "driver_number", "date", *CHANNELS
    )


def write_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog row (meeting, race session, roster) of every resolved race, read back."""
    t = Tables(spark, data_dir)
    store = ChunkStore(spark, fresh_folder(spark, "catalog"))
    store.write_catalog(catalog_rows(cat.resolved_races(t.meetings, t.sessions), t.meetings, t.sessions, t.drivers))
    return store.catalog().select(
        "year", "meeting_slug", "meeting_key", "meeting_name", "session_key", "date_start", "date_end", "roster"
    )


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog record as last downloaded, after all recorded download runs."""
    store = ChunkStore(spark, fresh_folder(spark, "sync_catalog"))
    return catalog_sync.sync_catalog(store, Tables(spark, data_dir).catalog_replies)


def select_stored_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year, meeting and car read from the partitioned store; the scan touches only that folder."""
    t = Tables(spark, data_dir)
    requests = cat.default_requests(t.meetings)
    store = ChunkStore(spark, fresh_folder(spark, "partitioned_store"))
    run_ingest(store, t.meetings, t.sessions, t.drivers, requests, TableSampleSource(t.car_samples))
    first = (
        cat.race_roster(t.meetings, t.sessions, t.drivers)
        .orderBy("meeting_key", "name_acronym")
        .select("year", "meeting_slug", "name_acronym")
        .first()
    )
    return read_partition(store, first["year"], first["meeting_slug"], first["name_acronym"])


def read_partition(store: ChunkStore, year: int, meeting_slug: str, name_acronym: str) -> DataFrame:
    """Stored rows of one car folder; the filter is on partition columns, so only it is scanned."""
    sel = (
        (F.col("year") == F.lit(year))
        & (F.col("meeting_slug") == F.lit(meeting_slug))
        & (F.col("name_acronym") == F.lit(name_acronym))
    )
    return store.samples().where(sel).select(*STORED_COLUMNS)


_CH = ", ".join(f"x.{c}" for c in CHANNELS)

# Rows stored for every resolved race: each sample of a roster car inside one of the race's chunks.
_STORED_ROWS = f"""
SELECT t.year, t.meeting_slug, t.name_acronym, t.session_key, t.driver_number, t.chunk_number,
       timezone('UTC', TRY_CAST(x.date AS TIMESTAMPTZ)) AS date, {_CH}
FROM tasks t JOIN car_samples x ON x.session_key = t.session_key AND x.driver_number = t.driver_number
WHERE timezone('UTC', TRY_CAST(x.date AS TIMESTAMPTZ)) >= t.chunk_start
  AND timezone('UTC', TRY_CAST(x.date AS TIMESTAMPTZ)) < t.chunk_end
"""


def _with_tasks(body: str) -> str:
    return f"WITH {RACE_TASKS_CTE},\nstored AS ({_STORED_ROWS})\n{body}"


INGEST_RACE_SQL = _with_tasks(
    """SELECT * FROM stored WHERE session_key = (SELECT session_key FROM races ORDER BY meeting_key LIMIT 1)"""
)

WRITE_SAMPLES_JSONL_SQL = _with_tasks(
    """SELECT year, meeting_slug, name_acronym, chunk_number, session_key, driver_number, date,
       speed, rpm, throttle, brake, gear, drs FROM stored"""
)

SELECT_STORED_PARTITION_SQL = _with_tasks(
    """SELECT s.* FROM stored s JOIN (
  SELECT r.year, r.meeting_slug, o.name_acronym FROM races r JOIN roster o ON o.session_key = r.session_key
  ORDER BY r.meeting_key, o.name_acronym LIMIT 1) p
ON p.year = s.year AND p.meeting_slug = s.meeting_slug AND p.name_acronym = s.name_acronym"""
)

INGEST_UNTIL_COMPLETE_SQL = _with_tasks(
    """SELECT t.session_key, t.driver_number, t.chunk_number, count(s.session_key) AS n_records
FROM tasks t LEFT JOIN stored s ON s.session_key = t.session_key AND s.driver_number = t.driver_number
 AND s.chunk_number = t.chunk_number
GROUP BY t.session_key, t.driver_number, t.chunk_number"""
)

RESUME_INTERRUPTED_INGEST_SQL = _with_tasks(
    """SELECT t.session_key, t.driver_number, t.chunk_number, t.chunk_start, t.chunk_end, count(s.session_key) AS n_records
FROM tasks t LEFT JOIN stored s ON s.session_key = t.session_key AND s.driver_number = t.driver_number
 AND s.chunk_number = t.chunk_number
WHERE t.path NOT IN (SELECT path FROM chunk_files_stopped)
GROUP BY t.session_key, t.driver_number, t.chunk_number, t.chunk_start, t.chunk_end"""
)

INCREMENTAL_INGEST_SQL = _with_tasks(
    """, per AS (
  SELECT q.year, q.country_name, q.n_matches,
         CASE WHEN q.n_matches = 0 THEN 'missing' WHEN q.n_matches > 1 THEN 'ambiguous'
              WHEN r.session_key IS NULL THEN 'no_race' ELSE 'ok' END AS status,
         r.meeting_key, r.session_key
  FROM req_match q LEFT JOIN races r ON r.year = q.year AND r.country_name = q.country_name
)
SELECT p.year, p.country_name, p.status, p.meeting_key, p.session_key,
       CASE WHEN p.status = 'ok' THEN (SELECT count(*) FROM roster o WHERE o.session_key = p.session_key) END AS n_drivers,
       CASE WHEN p.status = 'ok' THEN (SELECT count(*) FROM tasks t WHERE t.session_key = p.session_key) END AS n_chunks,
       CASE WHEN p.status = 'ok' THEN (SELECT count(*) FROM tasks t WHERE t.session_key = p.session_key) END AS n_stored,
       CASE WHEN p.status = 'ok' THEN (SELECT count(*) FROM stored s WHERE s.session_key = p.session_key) END AS n_samples
FROM per p"""
)

WRITE_CATALOG_SQL = f"""
WITH {RESOLVED_RACES_CTE}
SELECT r.year, r.meeting_slug, r.meeting_key, r.meeting_name, r.session_key, r.date_start, r.date_end,
       coalesce((SELECT list({{'driver_number': d.driver_number, 'name_acronym': d.name_acronym}}
                             ORDER BY d.driver_number, d.name_acronym)
                 FROM drivers d WHERE d.session_key = r.session_key), []) AS roster
FROM races r
"""
