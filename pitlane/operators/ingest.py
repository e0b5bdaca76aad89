"""Incremental chunked download into the sample store.

One run, for a table of (year, country_name) requests at once:

1. resolve every request to its race (status 'ok', 'missing',
   'ambiguous' or 'no_race'); only 'ok' requests go on;
2. replace the stored catalog rows of those races;
3. plan the fetch tasks (race x roster car x chunk) and keep those not in
   the manifest (an anti-join on the task keys);
4. fetch the pending tasks from a sample source, in bounded batches;
   each batch writes its rows under a new run id and then appends one
   manifest row per task, empty chunks included.

A rerun finds every task in the manifest and fetches nothing; a run that
stops between a batch's data write and its manifest write is invisible and
its tasks are fetched again, so every stored row is visible once.

The sample source is anything with ``fetch(tasks)`` returning the tasks' rows
(session_key, driver_number, chunk_number, date, channels...), the tasks that
are finished, and what stopped the others. Finished tasks are stored before
the run stops. :class:`TableSampleSource` answers from a table of samples,
:class:`pitlane.sources.remote.RemoteSampleSource` from the live service.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.operators import catalog as cat
from pitlane.operators.chunks import CHUNK_MINUTES, assign_to_chunks, race_tasks
from pitlane.operators.samples import with_instant
from pitlane.operators.sizing import broadcast_if_small, local_if_small
from pitlane.sources.chunk_store import TASK_KEYS, ChunkStore
from pitlane.sources.remote import DownloadStopped, Fetched, chunk_request
from pitlane.sources.tables import CHANNELS

ADOPTED = "adopted-"


class TableSampleSource:
    """Answers chunk fetches from a table of samples shaped like the service's records.

    Each task's rows are the samples of its car and session whose instant
    lies in its chunk; the chunk of a sample is computed from the session
    start, so the lookup is one equi-join for all tasks together.
    """

    #: Tasks stored together: each batch is one Spark job and one manifest file.
    batch_tasks = 1_000_000

    def __init__(self, samples: DataFrame, minutes: int = CHUNK_MINUTES):
        self.samples = samples
        self.minutes = minutes

    def fetch(self, tasks: DataFrame) -> Fetched:
        x = with_instant(self.samples.select("session_key", "driver_number", "date", *CHANNELS), for_ranges=True)
        a = assign_to_chunks(x, tasks, self.minutes)
        rows = a.select("session_key", "driver_number", "chunk_number", F.col("instant").alias("date"), *CHANNELS)
        return Fetched(rows, tasks)


def new_run_id() -> str:
    """Sortable, unique id of one download run (or batch)."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def whole_record(kind: str, table: DataFrame) -> Column:
    """A catalog row as (kind, fields): all fields as the service sent them, or else the table's columns, by name."""
    if "fields" in table.columns:
        fields = table["fields"]
    else:
        columns = [F.struct(F.lit(c).alias("name"), table[f"`{c}`"].cast("string").alias("value")) for c in sorted(table.columns)]
        fields = F.array(*columns)
    return F.struct(F.lit(kind).alias("kind"), fields.alias("fields"))


def catalog_rows(races: DataFrame, meetings: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per race: meeting, race session (text bounds as given), its roster, and all their records whole.

    The roster keeps repeated entries, sorted by driver_number then
    acronym; its size is that of one session's entry list.
    """
    entry = F.struct("driver_number", "name_acronym")
    entries = drivers.select("session_key", entry.alias("entry"), whole_record("driver", drivers).alias("record"))
    rosters = entries.join(races.select("session_key"), "session_key", "left_semi").groupBy("session_key").agg(
        F.array_sort(F.collect_list("entry")).alias("roster"), F.array_sort(F.collect_list("record")).alias("cars")
    )
    meeting = meetings.select("meeting_key", whole_record("meeting", meetings).alias("meeting"))
    session = sessions.select("session_key", whole_record("session", sessions).alias("session"))
    whole = races.join(meeting, "meeting_key").join(session, "session_key").join(rosters, "session_key", "left")
    or_none = lambda c: F.coalesce(F.col(c), F.array().cast(rosters.schema[c].dataType))
    return whole.select(
        "year",
        "meeting_slug",
        "meeting_key",
        "meeting_name",
        "session_key",
        "date_start",
        "date_end",
        or_none("roster").alias("roster"),
        F.lit(None).cast("bigint").alias("run_number"),
        F.concat(F.array("meeting", "session"), or_none("cars")).alias("records"),
    )


def run_ingest(
    store: ChunkStore,
    meetings: DataFrame,
    sessions: DataFrame,
    drivers: DataFrame,
    requests: DataFrame,
    source,
    minutes: int = CHUNK_MINUTES,
    batch_tasks: int | None = None,
) -> list[dict]:
    """Run one incremental download; returns one dict per fetched batch (run_id).

    Raises :class:`DownloadStopped` after storing what a batch has finished.
    """
    # The catalog side (races, their tasks) is computed once and kept as a
    # local relation when its size allows; every later step reuses it.
    races, _ = local_if_small(cat.resolved_races(meetings, sessions, requests))
    store.write_catalog(catalog_rows(races, meetings, sessions, drivers))
    tasks = race_tasks(meetings, sessions, drivers, requests, minutes, races=races)
    check_same_grid(store, tasks)
    done = store.manifest().select(*TASK_KEYS)
    pending, _ = local_if_small(tasks.join(done, TASK_KEYS, "left_anti"))
    n_pending = pending.count()
    batches = []
    if n_pending == 0:
        return batches
    n_batches = -(-n_pending // (batch_tasks or source.batch_tasks))
    # Batches split the pending tasks by a hash of their keys: deterministic, no sort.
    bucket = F.pmod(F.xxhash64(*TASK_KEYS), F.lit(n_batches))
    for b in range(n_batches):
        part = pending.where(bucket == b) if n_batches > 1 else pending
        try:
            batches.append(_fetch_batch(store, part, source, minutes))
        except DownloadStopped as stopped:
            if stopped.missing is not None and b + 1 < n_batches:
                later = pending.where(bucket > b).select(chunk_request().alias("request"), F.lit("not sent").alias("reason"))
                stopped.missing = stopped.missing.unionByName(later)
            raise
    return batches


def check_same_grid(store: ChunkStore, tasks: DataFrame) -> None:
    """Refuse to continue a download whose stored chunks were cut with other bounds (another width)."""
    man = store.manifest().select(*TASK_KEYS, F.col("chunk_start").alias("m_start"), F.col("chunk_end").alias("m_end"))
    clash = tasks.join(man, TASK_KEYS).where((F.col("chunk_start") != F.col("m_start")) | (F.col("chunk_end") != F.col("m_end")))
    row = clash.select("session_key").first()
    if row is not None:
        raise ValueError(
            f"session {row['session_key']} was stored with other chunk bounds; use the width it was started with"
        )


def _fetch_batch(store: ChunkStore, part: DataFrame, source, minutes: int, prefix: str = "") -> dict:
    run_id = prefix + new_run_id()
    attrs = broadcast_if_small(part.select(*TASK_KEYS, "year", "meeting_slug", "name_acronym"))
    fetched = source.fetch(part)
    store.write_samples(fetched.rows.join(attrs, TASK_KEYS), run_id)
    counts = store.raw_samples(run_id).groupBy(*TASK_KEYS).agg(F.count("*").alias("n"))
    manifest_rows = fetched.finished.join(counts, TASK_KEYS, "left").select(
        "session_key",
        "driver_number",
        "name_acronym",
        "chunk_number",
        "chunk_start",
        "chunk_end",
        "year",
        "meeting_slug",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_records"),
        F.lit(run_id).alias("run_id"),
    )
    store.append_manifest(manifest_rows)
    if fetched.error is not None:
        raise DownloadStopped(fetched.error, fetched.missing)
    return {"run_id": run_id}


def adopt_listing(store: ChunkStore, tasks: DataFrame, listing: DataFrame, stored, minutes: int = CHUNK_MINUTES) -> int:
    """Take over the chunks that an existing store of chunk files already holds.

    ``listing`` has one row per stored object (``path``); a task is held when
    its chunk path is listed, whatever the file's size. The rows of those
    chunks are read from ``stored`` and written to this store, so that it ends
    up like that of an uninterrupted download. Returns the number of tasks.
    """
    held = tasks.join(listing.select("path").distinct(), "path", "left_semi")
    held, _ = local_if_small(held.join(store.manifest().select(*TASK_KEYS), TASK_KEYS, "left_anti"))
    n = held.count()
    if n:
        _fetch_batch(store, held, stored, minutes, ADOPTED)
    return n


def ingest_summary(
    store: ChunkStore,
    meetings: DataFrame,
    sessions: DataFrame,
    drivers: DataFrame,
    requests: DataFrame,
    minutes: int = CHUNK_MINUTES,
) -> DataFrame:
    """Per request: status and, for 'ok', race keys, roster cars, chunks, stored tasks and stored rows."""
    status = cat.request_status(requests, meetings, sessions)
    tasks = race_tasks(meetings, sessions, drivers, requests, minutes)
    per_race = tasks.groupBy("session_key").agg(F.count("*").alias("n_chunks"))
    man = store.manifest().select(*TASK_KEYS).distinct()
    stored = tasks.join(man, TASK_KEYS, "left_semi").groupBy("session_key").agg(F.count("*").alias("n_stored"))
    rows = store.samples().join(
        tasks.select("session_key").distinct(), "session_key", "left_semi"
    ).groupBy("session_key").agg(F.count("*").alias("n_samples"))
    rost = cat.roster(drivers).groupBy("session_key").agg(F.count("*").alias("n_roster"))
    j = (
        status.join(per_race, "session_key", "left")
        .join(stored, "session_key", "left")
        .join(rows, "session_key", "left")
        .join(rost, "session_key", "left")
    )
    ok = F.col("status") == "ok"

    def when_ok(c):
        return F.when(ok, F.coalesce(c, F.lit(0)).cast("bigint"))

    return j.select(
        "year",
        "country_name",
        "status",
        F.when(ok, F.col("meeting_key")).alias("meeting_key"),
        F.when(ok, F.col("session_key")).alias("session_key"),
        when_ok(F.col("n_roster")).alias("n_drivers"),
        when_ok(F.col("n_chunks")).alias("n_chunks"),
        when_ok(F.col("n_stored")).alias("n_stored"),
        when_ok(F.col("n_samples")).alias("n_samples"),
    )
