"""Chunking: cut sessions into fixed-width time ranges and pair them with cars.

A session [start, end) is cut into half-open ranges anchored at its start:
chunk k spans [start + k*w, min(start + (k+1)*w, end)). A session whose end
is missing or not after its start has no chunks. Because the grid is
anchored at each session's own start, a sample's chunk is plain integer
arithmetic, ``(t - start) div w``: assigning samples to chunks is an
equi-join on the session followed by a division, never a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.paths import chunk_path
from pitlane.functions.timestamps import from_micros, parse_instant, to_micros
from pitlane.operators.catalog import resolved_races, roster
from pitlane.operators.sizing import broadcast_if_small

CHUNK_MINUTES = 10


def width_micros(minutes: int) -> int:
    return int(minutes) * 60 * 1_000_000


def session_bounds(sessions: DataFrame) -> DataFrame:
    """session_key with parsed start and end instants (end may be null)."""
    return sessions.select(
        "session_key",
        "meeting_key",
        parse_instant("date_start").alias("start"),
        parse_instant("date_end").alias("end"),
    )


def chunk_grid_of(bounds: DataFrame, minutes: int = CHUNK_MINUTES, start: str = "start", end: str = "end") -> DataFrame:
    """Explode (session_key, start, end) rows into one row per chunk.

    Output: the input columns plus chunk_number, chunk_start, chunk_end.
    """
    w = width_micros(minutes)
    s_us = to_micros(start)
    e_us = to_micros(end)
    n_chunks = F.ceil((e_us - s_us) / F.lit(w)).cast("bigint")
    valid = bounds.where(F.col(end).isNotNull() & F.col(start).isNotNull() & (F.col(end) > F.col(start)))
    k = F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("chunk_number")
    exploded = valid.select("*", k)
    c_start = s_us + F.col("chunk_number") * F.lit(w)
    return exploded.withColumn("chunk_start", from_micros(c_start)).withColumn(
        "chunk_end", from_micros(F.least(c_start + F.lit(w), e_us))
    )


def chunk_grid(sessions: DataFrame, minutes: int = CHUNK_MINUTES) -> DataFrame:
    """One row per session and chunk: session_key, chunk_number, chunk_start, chunk_end."""
    return chunk_grid_of(session_bounds(sessions), minutes).select("session_key", "chunk_number", "chunk_start", "chunk_end")


def race_tasks(
    meetings: DataFrame,
    sessions: DataFrame,
    drivers: DataFrame,
    requests: DataFrame | None = None,
    minutes: int = CHUNK_MINUTES,
    races: DataFrame | None = None,
) -> DataFrame:
    """Every (resolved race, roster car, chunk) fetch task with its store path.

    Columns: year, meeting_key, meeting_slug, session_key, driver_number,
    name_acronym, chunk_number, chunk_start, chunk_end, race_start, path.
    ``races`` (from :func:`resolved_races`) saves resolving the requests again.
    """
    if races is None:
        races = resolved_races(meetings, sessions, requests)
    races = races.select("year", "meeting_key", "meeting_slug", "session_key", "race_start", "race_end")
    grid = chunk_grid_of(races, minutes, start="race_start", end="race_end")
    tasks = grid.join(roster(drivers), "session_key")
    return tasks.select(
        "year",
        "meeting_key",
        "meeting_slug",
        "session_key",
        "driver_number",
        "name_acronym",
        "chunk_number",
        "chunk_start",
        "chunk_end",
        "race_start",
        chunk_path("year", "meeting_slug", "name_acronym", "chunk_number").alias("path"),
    )


def plan_fetch_tasks(meetings: DataFrame, sessions: DataFrame, drivers: DataFrame, minutes: int = CHUNK_MINUTES) -> DataFrame:
    """One row per resolved race, roster car and chunk."""
    return race_tasks(meetings, sessions, drivers, minutes=minutes).select(
        "session_key", "driver_number", "name_acronym", "chunk_number", "chunk_start", "chunk_end"
    )


def assign_to_chunks(samples: DataFrame, tasks: DataFrame, minutes: int = CHUNK_MINUTES) -> DataFrame:
    """Put each sample of a task's car and session into the task whose chunk holds its instant.

    ``samples`` needs session_key, driver_number and an ``instant``
    timestamp; ``tasks`` needs session_key, driver_number, chunk_number,
    chunk_start, chunk_end and race_start. The chunk is computed from the
    session start by integer division, then matched to the tasks with an
    equi-join on (session_key, driver_number, chunk_number), so samples of
    cars or chunks without a task drop out. The task side is broadcast when
    its size allows; otherwise both sides shuffle on the three keys, which
    spreads a hot car over its chunks.
    """
    w = width_micros(minutes)
    starts = broadcast_if_small(tasks.select("session_key", "race_start").distinct())
    with_chunk = samples.join(starts, "session_key").withColumn(
        "chunk_number",
        F.floor((to_micros("instant") - to_micros("race_start")) / F.lit(w)).cast("bigint"),
    ).drop("race_start")
    t = broadcast_if_small(
        tasks.select("session_key", "driver_number", "chunk_number", "chunk_start", "chunk_end")
    )
    return with_chunk.join(t, ["session_key", "driver_number", "chunk_number"]).where(
        (F.col("instant") >= F.col("chunk_start")) & (F.col("instant") < F.col("chunk_end"))
    )


def chunk_record_counts(tasks: DataFrame, assigned: DataFrame) -> DataFrame:
    """n_records per task: its assigned rows with repeats counted, 0 when none."""
    counts = assigned.groupBy("session_key", "driver_number", "chunk_number").agg(F.count("*").alias("n"))
    return tasks.select("session_key", "driver_number", "chunk_number").join(
        counts, ["session_key", "driver_number", "chunk_number"], "left"
    ).select(
        "session_key",
        "driver_number",
        "chunk_number",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_records"),
    )


def pending_tasks(tasks: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Tasks whose store path is not in ``stored_paths`` (any size, so an empty chunk counts as stored)."""
    return tasks.join(stored_paths.select("path").distinct(), "path", "left_anti")


def chunk_coverage(tasks: DataFrame, listing: DataFrame) -> DataFrame:
    """Per race and roster car: planned, stored, stored-empty and missing chunk counts."""
    files = listing.select("path", "size_bytes").groupBy("path").agg(F.min("size_bytes").alias("size_bytes"))
    j = tasks.select("session_key", "driver_number", "path").join(files, "path", "left")
    return j.groupBy("session_key", "driver_number").agg(
        F.count("*").alias("n_planned"),
        F.count("size_bytes").alias("n_stored"),
        F.count(F.when(F.col("size_bytes") == 0, True)).alias("n_empty"),
    ).withColumn("n_missing", F.col("n_planned") - F.col("n_stored"))
