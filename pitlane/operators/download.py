"""Download races from the timing service, from year and country alone."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from pitlane.functions.json_types import records_as_sent
from pitlane.functions.timestamps import parse_instant
from pitlane.operators.catalog import RACE_SESSION_NAME, list_catalog
from pitlane.operators.ingest import run_ingest
from pitlane.operators.sizing import local_if_small
from pitlane.sources.chunk_store import ChunkStore
from pitlane.sources.remote import (
    WHOLE_RECORD,
    AnswerLog,
    DownloadStopped,
    RemoteSampleSource,
    TimingCatalogDataSource,
    catalog_records,
    failures,
    read_catalog,
    settle,
    settle_over_runs,
)


def _look_up(transport, requests: DataFrame, endpoint: str, sleep: Callable[[float], None]) -> tuple[DataFrame, DataFrame]:
    answers = settle(transport, requests, sleep)
    records, _ = local_if_small(catalog_records(answers, endpoint))
    return records, answers.where("not settled")


def download_run(store: ChunkStore, transport, requests: DataFrame, sleep: Callable[[float], None] = time.sleep) -> None:
    """One run for a table of (year, country_name): look up the races, then fetch the chunks not yet stored.

    A failed lookup leaves out its race; whatever else can be fetched is
    stored before :class:`DownloadStopped` is raised.
    """
    ask = lambda df, pattern, *columns: df.select(F.format_string(pattern, *columns).alias("request"))
    pairs = ask(requests, "meetings?year=%d&country_name=%s", "year", "country_name")
    meetings, no_meeting = _look_up(transport, pairs, "meetings", sleep)
    races = ask(meetings, "sessions?meeting_key=%d&session_name=Race", "meeting_key")
    sessions, no_session = _look_up(transport, races, "sessions", sleep)
    drivers, no_drivers = _look_up(transport, ask(sessions, "drivers?session_key=%d", "session_key"), "drivers", sleep)
    failed = no_meeting.unionByName(no_session).unionByName(no_drivers).select("request", "reason")
    try:
        run_ingest(store, meetings, sessions, drivers, requests, RemoteSampleSource(transport, whole=True, sleep=sleep))
    except DownloadStopped as stopped:
        if stopped.missing is not None:
            stopped.missing = stopped.missing.unionByName(failed)
        raise
    if (error := failures(failed)) is not None:
        raise DownloadStopped(error, failed)


@dataclass
class Download:
    """The stored records, and the requests (request, reason) that the service left open."""

    samples: DataFrame
    missing: DataFrame


def download_races(
    store: ChunkStore,
    transport,
    requests: DataFrame,
    sleep: Callable[[float], None] = time.sleep,
    idle_runs: int = 3,
) -> Download:
    """Run downloads until one isn't stopped, or ``idle_runs`` stopped runs in a row stored nothing new.

    ``store`` must hold whole records (see :func:`whole_record_store`). What
    is missing at the end is listed, and a later call asks for it again.
    """
    idle, missing = 0, store.spark.createDataFrame([], "request string, reason string")
    while idle < idle_runs:
        before = store.manifest().count()
        try:
            download_run(store, transport, requests, sleep)
        except DownloadStopped as stopped:
            idle = 0 if store.manifest().count() > before else idle + 1
            if idle == idle_runs and stopped.missing is not None:
                missing = stopped.missing
        else:
            break
    races = store.catalog().select("session_key", "meeting_key")
    samples = store.samples().join(races, "session_key").select(
        "year", "meeting_key", "session_key", "driver_number", "chunk_number", "date", "fields"
    )
    return Download(samples, missing)


def download_answers(
    transport, requests: DataFrame, folder: str, sleep: Callable[[float], None] = time.sleep, idle_runs: int | None = 3
) -> DataFrame:
    """Ask for car data over a line that drops connections; report what arrived and what is missing and why.

    ``requests`` has car data requests with a time range. Every answer is kept
    whole in ``folder``, and a later call with the same folder asks only for what
    is still open. Returns request, outcome ('stored', 'empty' or 'missing'),
    n_records inside the asked range, n_failures (answers that settled nothing)
    and, where it is missing, the reason: 'dropped', 'cut off', 'not sent' or a status.
    """
    log = AnswerLog(requests.sparkSession, folder)
    answers = settle_over_runs(transport, requests, sleep, log, idle_runs)
    failed = log.answers().groupBy("request").agg(F.count_if(~F.col("settled")).alias("n_failures"))
    bound = lambda sign: parse_instant(F.regexp_extract("request", f"date{sign}=([^&]*)", 1))
    inside = lambda r: (parse_instant(r["date"]) >= F.col("low")) & (parse_instant(r["date"]) < F.col("high"))
    counted = answers.withColumns({"low": bound(">"), "high": bound("<")}).select(
        "request", "settled", "reason",
        F.when(F.col("settled"), F.size(F.filter(F.coalesce(records_as_sent("body"), F.array()), inside))).otherwise(0).alias("n_records"),
    )
    outcome = F.when(~F.col("settled"), "missing").when(F.col("n_records") > 0, "stored").otherwise("empty")
    return counted.join(failed, "request", "left").select(
        "request", outcome.alias("outcome"), F.col("n_records").cast("bigint").alias("n_records"),
        F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"), "reason",
    )


def whole_record_store(spark, root: str) -> ChunkStore:
    """A store whose samples keep every field that the service sent."""
    return ChunkStore(spark, root, records=WHOLE_RECORD)


def look_up_races(
    spark: SparkSession, base_url: str, requests: DataFrame, source: type[DataSource] = TimingCatalogDataSource
) -> DataFrame:
    """Meeting, race sessions and rosters of all (year, country_name) requests, through the catalog data source.

    Each endpoint is read once, for all races together.
    """
    read = lambda endpoint: read_catalog(spark, base_url, endpoint, source)
    keys = lambda df, column: [r[0] for r in df.select(column).distinct().collect()]
    asked, _ = local_if_small(requests.select("year", "country_name").distinct())
    wanted = F.col("year").isin(keys(asked, "year")) & F.col("country_name").isin(keys(asked, "country_name"))
    meetings, _ = local_if_small(read("meetings").where(wanted).join(asked, ["year", "country_name"], "left_semi"))
    races = F.col("meeting_key").isin(keys(meetings, "meeting_key")) & (F.col("session_name") == RACE_SESSION_NAME)
    sessions, _ = local_if_small(read("sessions").where(races))
    drivers, _ = local_if_small(read("drivers").where(F.col("session_key").isin(keys(sessions, "session_key"))))
    return list_catalog(meetings, sessions, drivers)
