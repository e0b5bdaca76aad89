"""Download runs: results against SQL, reruns, interrupted runs and the catalog store."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from pitlane.operators import catalog as cat
from pitlane.operators.chunks import race_tasks
from pitlane.operators.ingest import TableSampleSource, adopt_listing, catalog_rows, run_ingest
from pitlane.plans import ingest
from pitlane.sources.chunk_store import ChunkStore
from pitlane.sources.remote import DownloadStopped, Fetched
from pitlane.sources.tables import CHANNELS, Tables
from tests.helpers import assert_same, duck, spark_rows

JOBS = [
    ("ingest_race", ingest.ingest_race_job, ingest.INGEST_RACE_SQL),
    ("incremental_ingest", ingest.incremental_ingest, ingest.INCREMENTAL_INGEST_SQL),
    ("resume_interrupted_ingest", ingest.resume_interrupted_ingest, ingest.RESUME_INTERRUPTED_INGEST_SQL),
    ("ingest_until_complete", ingest.ingest_until_complete, ingest.INGEST_UNTIL_COMPLETE_SQL),
    ("write_samples_jsonl", ingest.write_samples_jsonl, ingest.WRITE_SAMPLES_JSONL_SQL),
    ("write_catalog", ingest.write_catalog, ingest.WRITE_CATALOG_SQL),
    ("select_stored_partition", ingest.select_stored_partition, ingest.SELECT_STORED_PARTITION_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_ingest_jobs_match_sql(spark, sf_odd, name, job, sql):
    assert_same(job(spark, sf_odd), duck(sf_odd), sql)


def _requests(t):
    return cat.default_requests(t.meetings)


def test_rerun_fetches_nothing_and_returns_same_rows(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    year, country = ingest.first_resolving_request(t)
    first = spark_rows(ingest.ingest_race(store, t, year, country))
    n_manifest = store.manifest().count()
    runs = store.manifest().select("run_id").distinct().count()
    second = spark_rows(ingest.ingest_race(store, t, year, country))
    assert first == second
    assert store.manifest().count() == n_manifest
    assert store.manifest().select("run_id").distinct().count() == runs


def test_unknown_request_is_an_error(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    with pytest.raises(ValueError):
        ingest.ingest_race(ChunkStore(spark, scratch_dir), t, 1900, "Nowhere")


def test_failure_between_data_and_manifest_stores_each_row_once(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    src = TableSampleSource(t.car_samples)
    reqs = _requests(t)
    # A run that wrote its data but died before its manifest rows: written, never recorded.
    tasks = race_tasks(t.meetings, t.sessions, t.drivers, reqs)
    attrs = tasks.select("session_key", "driver_number", "chunk_number", "year", "meeting_slug", "name_acronym")
    store.write_samples(src.fetch(tasks).rows.join(attrs, ["session_key", "driver_number", "chunk_number"]), "crashed-run")
    assert store.samples().count() == 0
    run_ingest(store, t.meetings, t.sessions, t.drivers, reqs, src)
    clean = ChunkStore(spark, scratch_dir + "/clean")
    run_ingest(clean, t.meetings, t.sessions, t.drivers, reqs, src)
    assert spark_rows(store.samples().drop("run_id")) == spark_rows(clean.samples().drop("run_id"))


class StopsEarly(TableSampleSource):
    """Fails after some batches, or finishes only the even chunks of one (made up for the tests)."""

    def __init__(self, samples, batches, half=False):
        super().__init__(samples)
        self.batches, self.half = batches, half

    def fetch(self, tasks):
        self.batches -= 1
        if self.batches >= 0:
            return super().fetch(tasks)
        kept = tasks.where("chunk_number % 2 = 0") if self.half else tasks.limit(0)
        self.half = False
        return Fetched(super().fetch(kept).rows, kept, "service unavailable")


@pytest.mark.parametrize("batches,half", [(1, False), (0, True)])
def test_resumed_run_equals_uninterrupted(spark, sf_small, scratch_dir, batches, half):
    t = Tables(spark, sf_small)
    src = TableSampleSource(t.car_samples)
    reqs = _requests(t)
    partial = ChunkStore(spark, scratch_dir + "/partial")
    with pytest.raises(DownloadStopped):
        run_ingest(partial, t.meetings, t.sessions, t.drivers, reqs, StopsEarly(t.car_samples, batches, half), batch_tasks=150)
    n_first = partial.manifest().count()
    run_ingest(partial, t.meetings, t.sessions, t.drivers, reqs, src)
    assert 0 < n_first < partial.manifest().count()
    whole = ChunkStore(spark, scratch_dir + "/whole")
    run_ingest(whole, t.meetings, t.sessions, t.drivers, reqs, src)
    assert spark_rows(partial.samples().drop("run_id")) == spark_rows(whole.samples().drop("run_id"))
    key = ["session_key", "driver_number", "chunk_number", "n_records"]
    assert spark_rows(partial.manifest().select(*key)) == spark_rows(whole.manifest().select(*key))


def test_store_with_adopted_chunks_equals_uninterrupted(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    src, reqs = TableSampleSource(t.car_samples), _requests(t)
    adopted, whole = ChunkStore(spark, scratch_dir + "/adopted"), ChunkStore(spark, scratch_dir + "/whole")
    tasks = race_tasks(t.meetings, t.sessions, t.drivers, reqs)
    n = adopt_listing(adopted, tasks, tasks.where("chunk_number % 2 = 0").select("path"), src)
    rounds = ingest.ingest_until_complete_rounds(adopted, t, reqs, src)
    assert n > 0 and rounds == [tasks.count() - n]
    run_ingest(whole, t.meetings, t.sessions, t.drivers, reqs, src)
    assert spark_rows(adopted.samples().drop("run_id")) == spark_rows(whole.samples().drop("run_id"))


def test_rounds_end_when_nothing_more_is_fetched(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    with pytest.raises(DownloadStopped):
        ingest.ingest_until_complete_rounds(
            ChunkStore(spark, scratch_dir), t, _requests(t), StopsEarly(t.car_samples, 0, half=True)
        )


def test_two_races_with_one_slug_keep_their_catalog_rows(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    rows = catalog_rows(cat.resolved_races(t.meetings, t.sessions), t.meetings, t.sessions, t.drivers)
    store.write_catalog(rows)
    store.write_catalog(rows.withColumn("meeting_key", F.col("meeting_key") + 5000))
    assert store.catalog().count() == 2 * rows.count()


def test_catalog_overwrite_touches_only_written_races(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    races = cat.resolved_races(t.meetings, t.sessions)
    rows = catalog_rows(races, t.meetings, t.sessions, t.drivers)
    store.write_catalog(rows)
    # Made up for the test: an older stored race that this run does not write.
    other = rows.withColumn("meeting_slug", F.lit("older_race")).withColumn("meeting_key", F.lit(-1).cast("bigint"))
    store.write_catalog(other)
    store.write_catalog(rows)
    got = store.catalog()
    assert got.count() == rows.count() + other.count()
    assert got.where(F.col("meeting_slug") == "older_race").count() == other.count()


def test_a_renamed_meeting_has_one_catalog_row(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    races = cat.resolved_races(t.meetings, t.sessions)
    store.write_catalog(catalog_rows(races, t.meetings, t.sessions, t.drivers))
    key = races.first()["meeting_key"]
    renamed = F.when(F.col("meeting_key") == key, "Renamed Prize").otherwise(F.col("meeting_name"))
    meetings = t.meetings.where(F.col("meeting_key") == key).withColumn("meeting_name", renamed)
    now = cat.resolved_races(meetings, t.sessions)
    store.write_catalog(catalog_rows(now, meetings, t.sessions, t.drivers))
    got = store.catalog()
    assert got.count() == races.count()
    assert [r["meeting_slug"] for r in got.where(F.col("meeting_key") == key).collect()] == ["renamed_prize"]


def test_catalog_keeps_whole_records(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    store.write_catalog(catalog_rows(cat.resolved_races(t.meetings, t.sessions), t.meetings, t.sessions, t.drivers))
    race = store.catalog().orderBy("meeting_key").first()
    cars = [{f["name"]: f["value"] for f in r["fields"]} for r in race["records"] if r["kind"] == "driver"]
    stored = t.drivers.where(F.col("session_key") == race["session_key"]).collect()
    as_text = lambda v: None if v is None else str(v)
    assert sorted(map(str, cars)) == sorted(str({c: as_text(r[c]) for c in sorted(t.drivers.columns)}) for r in stored)
    assert [r["kind"] for r in race["records"]][:2] == ["meeting", "session"]


def test_car_folders_have_few_files(spark, sf_small, scratch_dir):
    """Two chunks of one car, and many of another, end up in one file per car; a folder beyond the target size is cut."""
    rows = spark.range(60_000).select(
        F.lit(1).cast("bigint").alias("session_key"), F.when(F.col("id") < 50, 4).otherwise(1).cast("bigint").alias("driver_number"),
        (F.col("id") % 12).alias("chunk_number"), F.timestamp_micros(F.col("id") * 250_000).alias("date"),
        *[F.hash("id", F.lit(c)).cast("bigint").alias(c) for c in CHANNELS],
        F.lit(2025).cast("bigint").alias("year"), F.lit("x").alias("meeting_slug"), F.concat(F.lit("C"), "driver_number").alias("name_acronym"),
    )

    def files(folder: str, size: str) -> dict[str, int]:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        try:
            store = ChunkStore(spark, f"{scratch_dir}/{folder}")
            store.write_samples(rows, "r")
        finally:
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        names = spark.read.parquet(store.samples_path).select("name_acronym", F.input_file_name().alias("f")).distinct()
        return {r["name_acronym"]: r["count"] for r in names.groupBy("name_acronym").count().collect()}

    assert files("normal", "64m") == {"C1": 1, "C4": 1}
    busy = files("busy", "200k")
    assert busy["C4"] == 1 and busy["C1"] > 2


def test_jsonl_round_trip_keeps_nulls_and_microseconds(spark, sf_odd, scratch_dir):
    t = Tables(spark, sf_odd)
    store = ChunkStore(spark, scratch_dir, fmt="json")
    run_ingest(store, t.meetings, t.sessions, t.drivers, _requests(t), TableSampleSource(t.car_samples))
    parquet = ChunkStore(spark, scratch_dir + "/pq")
    run_ingest(parquet, t.meetings, t.sessions, t.drivers, _requests(t), TableSampleSource(t.car_samples))
    assert spark_rows(store.samples().drop("run_id")) == spark_rows(parquet.samples().drop("run_id"))
    assert store.samples().where(F.col("drs").isNull()).count() > 0
    assert store.samples().where(F.unix_micros("date") % 1000 != 0).count() > 0
    # Every written line keeps null fields as JSON null.
    text = spark.read.text(store.samples_path)
    assert text.where(F.col("value").contains('"drs":null')).count() > 0


def test_selected_partition_is_pruned(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    run_ingest(store, t.meetings, t.sessions, t.drivers, _requests(t), TableSampleSource(t.car_samples))
    df = ingest.read_partition(store, 2025, "ketvalvalland_grand_prix", "KET")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    part = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert part and "ketvalvalland_grand_prix" in part[0] and "KET" in part[0]
    assert df.count() > 0


def test_a_new_chunk_width_is_refused_for_a_started_session(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = ChunkStore(spark, scratch_dir)
    src = TableSampleSource(t.car_samples)
    run_ingest(store, t.meetings, t.sessions, t.drivers, _requests(t), src, minutes=10)
    with pytest.raises(ValueError, match="other chunk bounds"):
        run_ingest(store, t.meetings, t.sessions, t.drivers, _requests(t), TableSampleSource(t.car_samples, 5), minutes=5)
