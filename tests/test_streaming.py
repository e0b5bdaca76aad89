"""Streaming jobs: results equal the batch answer, across restarts and with late files."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from pitlane.plans import streams
from pitlane.sources.tables import Tables
from pitlane.streaming import samples_stream as ss
from tests.helpers import duck, duck_rows, spark_rows


def _drop_part(spark, df, folder, name, tmp):
    """Land one part of the samples in the stream folder as a single Parquet file."""
    out = os.path.join(tmp, name)
    df.coalesce(1).write.mode("overwrite").parquet(out)
    src = glob.glob(os.path.join(out, "*.parquet"))[0]
    shutil.copy(src, os.path.join(folder, f"{name}.parquet"))


def _parts(spark, data_dir):
    x = Tables(spark, data_dir).car_samples
    # Newest rows first, oldest last: later files carry earlier instants (late data).
    late = x.where(F.col("date") < "2025")
    early = x.where(F.col("date") >= "2025")
    return [early.where(F.xxhash64("date") % 2 == 0), early.where(F.xxhash64("date") % 2 != 0), late]


def test_streams_survive_restart_and_count_late_rows(spark, sf_odd, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    parts = _parts(spark, sf_odd)
    t = Tables(spark, sf_odd)
    root = os.path.join(scratch_dir, "state")

    def run_all():
        s = ss.read_sample_stream(spark, folder, max_files_per_trigger=1)
        qs = [
            ss.start_chunk_counts(s, t.sessions, f"{root}/counts", f"{root}/ck_counts"),
            ss.start_driver_profile(s, t.sessions, f"{root}/profile", f"{root}/ck_profile"),
            ss.start_store_writer(s, t.meetings, t.sessions, t.drivers, f"{root}/store", f"{root}/ck_store"),
        ]
        for q in qs:
            q.awaitTermination()

    _drop_part(spark, parts[0], folder, "p0", scratch_dir)
    _drop_part(spark, parts[1], folder, "p1", scratch_dir)
    run_all()
    # Restart from the checkpoints after the late file lands.
    _drop_part(spark, parts[2], folder, "p2", scratch_dir)
    run_all()
    run_all()

    con = duck(sf_odd)
    assert spark_rows(ss.read_chunk_counts(spark, f"{root}/counts")) == duck_rows(con, streams.STREAM_CHUNK_COUNTS_SQL)
    got = spark_rows(ss.read_driver_profile(spark, f"{root}/profile"))
    want = duck_rows(con, streams.STREAM_DRIVER_PROFILE_SQL)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5:] == w[5:]
        assert abs((g[4] or 0) - (w[4] or 0)) < 1e-9
    assert spark_rows(ss.read_store(spark, f"{root}/store")) == duck_rows(con, streams.STREAM_SAMPLES_TO_STORE_SQL)


def test_stream_jobs_match_sql(spark, sf_small):
    con = duck(sf_small)
    for job, sql in [
        (streams.stream_chunk_counts, streams.STREAM_CHUNK_COUNTS_SQL),
        (streams.stream_samples_to_store, streams.STREAM_SAMPLES_TO_STORE_SQL),
    ]:
        assert spark_rows(job(spark, sf_small)) == duck_rows(con, sql)


def write_tables_of_many_files(spark, folder):
    """Made-up samples of one car, four in its session and one after it, in a table of several files."""
    t = "2024-05-05T20:{}:00+00:00"
    samples = [(7, 44, t.format(m), v, 1, 1, 0, 1, 0, 1) for m, v in [("00", 100), ("01", 200), ("01", None), ("12", 300), ("30", 9)]]
    sessions = [(7, 1, "Race", t.format("00"), t.format("20"))]
    tables = {
        "car_samples": (samples, ss.SAMPLE_STREAM_SCHEMA),
        "sessions": (sessions, "session_key bigint, meeting_key bigint, session_name string, date_start string, date_end string"),
        "meetings": ([(1, 2024, "Made Up")], "meeting_key bigint, year bigint, meeting_name string"),
        "drivers": ([(7, 44, "ABC")], "session_key bigint, driver_number bigint, name_acronym string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_samples_of_many_files_are_counted(spark, tmp_path):
    write_tables_of_many_files(spark, tmp_path)
    assert spark_rows(streams.stream_chunk_counts(spark, str(tmp_path))) == [(7, 44, 0, 3, 2), (7, 44, 1, 1, 1)]
    assert streams.stream_samples_to_store(spark, str(tmp_path)).count() == 4


def test_samples_of_many_files_are_profiled(spark, tmp_path):
    write_tables_of_many_files(spark, tmp_path)
    assert spark_rows(streams.stream_driver_profile(spark, str(tmp_path))) == [(7, 44, 4, 3, 200.0, 100, 300)]


def test_profile_holds_no_state_on_executors(spark, tmp_path):
    write_tables_of_many_files(spark, tmp_path)
    samples = ss.read_sample_stream(spark, f"{tmp_path}/car_samples.parquet", max_files_per_trigger=1)
    q = ss.start_driver_profile(samples, Tables(spark, str(tmp_path)).sessions, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    q.awaitTermination()
    assert [p["stateOperators"] for p in q.recentProgress if p["stateOperators"]] == []
    assert spark_rows(ss.read_driver_profile(spark, f"{tmp_path}/out")) == [(7, 44, 4, 3, 200.0, 100, 300)]


def test_profile_takes_speeds_whose_sum_exceeds_a_bigint(spark, tmp_path):
    write_tables_of_many_files(spark, tmp_path)
    # Deliberately damaged speeds, made up for this test.
    damaged = [(7, 44, "2024-05-05T20:02:00+00:00", 2**62, 1, 1, 0, 1, 0, 1)] * 3
    spark.createDataFrame(damaged, ss.SAMPLE_STREAM_SCHEMA).write.mode("append").parquet(f"{tmp_path}/car_samples.parquet")
    assert spark_rows(streams.stream_driver_profile(spark, str(tmp_path))) == [(7, 44, 7, 6, 2.0**61, 100, 2**62)]
