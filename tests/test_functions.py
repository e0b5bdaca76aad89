"""Column functions and file readers on small rows the tests build (odd rows included)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitlane.functions.paths import chunk_file_name, chunk_path, meeting_slug, parse_chunk_path
from pitlane.functions.timestamps import format_instant_utc, parse_instant, parse_instant_strict
from pitlane.operators.chunks import chunk_grid_of
from pitlane.operators.profiling import describe_columns
from pitlane.operators.store_load import inspect_folder
from pitlane.sources.json_files import read_samples_json, source_files


def test_parse_and_format_instants(spark):
    rows = [
        ("2025-07-20T13:07:00+00:00",),
        ("2025-07-20T15:07:00.5+02:00",),
        ("2025-07-20T13:07:00.123456Z",),
        ("2025-07-20",),  # date only: not an instant
        ("garbage",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "s string").select("s", parse_instant("s").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got[0] == dt.datetime(2025, 7, 20, 13, 7)
    assert got[1] == dt.datetime(2025, 7, 20, 13, 7, 0, 500000)
    assert got[2] == dt.datetime(2025, 7, 20, 13, 7, 0, 123456)
    assert got[3:] == [None, None, None]
    text = df.where(F.col("t").isNotNull()).select(format_instant_utc("t").alias("x"), "t")
    for r in text.collect():
        assert r["x"].endswith("+00:00") and len(r["x"]) == 32
    back = text.select(parse_instant("x").alias("u"), "t").collect()
    assert all(r["u"] == r["t"] for r in back)


def test_strict_parse_raises_on_bad_text(spark):
    df = spark.createDataFrame([("2025-07-20T13:07:00+00:00",), ("not a time",)], "s string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_instant_strict("s")).collect()


def test_slugs_and_chunk_paths(spark):
    df = spark.createDataFrame(
        [("São Paulo-GP", 7), ("Marvalvalland  Grand Prix ", 1000), ("ÅLAND Grand Prix", 0)], "name string, n long"
    )
    out = df.select(
        meeting_slug("name").alias("slug"),
        chunk_file_name("n").alias("file"),
        chunk_path(F.lit(2025), meeting_slug("name"), F.lit("ÇUM"), "n").alias("path"),
    ).collect()
    assert [r["slug"] for r in out] == ["são_paulo-gp", "marvalvalland__grand_prix_", "åland_grand_prix"]
    assert [r["file"] for r in out] == ["chunk_007.json", "chunk_1000.json", "chunk_000.json"]
    parsed = spark.createDataFrame([(r["path"],) for r in out], "p string").select(parse_chunk_path("p").alias("x"))
    assert [tuple(r["x"]) for r in parsed.collect()] == [
        (2025, "são_paulo-gp", "ÇUM", 7),
        (2025, "marvalvalland__grand_prix_", "ÇUM", 1000),
        (2025, "åland_grand_prix", "ÇUM", 0),
    ]
    bad = spark.createDataFrame([("2025/x/race/telemetry/A/chunk_001.json.tmp",), ("2025/x/race/notes.txt",)], "p string")
    assert [r[0] for r in bad.select(parse_chunk_path("p")).collect()] == [None, None]


def test_grid_of_a_short_session(spark):
    t0 = dt.datetime(2025, 7, 20, 13, 7)
    df = spark.createDataFrame(
        [(1, t0, t0 + dt.timedelta(minutes=25)), (2, t0, t0), (3, t0, None)], "session_key long, start timestamp, end timestamp"
    )
    got = [(r["session_key"], r["chunk_number"], r["chunk_start"], r["chunk_end"]) for r in chunk_grid_of(df).orderBy("chunk_number").collect()]
    assert got == [
        (1, 0, t0, t0 + dt.timedelta(minutes=10)),
        (1, 1, t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(minutes=20)),
        (1, 2, t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=25)),
    ]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_folder_reading_listing_and_inspection(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "2025", "x_grand_prix", "race", "telemetry", "KET")
    # Lines made up for the test; the last line of chunk_001 is cut off on purpose.
    _write(os.path.join(folder, "chunk_000.json"), '{"speed": 100, "date": "2025-07-20T13:07:00+00:00"}\n{"speed": 200, "date": "2025-07-20T13:08:00+00:00", "drs": null}\n')
    _write(os.path.join(folder, "chunk_001.json"), '{"speed": null, "extra": "x"}\n{"speed": 15')
    _write(os.path.join(folder, "chunk_002.json"), "")
    _write(os.path.join(folder, "chunk_003.json.tmp"), '{"speed": 999}\n')
    _write(os.path.join(folder, "old", "chunk_000.json"), '{"speed": 999}\n')
    df = read_samples_json(spark, folder)
    assert df.count() == 4
    assert "_corrupt_record" in df.columns and "extra" in df.columns
    corrupt = df.where(F.col("_corrupt_record").isNotNull()).collect()
    assert len(corrupt) == 1 and corrupt[0]["speed"] is None
    files = {os.path.basename(r["path"]): (r["size_bytes"], r["n_lines"]) for r in source_files(spark, folder).collect()}
    assert set(files) == {"chunk_000.json", "chunk_001.json", "chunk_002.json"}
    assert files["chunk_002.json"] == (0, 0) and files["chunk_000.json"][1] == 2 and files["chunk_001.json"][1] == 2
    report = inspect_folder(spark, folder)
    stats = {r["column_name"]: r for r in report["stats"].collect()}
    assert stats["speed"]["n_values"] == 2 and stats["speed"]["mean"] == 150.0
    assert stats["speed"]["stddev"] == pytest.approx(70.71067811865476)
    assert stats["speed"]["min"] == "100" and stats["speed"]["max"] == "200"
    assert report["count"].first()["n_records"] == 4
    with pytest.raises(FileNotFoundError):
        read_samples_json(spark, os.path.join(scratch_dir, "missing"))
    empty = os.path.join(scratch_dir, "empty")
    _write(os.path.join(empty, "chunk_000.json"), "")
    e = read_samples_json(spark, empty)
    assert e.count() == 0 and e.columns == []


def test_every_line_is_a_row(spark, scratch_dir):
    """Blank lines, arrays and bare values are no records (lines made up for the test)."""
    lines = ['{"speed": 1, "a.b": true}', "", '[{"speed": 2}]', "7", "null", '{"speed": 2.5}', "{}"]
    _write(os.path.join(scratch_dir, "one", "chunk_000.json"), "\n".join(lines) + "\n")
    _write(os.path.join(scratch_dir, "two", "chunk_000.json"), '{"speed": "fast"}\n')
    df = read_samples_json(spark, os.path.join(scratch_dir, "one"))
    assert dict(df.dtypes) == {"speed": "double", "a.b": "boolean", "_corrupt_record": "string"}
    assert sorted(map(str, df.select("speed", "_corrupt_record").toPandas()["_corrupt_record"].dropna())) == ["", "7", '[{"speed": 2}]', "null"]
    assert df.count() == 7 and df.where("speed is not null").count() == 2
    both = read_samples_json(spark, [os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "two")])
    assert dict(both.dtypes)["speed"] == "string" and both.count() == 8
    given = read_samples_json(spark, os.path.join(scratch_dir, "two"), "speed bigint, _corrupt_record string")
    assert [tuple(r) for r in given.collect()] == [(None, None)]


def test_describe_of_strings_and_numbers(spark):
    df = spark.createDataFrame([("10", 100), ("9", 200), ("x", None)], "s string, v long")
    stats = {r["column_name"]: r for r in describe_columns(df).collect()}
    assert stats["s"]["n_values"] == 3 and stats["s"]["mean"] == 9.5
    assert stats["s"]["min"] == "10" and stats["s"]["max"] == "x"
    assert stats["v"]["n_values"] == 2 and stats["v"]["mean"] == 150.0


def test_broadcast_check_falls_back_to_a_shuffle_join_above_the_bound(spark):
    from pitlane.operators.sizing import broadcast_if_small, local_if_small

    small = spark.range(5).withColumnRenamed("id", "k")
    local, fits = local_if_small(small, max_rows=10)
    assert fits and local.count() == 5
    kept, fits = local_if_small(small, max_rows=2)
    assert not fits and kept is small
    big = spark.range(100).withColumnRenamed("id", "k")
    assert big.join(broadcast_if_small(small, max_rows=2), "k").count() == 5
    assert big.join(broadcast_if_small(small, max_rows=10), "k").count() == 5


def test_strict_resolution_raises_for_bad_requests(spark):
    from pitlane.operators.catalog import resolve_meeting, resolve_race_session

    # Catalog rows made up for the test: one country with two meetings, one with none.
    meetings = spark.createDataFrame(
        [(1, 2025, "A"), (2, 2025, "A"), (3, 2025, "B")], "meeting_key long, year long, country_name string"
    )
    sessions = spark.createDataFrame(
        [(10, 3, "Race", "2025-01-01T10:00:00+00:00")], "session_key long, meeting_key long, session_name string, date_start string"
    )
    ok = spark.createDataFrame([(2025, "B")], "year long, country_name string")
    assert resolve_meeting(ok, meetings, strict=True).first()["meeting_key"] == 3
    for bad in [(2025, "A"), (2025, "C")]:
        req = spark.createDataFrame([bad], "year long, country_name string")
        with pytest.raises(Exception, match="ambiguous|missing"):
            resolve_meeting(req, meetings, strict=True).collect()
    with pytest.raises(Exception, match="no race session"):
        resolve_race_session(meetings, sessions, strict=True).collect()
