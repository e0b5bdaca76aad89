"""Properties of chunking, neighbour windows and approximate percentiles, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.operators.analytics import rolling_speed_mean
from pitlane.operators.approx import speed_percentiles
from pitlane.operators.chunks import chunk_grid_of
from pitlane.operators.sequences import with_neighbors
from pitlane.plans import analytics
from tests.helpers import spark_rows

T0 = dt.datetime(2025, 7, 20, 13, 7, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 10**10), st.integers(-(10**9), 4 * 10**10)),
        min_size=1,
        max_size=6,
    )
)
def test_chunks_tile_each_session(spark, spans):
    rows = [(i, T0 + dt.timedelta(microseconds=s), T0 + dt.timedelta(microseconds=s + d)) for i, (s, d) in enumerate(spans)]
    df = spark.createDataFrame(rows, "session_key long, start timestamp, end timestamp")
    got = {}
    for r in chunk_grid_of(df, 10).collect():
        got.setdefault(r["session_key"], []).append((r["chunk_number"], r["chunk_start"], r["chunk_end"]))
    for key, start, end in rows:
        chunks = sorted(got.get(key, []))
        if end <= start:
            assert not chunks
            continue
        assert [c[0] for c in chunks] == list(range(len(chunks)))
        assert chunks[0][1] == start and chunks[-1][2] == end
        for (_, a0, a1), (_, b0, _) in zip(chunks, chunks[1:]):
            assert a1 == b0 and a1 - a0 == dt.timedelta(minutes=10)
        assert chunks[-1][2] - chunks[-1][1] <= dt.timedelta(minutes=10)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 400 * 10**6), st.one_of(st.none(), st.integers(0, 350))),
        min_size=1,
        max_size=60,
        unique_by=lambda r: (r[0], r[1]),
    )
)
def test_bucketed_neighbours_equal_plain_windows(spark, rows):
    data = [(car, T0 + dt.timedelta(microseconds=us), speed) for car, us, speed in rows]
    df = spark.createDataFrame(data, "car long, instant timestamp, speed long")
    got = with_neighbors(df, ["car"], "instant", ["speed"], bucket_seconds=7)
    w = Window.partitionBy("car").orderBy("instant")
    want = df.select(
        "car",
        "instant",
        "speed",
        F.lag("instant").over(w).alias("prev_instant"),
        F.lag("speed").over(w).alias("prev_speed"),
        F.lead("instant").over(w).alias("next_instant"),
        F.lead("speed").over(w).alias("next_speed"),
    )
    cols = ["car", "instant", "speed", "prev_instant", "prev_speed", "next_instant", "next_speed"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 300 * 10**6), st.one_of(st.none(), st.integers(0, 350))),
        min_size=1,
        max_size=50,
        unique_by=lambda r: r[0],
    )
)
def test_trailing_mean_equals_brute_force(spark, rows):
    data = [(1, 1, T0 + dt.timedelta(microseconds=us), speed) for us, speed in rows]
    df = spark.createDataFrame(data, "session_key long, driver_number long, instant timestamp, speed long")
    got = {r["instant"]: (r["rolling_mean"], r["n_window"]) for r in rolling_speed_mean(df).collect()}
    for _, _, t, _ in data:
        inside = [s for _, _, u, s in data if s is not None and t - dt.timedelta(seconds=10) < u <= t]
        mean = sum(inside) / len(inside) if inside else None
        g_mean, g_n = got[t]
        assert g_n == len(inside)
        assert (g_mean is None and mean is None) or math.isclose(g_mean, mean)


def test_percentiles_are_actual_speeds_within_rank_error(spark, sf_odd):
    base = analytics._base(spark, sf_odd)
    got = {(r["session_key"], r["driver_number"]): r for r in speed_percentiles(base).collect()}
    speeds = {}
    for r in base.where(F.col("speed").isNotNull()).select("session_key", "driver_number", "speed").collect():
        speeds.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(speeds)
    for k, vals in speeds.items():
        vals.sort()
        n = len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[k][name]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
