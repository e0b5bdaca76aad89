"""Lap reports against SQL, and the lap comparison against a plain version."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitlane.operators.laps import samples_in_laps, timed_laps
from pitlane.operators.samples import dedupe_samples, with_instant
from pitlane.plans import laps
from pitlane.sources.tables import Tables
from tests.helpers import assert_same, duck

JOBS = ["race_report", "lap_telemetry_report", "speed_trace_compare", "rpm_outliers"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_reports_match_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(laps, name)(spark, data_dir), duck(data_dir), getattr(laps, name.upper() + "_SQL"))


def plain_points(samples: list[tuple[int, int]]) -> dict[int, tuple[float, float]]:
    """Seconds and speed at each percent of the distance covered by (microseconds, speed) samples."""
    samples = sorted(samples)
    covered = [0.0]
    for (t0, v0), (t, v) in zip(samples, samples[1:], strict=False):
        covered.append(covered[-1] + (v0 + v) / 2 * (t - t0) / 3.6e9)
    points = {}
    for p in range(101) if covered[-1] > 0 else ():
        target = covered[-1] * p / 100 if p < 100 else covered[-1]
        i = next(i for i, d in enumerate(covered) if d >= target)
        (t0, v0), (t, v) = samples[max(i - 1, 0)], samples[i]
        part = (target - covered[i - 1]) / (covered[i] - covered[i - 1]) if i else 1.0
        points[p] = ((t0 + (t - t0) * part - samples[0][0]) / 1e6, v0 + (v - v0) * part)
    return points


def test_fastest_laps_along_the_lap(spark, sf_small):
    t = Tables(spark, sf_small)
    timed = timed_laps(t.laps).where("not is_pit_out_lap")
    best: dict = {}
    for r in timed.collect():
        key = (r["session_key"], r["driver_number"])
        best[key] = min(best.get(key, (math.inf, 0)), (r["lap_duration"], r["lap_number"]))
    speeds = defaultdict(list)
    for r in samples_in_laps(timed, dedupe_samples(with_instant(t.car_samples))).where(F.col("speed").isNotNull()).collect():
        key = (r["session_key"], r["driver_number"])
        if best[key][1] == r["lap_number"]:
            speeds[key].append((r["t"], r["speed"]))
    wanted = {k: plain_points(v) for k, v in speeds.items()}
    wanted = {k: v for k, v in wanted.items() if v}
    leader = {s: min((b[0], d) for (s2, d), b in best.items() if s2 == s)[1] for s, _ in best}
    rows = laps.fastest_lap_comparison(spark, sf_small).collect()
    assert len(rows) == sum(len(v) for v in wanted.values()) > 0
    for r in rows:
        key = (r["session_key"], r["driver_number"])
        seconds, speed = wanted[key][r["point"]]
        assert math.isclose(r["seconds"], seconds, abs_tol=1e-6) and math.isclose(r["speed"], speed, abs_tol=1e-6)
        first = wanted.get((r["session_key"], leader[r["session_key"]]))
        assert (r["delta_seconds"] is None) == (first is None)
        if first:
            assert math.isclose(r["delta_seconds"], seconds - first[r["point"]][0], abs_tol=1e-6)
