"""Lap time jobs against SQL, and season pace against a plain least-squares fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pitlane.operators.pace import season_pace
from pitlane.plans import pace
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("name", ["lap_chart", "stint_pace", "teammate_duels"])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_jobs_match_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(pace, name)(spark, data_dir), duck(data_dir), getattr(pace, name.upper() + "_SQL"))


def plain_paces(best: list[tuple[int, int, float]]) -> dict[int, float]:
    """Least squares over one unknown per session and per car; the shortest solution, its cars centred on 0."""
    sessions, cars = sorted({b[0] for b in best}), sorted({b[1] for b in best})
    x = np.zeros((len(best), len(sessions) + len(cars)))
    for row, (session, car, _) in enumerate(best):
        x[row, sessions.index(session)] = x[row, len(sessions) + cars.index(car)] = 1
    fit = np.linalg.lstsq(x, np.log([b[2] for b in best]), rcond=None)[0][len(sessions) :]
    return dict(zip(cars, np.exp(fit - fit.mean())))


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_season_pace_is_the_least_squares_fit(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = pace.season_pace(spark, data_dir).collect()
    best = duck(data_dir).sql(
        "SELECT s.year, l.session_key, driver_number, min(lap_duration) FROM laps l JOIN sessions s USING (session_key) "
        "WHERE NOT is_pit_out_lap AND lap_duration > 0 AND s.year IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert {(r["year"], r["driver_number"]) for r in rows} == {(b[0], b[2]) for b in best}
    for year, group in {(r["year"], r["group_id"]) for r in rows}:
        found = {r["driver_number"]: r["pace"] for r in rows if (r["year"], r["group_id"]) == (year, group)}
        expected = plain_paces([b[1:] for b in best if b[0] == year and b[2] in found])
        assert min(found) == group and found == pytest.approx(expected, rel=1e-9)


def test_cars_that_never_met_are_rated_apart(spark):
    """Invented lap times: two groups of cars, one car alone, a lap out of the pits, no year, no time."""
    laps = [
        (1, 5, 80.0, False), (1, 7, 88.0, False), (1, 7, 10.0, True), (2, 7, 44.0, False), (2, 9, 44.0, False),
        (3, 20, 60.0, False), (4, 5, 99.0, False), (1, 30, None, False), (1, 31, 0.0, False),
    ]
    laps = spark.createDataFrame(laps, "session_key bigint, driver_number bigint, lap_duration double, is_pit_out_lap boolean")
    sessions = spark.createDataFrame([(1, 2024), (2, 2024), (3, 2024), (4, None)], "session_key bigint, year int")
    got = {r["driver_number"]: (r["group_id"], r["n_sessions"], r["pace"]) for r in season_pace(sessions, laps).collect()}
    assert set(got) == {5, 7, 9, 20} and got[20] == (20, 1, 1.0)
    assert [got[c][:2] for c in (5, 7, 9)] == [(5, 1), (5, 2), (5, 1)]
    assert math.isclose(got[7][2] / got[5][2], 1.1) and math.isclose(got[7][2], got[9][2])
    assert season_pace(sessions, laps.limit(0)).count() == 0
