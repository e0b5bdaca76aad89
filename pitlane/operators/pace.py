"""Lap times over races, stints and seasons: running order, tyre wear, team mates and drivers on one scale."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.timestamps import from_micros, parse_instant, to_micros
from pitlane.operators.catalog import RACE_SESSION_NAME
from pitlane.operators.laps import CAR, LAP
from pitlane.operators.sizing import broadcast_if_small
from pitlane.session import ship_package


def lap_ends(laps: DataFrame) -> DataFrame:
    """When each car ended each lap, in microseconds: at its next lap's start, else by the lap's own duration.

    A lap whose own row is missing still ends where the next one starts.
    Repeated rows change nothing.
    """
    start = to_micros(parse_instant("date_start"))
    own_end = start + F.round(F.col("lap_duration") * 1_000_000).cast("bigint")
    known = F.array(
        F.struct((F.col("lap_number") - 1).alias("lap_number"), start.alias("next_start"), F.lit(None).cast("bigint").alias("own_end")),
        F.struct(F.col("lap_number"), F.lit(None).cast("bigint").alias("next_start"), own_end.alias("own_end")),
    )
    ends = laps.select(*CAR, F.inline(known)).where("lap_number >= 1")
    ends = ends.groupBy(*LAP).agg(F.coalesce(F.max("next_start"), F.max("own_end")).alias("end"))
    return ends.where("end is not null")


def lap_chart(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Position, gaps and places won of every car at the end of every lap of every race."""
    races = sessions.where(F.col("session_name") == RACE_SESSION_NAME).select("session_key").distinct()
    ends = lap_ends(laps.join(broadcast_if_small(races), "session_key", "left_semi"))
    # One row per car of a race.
    same_lap = Window.partitionBy("session_key", "lap_number").orderBy("end")
    earlier = same_lap.rangeBetween(Window.unboundedPreceding, -1)
    lap_before = Window.partitionBy(*CAR).orderBy("lap_number").rangeBetween(-1, -1)
    seconds_since = lambda c: (F.col("end") - c) / 1_000_000
    placed = ends.select(
        *LAP,
        from_micros("end").alias("lap_end"),
        F.rank().over(same_lap).cast("bigint").alias("position"),
        seconds_since(F.min("end").over(same_lap)).alias("gap_to_first"),
        seconds_since(F.max("end").over(earlier)).alias("gap_ahead"),
    )
    return placed.withColumn("places_won", F.max("position").over(lap_before) - F.col("position"))


def stint_pace(laps: DataFrame) -> DataFrame:
    """Laps, best and mean lap time of every stint between two pit stops, and the seconds lost per lap."""
    in_order = Window.partitionBy(*CAR).orderBy("lap_number")
    out = F.coalesce("is_pit_out_lap", F.lit(False))
    numbered = laps.dropDuplicates(LAP).select(
        *LAP,
        F.when(~out & ~((F.lead("lap_number").over(in_order) == F.col("lap_number") + 1) & F.lead(out).over(in_order)).eqNullSafe(True),
               F.col("lap_duration")).alias("timed"),
        F.when(out | (F.row_number().over(in_order) == 1), 1).otherwise(0).alias("opens"),
    ).withColumn("stint", F.sum("opens").over(in_order))
    return numbered.groupBy(*CAR, "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count("*").alias("n_laps"),
        F.count("timed").alias("n_timed"),
        F.min("timed").alias("best_lap"),
        F.avg("timed").alias("mean_lap"),
        F.when(F.count("timed") >= 2, F.round(F.regr_slope("timed", "lap_number"), 9)).alias("loss_per_lap"),
    )


def best_laps(laps: DataFrame) -> DataFrame:
    """Each car's lowest lap time per session, laps out of the pits aside."""
    free = laps.where("is_pit_out_lap = false and lap_duration is not null")
    return free.groupBy(*CAR).agg(F.min("lap_duration").alias("best_lap"))


def teammate_duels(sessions: DataFrame, drivers: DataFrame, laps: DataFrame) -> DataFrame:
    """Per season, kind of session and pair of team mates: who had the faster best lap how often, and the mean gap."""
    known = sessions.where("year is not null").select("session_key", "year", "session_type")
    entries = drivers.where("team_name is not null").select(*CAR, "team_name").distinct()
    timed = entries.join(best_laps(laps), CAR).join(broadcast_if_small(known), "session_key")
    a = timed.withColumnsRenamed({"driver_number": "driver_a", "best_lap": "best_a"})
    b = timed.select("session_key", "team_name", F.col("driver_number").alias("driver_b"), F.col("best_lap").alias("best_b"))
    # A team enters a handful of cars.
    pairs = a.join(b, ["session_key", "team_name"]).where("driver_a < driver_b")
    return pairs.groupBy("year", "session_type", "team_name", "driver_a", "driver_b").agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("best_a") < F.col("best_b")).alias("n_faster_a"),
        F.count_if(F.col("best_b") < F.col("best_a")).alias("n_faster_b"),
        F.round(F.avg(F.col("best_a") - F.col("best_b")), 9).alias("mean_gap"),
    )


PACE_SCHEMA = "year bigint, driver_number bigint, group_id bigint, n_sessions bigint, pace double"


def solve_season(links: pd.DataFrame) -> pd.DataFrame:
    """Paces of one season from its normal equations, one row per two cars that met (a car also meets itself)."""
    cars, at = np.unique(links["driver_number"], return_inverse=True)
    other = np.searchsorted(cars, links["other"])
    shared = np.zeros((len(cars), len(cars)))
    shared[at, other] = links["weight"]
    itself = links[at == other].sort_values("driver_number")
    n_sessions, off = itself["n_sessions"].to_numpy(), itself["off"].to_numpy()
    met, group = shared > 0, np.arange(len(cars))
    while True:
        lowest = np.where(met, group, len(cars)).min(axis=1)
        if (lowest == group).all():
            break
        group = lowest
    log_pace = np.zeros(len(cars))
    for first in np.unique(group):
        own = np.flatnonzero(group == first)
        # Any constant could be added to a group's solution; the mean of 0 is asked for along with it.
        equations = np.diag(n_sessions[own]) - shared[np.ix_(own, own)] + 1 / len(own)
        log_pace[own] = np.linalg.solve(equations, off[own])
    return pd.DataFrame({
        "year": links["year"].iloc[0], "driver_number": cars, "group_id": cars[group], "n_sessions": n_sessions, "pace": np.exp(log_pace),
    })


def season_pace(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Each car's pace over a season, 1 being the average of the cars it can be compared with.

    Best laps are modelled as a session's base time multiplied by a car's
    pace, fitted by least squares on logarithms. Spark removes the base times
    from the equations, so what a task solves grows with the cars of a
    season, not with its sessions.
    """
    ship_package(laps.sparkSession)
    known = sessions.where("year is not null").select("session_key", F.col("year").cast("bigint").alias("year"))
    best = best_laps(laps.where("lap_duration > 0")).join(broadcast_if_small(known), "session_key")
    of_session = Window.partitionBy("session_key")
    level = F.log("best_lap")
    best = best.select(
        "year", *CAR, (level - F.avg(level).over(of_session)).alias("off"), (1 / F.count("*").over(of_session)).alias("weight")
    )
    other = best.select("session_key", F.col("driver_number").alias("other"))
    links = best.join(other, "session_key").groupBy("year", "driver_number", "other").agg(
        F.sum("weight").alias("weight"), F.sum("off").alias("off"), F.count("*").alias("n_sessions")
    )
    return links.groupBy("year").applyInPandas(solve_season, PACE_SCHEMA)
