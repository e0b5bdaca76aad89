"""Per-car telemetry analytics over de-duplicated in-session samples ("base rows").

Base rows come from :func:`pitlane.operators.samples.base_rows`: one row
per (session_key, driver_number, instant). Sums, shares and extremes are
grouped aggregates with map-side combining. Everything that looks at the
previous or next sample goes through :mod:`pitlane.operators.sequences`,
which splits each car's timeline into time buckets so a busy car does not
land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.timestamps import from_micros, seconds_between, to_micros
from pitlane.operators.samples import BRAKE_ON, DRS_OPEN_VALUES
from pitlane.operators.sequences import trailing_window, with_neighbors

CAR = ["session_key", "driver_number"]
THROTTLE_SENTINEL = 104
FULL_THROTTLE = (98, 100)
GAP_SECONDS = 30
ROLLING_SECONDS = 10
KMH_PER_MS = 3.6


def driver_session_aggregates(base: DataFrame) -> DataFrame:
    """Per session and car: samples, mean and top speed, mean rpm and throttle, braking and open-DRS shares."""
    brake_known = F.count("brake")
    drs_known = F.count("drs")
    return base.groupBy(*CAR).agg(
        F.count("*").alias("n_samples"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("rpm").alias("avg_rpm"),
        F.avg(F.when(F.col("throttle") != THROTTLE_SENTINEL, F.col("throttle"))).alias("avg_throttle"),
        F.try_divide(F.count(F.when(F.col("brake") == BRAKE_ON, True)).cast("double"), brake_known).alias("brake_share"),
        F.try_divide(F.count(F.when(F.col("drs").isin(*DRS_OPEN_VALUES), True)).cast("double"), drs_known).alias(
            "drs_open_share"
        ),
    )


def with_hold(base: DataFrame) -> DataFrame:
    """Add ``hold_seconds``: time from each row to the next row of its car (0 for the last row)."""
    n = with_neighbors(base, CAR, "instant", [], prev=False)
    hold = F.coalesce(seconds_between("instant", "next_instant"), F.lit(0.0))
    return n.withColumn("hold_seconds", hold).drop("next_instant")


def time_in_gear(base: DataFrame) -> DataFrame:
    """Seconds and samples per session, car and gear; a row holds its gear until the next row."""
    h = with_hold(base.select(*CAR, "instant", "gear")).where(F.col("gear").isNotNull())
    return h.groupBy(*CAR, "gear").agg(
        F.sum("hold_seconds").alias("seconds"), F.count("*").alias("n_samples")
    )


def brake_share(base: DataFrame) -> DataFrame:
    """Time spent braking over time held, per session and car (time held as in :func:`time_in_gear`)."""
    h = with_hold(base.select(*CAR, "instant", "brake"))
    agg = h.groupBy(*CAR).agg(
        F.sum(F.when(F.col("brake") == BRAKE_ON, F.col("hold_seconds")).otherwise(F.lit(0.0))).alias("braking_seconds"),
        F.sum("hold_seconds").alias("total_seconds"),
    )
    return agg.withColumn(
        "share", F.when(F.col("total_seconds") > 0, F.col("braking_seconds") / F.col("total_seconds"))
    )


def full_throttle_share(base: DataFrame) -> DataFrame:
    """Share of samples at full throttle among samples with a valid throttle."""
    valid = F.col("throttle").between(0, 100)
    full = F.col("throttle").between(*FULL_THROTTLE)
    agg = base.groupBy(*CAR).agg(
        F.count(F.when(valid, True)).alias("n_valid"), F.count(F.when(full, True)).alias("n_full")
    )
    return agg.withColumn("share", F.when(F.col("n_valid") > 0, F.col("n_full") / F.col("n_valid")))


def drs_usage(base: DataFrame) -> DataFrame:
    """Openings of the rear-wing flap and seconds open, per session and car.

    An opening is a maximal run of consecutive open rows; it lasts from its
    first row to the row after its last (or to its last row when the car
    sends nothing after it). A null DRS value ends a run.
    """
    n = with_neighbors(base.select(*CAR, "instant", "drs"), CAR, "instant", ["drs"])
    is_open = F.coalesce(F.col("drs").isin(*DRS_OPEN_VALUES), F.lit(False))
    prev_open = F.coalesce(F.col("prev_drs").isin(*DRS_OPEN_VALUES), F.lit(False))
    hold = F.coalesce(seconds_between("instant", "next_instant"), F.lit(0.0))
    return n.groupBy(*CAR).agg(
        F.count(F.when(is_open & ~prev_open, True)).alias("n_openings"),
        F.sum(F.when(is_open, hold).otherwise(F.lit(0.0))).alias("open_seconds"),
    )


def resample_one_second(base: DataFrame) -> DataFrame:
    """One-second buckets aligned to the session start (``base`` needs the session ``start``)."""
    k = F.floor((to_micros("instant") - to_micros("start")) / F.lit(1_000_000)).cast("bigint")
    x = base.withColumn("_k", k)
    latest_gear = F.max(F.when(F.col("gear").isNotNull(), F.struct(F.col("instant"), (-F.col("gear")).alias("neg"))))
    agg = x.groupBy(*CAR, "start", "_k").agg(
        F.count("*").alias("n_samples"),
        F.avg("speed").alias("avg_speed"),
        F.max("rpm").alias("max_rpm"),
        (-latest_gear["neg"]).alias("last_gear"),
        F.coalesce(F.max(F.col("brake") == BRAKE_ON), F.lit(False)).alias("any_brake"),
    )
    return agg.select(
        *CAR,
        from_micros(to_micros("start") + F.col("_k") * F.lit(1_000_000)).alias("bucket_start"),
        "n_samples",
        "avg_speed",
        "max_rpm",
        "last_gear",
        "any_brake",
    )


def acceleration_from_speed(base: DataFrame) -> DataFrame:
    """Longitudinal acceleration (m/s^2) from each sample's previous sample of the same car."""
    n = with_neighbors(base.select(*CAR, "instant", "speed"), CAR, "instant", ["speed"], next_=False)
    n = n.where(F.col("prev_instant").isNotNull())
    dt = seconds_between("prev_instant", "instant")
    accel = (F.col("speed") - F.col("prev_speed")) / F.lit(KMH_PER_MS) / dt
    return n.select(*CAR, "instant", "speed", accel.alias("accel_ms2"))


def rolling_speed_mean(base: DataFrame, seconds: int = ROLLING_SECONDS) -> DataFrame:
    """Mean speed over each car's trailing window (t - seconds, t] at every sample."""
    r = trailing_window(
        base.select(*CAR, "instant", "speed"),
        CAR,
        "instant",
        seconds * 1_000_000,
        {"rolling_mean": lambda w: F.avg("speed").over(w), "n_window": lambda w: F.count("speed").over(w)},
    )
    return r.select(*CAR, "instant", "rolling_mean", "n_window")


def telemetry_gaps(base: DataFrame, seconds: int = GAP_SECONDS) -> DataFrame:
    """Stretches of more than ``seconds`` between consecutive samples of a car."""
    n = with_neighbors(base.select(*CAR, "instant"), CAR, "instant", [], prev=False)
    gap = seconds_between("instant", "next_instant")
    return n.where(gap > seconds).select(
        *CAR, F.col("instant").alias("gap_start"), F.col("next_instant").alias("gap_end"), gap.alias("seconds")
    )


def sample_rate(base: DataFrame) -> DataFrame:
    """Average samples per second of each car per session (at least two samples)."""
    agg = base.groupBy(*CAR).agg(
        F.count("*").alias("n_samples"), F.min("instant").alias("t0"), F.max("instant").alias("t1")
    ).where(F.col("n_samples") >= 2)
    span = seconds_between("t0", "t1")
    return agg.select(
        *CAR,
        "n_samples",
        span.alias("span_seconds"),
        F.when(span > 0, (F.col("n_samples") - 1) / span).alias("rate_hz"),
    )


def season_driver_summary(base: DataFrame, sessions: DataFrame, race_name: str = "Race") -> DataFrame:
    """Per year and car: sessions and races driven, samples and top speed.

    Aggregates per session first (one row per car and session), so the
    yearly roll-up counts distinct sessions without a distinct aggregate.
    """
    s = sessions.select("session_key", "year", (F.col("session_name") == race_name).alias("is_race"))
    per = base.groupBy(*CAR).agg(F.count("*").alias("n"), F.max("speed").alias("top")).join(s, "session_key")
    return per.groupBy("year", "driver_number").agg(
        F.count("*").alias("n_sessions"),
        F.count(F.when(F.col("is_race"), True)).alias("n_races"),
        F.sum("n").cast("bigint").alias("n_samples"),
        F.max("top").alias("top_speed"),
    )


def rank_by_top_speed(base: DataFrame) -> DataFrame:
    """Rank cars within each session by top speed (equal speeds share a rank)."""
    top = base.where(F.col("speed").isNotNull()).groupBy(*CAR).agg(F.max("speed").alias("top_speed"))
    w = Window.partitionBy("session_key").orderBy(F.col("top_speed").desc())
    return top.withColumn("rank", F.rank().over(w).cast("bigint"))


def top_samples(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` fastest samples of each session (speed desc, then instant, then car).

    The filter on the row number lets Spark cut every group to ``n`` rows
    in each map task before the shuffle, so a busy session ships at most
    ``n`` rows per task.
    """
    w = Window.partitionBy("session_key").orderBy(F.col("speed").desc(), F.col("instant"), F.col("driver_number"))
    ranked = base.where(F.col("speed").isNotNull()).withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= n).select(
        "session_key", F.col("position").cast("bigint").alias("position"), "driver_number", "instant", "speed"
    )


def gear_shifts(base: DataFrame) -> DataFrame:
    """Upshifts and downshifts per session and car, between consecutive samples with known gears."""
    n = with_neighbors(base.select(*CAR, "instant", "gear"), CAR, "instant", ["gear"], next_=False)
    up = F.col("gear") > F.col("prev_gear")
    down = F.col("gear") < F.col("prev_gear")
    return n.groupBy(*CAR).agg(
        F.count(F.when(up, True)).alias("n_upshifts"), F.count(F.when(down, True)).alias("n_downshifts")
    )


def braking_zones(base: DataFrame) -> DataFrame:
    """Maximal runs of braking samples per car: start, end, seconds, entry and exit speed.

    A run starts at a braking row whose previous row is not braking and ends
    at the next row that is not braking (or at its own last row when the
    car sends nothing after it); a null brake value ends a run. Starts and
    ends alternate, so a start that isn't an end itself ends at the border
    after it. Borders are a small share of the samples.
    """
    n = with_neighbors(base.select(*CAR, "instant", "brake", "speed"), CAR, "instant", ["brake", "speed"])
    on = F.coalesce(F.col("brake") == BRAKE_ON, F.lit(False))
    starts = ~F.coalesce(F.col("prev_brake") == BRAKE_ON, F.lit(False))
    ends = ~F.coalesce(F.col("next_brake") == BRAKE_ON, F.lit(False))
    after = F.when(F.col("next_instant").isNotNull(), F.struct(F.col("next_instant").alias("at"), F.col("next_speed").alias("speed")))
    borders = n.where(on & (starts | ends)).select(
        *CAR,
        "instant",
        "speed",
        starts.alias("starts"),
        F.when(ends, F.coalesce(after, F.struct(F.col("instant").alias("at"), "speed"))).alias("end"),
    )
    next_border = F.lead("end").over(Window.partitionBy(*CAR).orderBy("instant"))
    z = borders.withColumn("end", F.coalesce("end", next_border)).where("starts").select(
        *CAR,
        F.col("instant").alias("zone_start"),
        F.col("end.at").alias("zone_end"),
        F.col("speed").alias("entry_speed"),
        F.col("end.speed").alias("exit_speed"),
    )
    return z.select(
        *CAR,
        "zone_start",
        "zone_end",
        seconds_between("zone_start", "zone_end").alias("seconds"),
        "entry_speed",
        "exit_speed",
    )
