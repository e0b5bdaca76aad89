"""Lap reports: laps matched with the car's samples, and cars compared with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.timestamps import from_micros, parse_instant, to_micros
from pitlane.operators.samples import dedupe_samples, filter_driver_samples, in_session, with_instant

CAR = ["session_key", "driver_number"]
LAP = [*CAR, "lap_number"]
SECTORS = ("duration_sector_1", "duration_sector_2", "duration_sector_3")
#: Laps and samples meet in time slots of this width, so that no car's laps are all tried for each sample.
SLOT_MICROS = 60_000_000


def race_report(races: DataFrame, drivers: DataFrame, laps: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per resolved race and roster car: laps, best and ideal lap, gap, top speed and last sample."""
    cars = drivers.join(races.select("session_key"), "session_key", "left_semi").select(*CAR).distinct()
    free = F.col("is_pit_out_lap") == F.lit(False)
    fastest = lambda c: F.min(F.when(free, F.col(c)))
    lap_times = (
        laps.dropDuplicates(LAP)
        .groupBy(*CAR)
        .agg(
            F.count("lap_duration").alias("n_laps"),
            fastest("lap_duration").alias("best_lap"),
            sum((fastest(c) for c in SECTORS[1:]), fastest(SECTORS[0])).alias("ideal_lap"),
        )
    )
    inside = in_session(with_instant(filter_driver_samples(samples, cars), for_ranges=True), races)
    driven = inside.groupBy(*CAR).agg(F.max("speed").alias("top_speed"), F.max("instant").alias("last_sample"))
    rows = cars.join(lap_times, CAR, "left").join(driven, CAR, "left")
    best = F.min("best_lap").over(Window.partitionBy("session_key"))  # a race has one row per car
    return rows.select(
        *CAR,
        F.coalesce("n_laps", F.lit(0)).cast("bigint").alias("n_laps"),
        "best_lap",
        "ideal_lap",
        (F.col("best_lap") - best).alias("gap"),
        "top_speed",
        "last_sample",
    )


def timed_laps(laps: DataFrame) -> DataFrame:
    """Laps with a start and a duration, once each, with their bounds in microseconds."""
    micros = lambda c: F.round(F.col(c) * 1_000_000).cast("bigint")
    start = to_micros(parse_instant("date_start"))
    first_end = F.col("start") + micros(SECTORS[0])
    return (
        laps.dropDuplicates(LAP)
        .withColumn("start", start)
        .where(F.col("start").isNotNull() & F.col("lap_duration").isNotNull())
        .select(
            *LAP,
            "lap_duration",
            "is_pit_out_lap",
            "start",
            (F.col("start") + micros("lap_duration")).alias("end"),
            first_end.alias("end_1"),
            (first_end + micros(SECTORS[1])).alias("end_2"),
        )
    )


def samples_in_laps(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """The samples (with ``instant``) of each timed lap; a sample in two laps appears in both."""
    slot = lambda c: F.floor(c / SLOT_MICROS).cast("bigint")
    slots = F.sequence(slot(F.col("start")), slot(F.greatest(F.col("end") - 1, F.col("start"))))
    spread = laps.select("*", F.explode(slots).alias("slot"))
    placed = samples.withColumn("t", to_micros("instant")).withColumn("slot", slot(F.col("t")))
    return spread.join(placed, [*CAR, "slot"]).where("t >= start and t < end").drop("slot")


def lap_telemetry_report(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Speed, throttle and brake use in every timed lap, and the top speed in each sector."""
    timed = timed_laps(laps)
    share = lambda part, whole: F.try_divide(F.count(F.when(part, 1)), F.count(F.when(whole, 1)))
    top = lambda inside: F.max(F.when(inside, F.col("speed")))
    t, throttle = F.col("t"), F.col("throttle")
    driven = samples_in_laps(timed, dedupe_samples(with_instant(samples))).groupBy(*LAP).agg(
        F.count("*").alias("n_samples"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("top_speed"),
        share(throttle.between(98, 100), throttle.between(0, 100)).alias("full_throttle_share"),
        share(F.col("brake") == 100, F.col("brake").isNotNull()).alias("brake_share"),
        top(t < F.col("end_1")).alias("top_speed_1"),
        top((t >= F.col("end_1")) & (t < F.col("end_2"))).alias("top_speed_2"),
        top(t >= F.col("end_2")).alias("top_speed_3"),
    )
    return timed.select(*LAP, from_micros("start").alias("lap_start")).join(driven, LAP, "left").fillna(0, ["n_samples"])


def fastest_lap_comparison(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Time and speed at every percent of each car's fastest lap, and the difference to the session's fastest."""
    timed = timed_laps(laps).where("not is_pit_out_lap")
    own = timed.groupBy(*CAR).agg(F.min(F.struct("lap_duration", "lap_number")).alias("lap"))
    own = own.select(*CAR, "lap.lap_number", "lap.lap_duration")
    best = own.groupBy("session_key").agg(F.min(F.struct("lap_duration", "driver_number")).alias("b"))
    chosen = timed.join(own.select(*LAP), LAP, "left_semi")
    rows = samples_in_laps(chosen, dedupe_samples(with_instant(samples))).where("speed is not null")
    # The samples of one lap are few: a window per car orders them.
    in_order = Window.partitionBy(*CAR).orderBy("t")
    hours = (F.col("t") - F.col("t0")) / 3.6e9
    steps = rows.select(
        *LAP, "t", "speed", F.lag("t").over(in_order).alias("t0"), F.lag("speed").over(in_order).alias("speed0"),
        F.min("t").over(Window.partitionBy(*CAR)).alias("first"),
    ).withColumn("step", F.coalesce((F.col("speed") + F.col("speed0")) / 2 * hours, F.lit(0.0)))
    steps = steps.withColumn("d", F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    steps = steps.withColumn("d0", F.lag("d").over(in_order))
    steps = steps.withColumn("total", F.max("d").over(Window.partitionBy(*CAR))).where("total > 0")
    percent = lambda c: F.col(c) / F.col("total") * 100
    near = F.sequence(F.floor(percent("d0")).cast("bigint"), F.least(F.ceil(percent("d")), F.lit(100)).cast("bigint"))
    reached = F.when(F.col("point") == 100, F.col("total")).otherwise(F.col("total") * F.col("point") / 100)
    at = steps.select("*", F.explode(F.coalesce(near, F.array(F.lit(0).cast("bigint")))).alias("point"))
    at = at.withColumn("target", reached).where(
        "(d0 is null and point = 0) or (d0 is not null and point > 0 and target > d0 and target <= d)"
    )
    part = F.coalesce((F.col("target") - F.col("d0")) / (F.col("d") - F.col("d0")), F.lit(1.0))
    between = lambda a, b: F.coalesce(a + (b - a) * part, b)
    points = at.select(
        *CAR, "point", "lap_number",
        ((between(F.col("t0"), F.col("t")) - F.col("first")) / 1e6).alias("seconds"),
        between(F.col("speed0"), F.col("speed")).cast("double").alias("speed"),
    )
    fastest = points.join(best.select("session_key", F.col("b.driver_number").alias("driver_number")), CAR).select(
        "session_key", "point", F.col("seconds").alias("best_seconds"), F.col("speed").alias("best_speed")
    )
    return points.join(fastest, ["session_key", "point"], "left").select(
        *CAR, "point", "lap_number", "seconds", "speed",
        (F.col("seconds") - F.col("best_seconds")).alias("delta_seconds"),
        (F.col("speed") - F.col("best_speed")).alias("delta_speed"),
    )


def speed_trace_compare(base: DataFrame, reference: int = 1) -> DataFrame:
    """Mean speeds of a reference car and every other car in the one-second buckets that both have.

    ``base`` holds de-duplicated in-session samples with the session ``start``.
    """
    second = F.floor((to_micros("instant") - to_micros("start")) / 1_000_000) * 1_000_000
    bucket: Column = from_micros(to_micros("start") + second)
    speeds = (
        base.where("speed is not null")
        .groupBy("session_key", "driver_number", bucket.alias("bucket_start"))
        .agg(F.avg("speed").alias("mean_speed"))
    )
    car = lambda side: [F.col("driver_number").alias(f"driver_{side}"), F.col("mean_speed").alias(f"speed_{side}")]
    a = speeds.where(F.col("driver_number") == reference).select("session_key", "bucket_start", *car("a"))
    b = speeds.where(F.col("driver_number") != reference).select("session_key", "bucket_start", *car("b"))
    return a.join(b, ["session_key", "bucket_start"]).select(
        "session_key", "driver_a", "driver_b", "bucket_start", "speed_a", "speed_b",
        (F.col("speed_a") - F.col("speed_b")).alias("difference"),
    )


def rpm_outliers(samples: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Samples whose engine speed is far from the line that the car keeps in that gear.

    ``samples`` are de-duplicated. The line and the spread around it come from
    one grouped aggregate per car and gear; central moments keep them exact
    when all engine speeds are shifted.
    """
    known = samples.where("speed is not null and rpm is not null and gear is not null")
    group = ["driver_number", "gear"]
    moments = known.groupBy(*group).agg(
        F.avg("speed").alias("mean_speed"),
        F.avg("rpm").alias("mean_rpm"),
        F.var_pop("speed").alias("var_speed"),
        F.var_pop("rpm").alias("var_rpm"),
        F.covar_pop("speed", "rpm").alias("covar"),
    )
    left = F.col("var_rpm") - F.col("covar") * F.col("covar") / F.col("var_speed")
    lines = moments.where("var_speed > 0").select(
        *group, "mean_speed", "mean_rpm", (F.col("covar") / F.col("var_speed")).alias("slope"), left.alias("left"), "var_rpm"
    )
    lines = lines.where("left > 1e-12 * var_rpm").withColumn("spread", F.sqrt("left"))  # less is rounding
    expected = F.col("mean_rpm") + F.col("slope") * (F.col("speed") - F.col("mean_speed"))
    scored = known.join(lines, group).withColumn("expected_rpm", expected)
    scored = scored.withColumn("score", (F.col("rpm") - F.col("expected_rpm")) / F.col("spread"))
    return scored.where(F.abs("score") > spreads).select(
        *CAR, "instant", "speed", "rpm", "gear", "expected_rpm", "score"
    )
