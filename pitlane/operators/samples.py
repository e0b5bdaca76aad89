"""Car-sample filters, validation and de-duplication.

Samples arrive with their instant as ISO-8601 text. Operators that compare
times first add an ``instant`` timestamp column (:func:`with_instant`).
Session bounds are joined by broadcast after a size check, so filtering
the samples never shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.timestamps import parse_instant, parse_instant_for_ranges
from pitlane.operators.chunks import session_bounds
from pitlane.operators.sizing import broadcast_if_small
from pitlane.sources.tables import CHANNELS

# Value rules of a valid sample, checked in this order; nulls pass every rule.
SPEED_RANGE = (0, 400)  # km/h
RPM_RANGE = (0, 20000)
THROTTLE_RANGE = (0, 100)  # percent; the logger's sentinel 104 falls outside
BRAKE_VALUES = (0, 100)
GEAR_RANGE = (0, 8)  # 0 is neutral
DRS_VALUES = (0, 1, 8, 10, 12, 14)  # 0/1/8 closed or eligible, 10/12/14 open
DRS_OPEN_VALUES = (10, 12, 14)
BRAKE_ON = 100

#: How the clean table is spread over tasks and sorted.
CLEAN_ORDER = ("meeting_key", "session_key", "driver_number", "instant")


def with_instant(samples: DataFrame, text_col: str = "date", out: str = "instant", for_ranges: bool = False) -> DataFrame:
    """Add the sample instant parsed from its ISO-8601 text.

    Text that does not parse gives null, or with ``for_ranges`` an instant
    before every session (for rows about to be filtered by a time range).
    """
    parse = parse_instant_for_ranges if for_ranges else parse_instant
    return samples.withColumn(out, parse(text_col))


def filter_driver_samples(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Samples whose (session_key, driver_number) is listed in ``pairs``; null keys never match."""
    p = broadcast_if_small(pairs.select("session_key", "driver_number").distinct())
    return samples.join(p, ["session_key", "driver_number"], "left_semi")


def in_session(samples: DataFrame, sessions: DataFrame, keep_bounds: bool = False) -> DataFrame:
    """Samples (with ``instant``) whose instant lies in [start, end) of their session.

    Sessions with a missing end keep nothing. With ``keep_bounds`` the
    session's ``start`` and ``end`` columns stay on the rows.
    """
    b = broadcast_if_small(
        session_bounds(sessions).where(F.col("end").isNotNull()).select("session_key", "start", "end")
    )
    j = samples.join(b, "session_key").where((F.col("instant") >= F.col("start")) & (F.col("instant") < F.col("end")))
    return j if keep_bounds else j.drop("start", "end")


def filter_time_range(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """car_samples rows inside their session's bounds, with the parsed ``instant`` added."""
    return in_session(with_instant(samples, for_ranges=True), sessions)


def scan_session_samples(samples: DataFrame, drivers: DataFrame) -> DataFrame:
    """All samples of every roster car in its session, without time bounds."""
    return filter_driver_samples(samples, drivers)


def _pick_order(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]


def dedupe_samples(samples: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (session_key, driver_number, instant), with n_copies.

    ``samples`` must carry ``instant``. When the copies of a key differ,
    the kept values are those of the copy with the fewest null channels,
    then the smallest (speed, rpm, throttle, brake, gear, drs), nulls last.
    ``extra_keys`` are carried along; they must be determined by the key
    (for instance the session's start).

    A single grouped aggregate: the map side combines copies before the
    shuffle, so a key repeated many times costs one row per task.
    """
    n_null = sum((F.col(c).isNull().cast("int") for c in CHANNELS), F.lit(0))
    order = F.struct(n_null.alias("n_null"), *[x for c in CHANNELS for x in _pick_order(c)])
    keys = ["session_key", "driver_number", "instant", *extra_keys]
    picked = samples.groupBy(*keys).agg(F.count("*").alias("n_copies"), F.min(order).alias("best"))
    return picked.select(
        *keys, *[F.col(f"best.{c}").alias(c) for c in CHANNELS], F.col("n_copies")
    )


def base_rows(samples: DataFrame, sessions: DataFrame, keep_bounds: bool = False) -> DataFrame:
    """De-duplicated samples inside their session: the input of every per-car analytic.

    Filtering comes first (it depends only on session and instant, both
    part of the de-duplication key), so copies outside sessions are never
    shuffled. With ``keep_bounds`` the session ``start`` and ``end`` stay on.
    """
    inside = in_session(with_instant(samples, for_ranges=True), sessions, keep_bounds=True)
    extra = ("start", "end") if keep_bounds else ()
    return dedupe_samples(inside, extra_keys=extra)


def _outside(c: str, lo: int, hi: int) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def _not_in(c: str, values: tuple[int, ...]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def rejection_reason(instant_col: str = "instant") -> Column:
    """The first value rule a sample breaks, or null when it breaks none."""
    return (
        F.when(F.col(instant_col).isNull(), F.lit("bad_date"))
        .when(_outside("speed", *SPEED_RANGE), F.lit("speed"))
        .when(_outside("rpm", *RPM_RANGE), F.lit("rpm"))
        .when(_outside("throttle", *THROTTLE_RANGE), F.lit("throttle"))
        .when(_not_in("brake", BRAKE_VALUES), F.lit("brake"))
        .when(_outside("gear", *GEAR_RANGE), F.lit("gear"))
        .when(_not_in("drs", DRS_VALUES), F.lit("drs"))
    )


def classify_samples(samples: DataFrame) -> DataFrame:
    """car_samples rows with ``instant`` and ``reason`` (null for a good row)."""
    return with_instant(samples).withColumn("reason", rejection_reason())


def quarantine_bad_samples(samples: DataFrame) -> DataFrame:
    """Every bad car_samples row (repeats kept), with the first rule it breaks."""
    cols = [c for c in samples.columns]
    return classify_samples(samples).where(F.col("reason").isNotNull()).select(*cols, "reason")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Distinct good rows, typed: the text time replaced by its instant.

    Two rows are the same when all columns match after the time is parsed,
    so the same instant written with another offset is one row. The rows come
    range-partitioned on (meeting, session, car, instant): Spark samples the
    keys and cuts equal-sized ranges, and equal rows share a range, so
    removing repeats needs no further shuffle.
    """
    good = classify_samples(samples).where(F.col("reason").isNull())
    cols = ["session_key", "driver_number", "instant", *CHANNELS, "meeting_key"]
    return good.select(*cols).repartitionByRange(*CLEAN_ORDER).distinct()


def write_clean_samples(samples: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table (partitioned by meeting_key) and the quarantine of bad rows with their reason.

    A meeting holding a large share of the rows is split over many tasks and
    files, each sorted by car and time.
    """
    quarantine_bad_samples(samples).write.mode("overwrite").parquet(quarantine_path)
    (
        clean_samples(samples)
        .sortWithinPartitions(*CLEAN_ORDER)
        .write.mode("overwrite")
        .partitionBy("meeting_key")
        .parquet(clean_path)
    )


def samples_outside_session(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session and car: samples before the session start and at or after its end."""
    b = broadcast_if_small(
        session_bounds(sessions).where(F.col("end").isNotNull()).select("session_key", "start", "end")
    )
    j = with_instant(samples).join(b, "session_key")
    agg = j.groupBy("session_key", "driver_number").agg(
        F.count(F.when(F.col("instant") < F.col("start"), True)).alias("n_before"),
        F.count(F.when(F.col("instant") >= F.col("end"), True)).alias("n_after"),
    )
    return agg.where((F.col("n_before") > 0) | (F.col("n_after") > 0))


def off_roster_samples(samples: DataFrame, drivers: DataFrame) -> DataFrame:
    """Cars that sent samples in a session without being on its roster.

    on_other_roster tells whether the number is on the roster of another
    session of the same meeting.
    """
    per = samples.groupBy("session_key", "driver_number", "meeting_key").agg(F.count("*").alias("n"))
    pairs = broadcast_if_small(drivers.select("session_key", "driver_number").distinct())
    off = per.join(pairs, ["session_key", "driver_number"], "left_anti")
    elsewhere = broadcast_if_small(
        drivers.select("meeting_key", "driver_number").distinct().withColumn("listed", F.lit(True))
    )
    j = off.join(elsewhere, ["meeting_key", "driver_number"], "left")
    return j.groupBy("session_key", "driver_number").agg(
        F.sum("n").cast("bigint").alias("n_samples"),
        F.coalesce(F.max("listed"), F.lit(False)).alias("on_other_roster"),
    )
