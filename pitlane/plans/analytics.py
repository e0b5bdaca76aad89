"""Analytics jobs over de-duplicated in-session samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import analytics as an
from pitlane.operators import approx as ap
from pitlane.operators import catalog as cat
from pitlane.operators.samples import base_rows, filter_driver_samples
from pitlane.operators.sizing import broadcast_if_small
from pitlane.plans.sql_fragments import BASE_ROWS_CTE, RESOLVED_RACES_CTE
from pitlane.sources.tables import Tables


def _base(spark: SparkSession, data_dir: str, keep_bounds: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return base_rows(t.car_samples, t.sessions, keep_bounds=keep_bounds)


def _race_base(spark: SparkSession, data_dir: str, roster_only: bool) -> DataFrame:
    """Base rows of the race sessions of resolved requests (optionally of roster cars only).

    The race (and roster) filter is a broadcast semi-join applied to the raw
    samples, so only race rows reach the de-duplication shuffle.
    """
    t = Tables(spark, data_dir)
    races = cat.resolved_races(t.meetings, t.sessions).select("session_key")
    if roster_only:
        keep = races.join(cat.roster(t.drivers), "session_key").select("session_key", "driver_number")
        x = filter_driver_samples(t.car_samples, keep)
    else:
        x = t.car_samples.join(broadcast_if_small(races), "session_key", "left_semi")
    return base_rows(x, t.sessions)


_BASE = f"WITH {BASE_ROWS_CTE}"
_RACE_BASE = f"WITH {RESOLVED_RACES_CTE}, {BASE_ROWS_CTE}"


def driver_session_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and car: samples, speeds, rpm, throttle, braking and open-DRS shares."""
    return an.driver_session_aggregates(_base(spark, data_dir))


DRIVER_SESSION_AGGREGATES_SQL = f"""{_BASE}
SELECT session_key, driver_number, count(*) AS n_samples, avg(speed) AS avg_speed, max(speed) AS max_speed,
       avg(rpm) AS avg_rpm, avg(CASE WHEN throttle <> 104 THEN throttle END) AS avg_throttle,
       count(CASE WHEN brake = 100 THEN 1 END) / nullif(count(brake), 0) AS brake_share,
       count(CASE WHEN drs IN (10, 12, 14) THEN 1 END) / nullif(count(drs), 0) AS drs_open_share
FROM base GROUP BY session_key, driver_number
"""

_HOLD = """held AS (
  SELECT *, coalesce(epoch_us(lead(instant) OVER (PARTITION BY session_key, driver_number ORDER BY instant))
                     - epoch_us(instant), 0) / 1e6 AS hold
  FROM base
)"""


def time_in_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each car spent in each gear per session."""
    return an.time_in_gear(_base(spark, data_dir))


TIME_IN_GEAR_SQL = f"""{_BASE}, {_HOLD}
SELECT session_key, driver_number, gear, sum(hold) AS seconds, count(*) AS n_samples
FROM held WHERE gear IS NOT NULL GROUP BY session_key, driver_number, gear
"""


def brake_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each car's race time spent braking, per resolved race."""
    return an.brake_share(_race_base(spark, data_dir, roster_only=False))


BRAKE_SHARE_SQL = f"""{_RACE_BASE}, {_HOLD}
SELECT session_key, driver_number,
       sum(CASE WHEN brake = 100 THEN hold ELSE 0 END) AS braking_seconds,
       sum(hold) AS total_seconds,
       CASE WHEN sum(hold) > 0 THEN sum(CASE WHEN brake = 100 THEN hold ELSE 0 END) / sum(hold) END AS share
FROM held WHERE session_key IN (SELECT session_key FROM races)
GROUP BY session_key, driver_number
"""


def full_throttle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of samples at full throttle per session and car."""
    return an.full_throttle_share(_base(spark, data_dir))


FULL_THROTTLE_SHARE_SQL = f"""{_BASE}
SELECT session_key, driver_number, count(CASE WHEN throttle BETWEEN 0 AND 100 THEN 1 END) AS n_valid,
       count(CASE WHEN throttle BETWEEN 98 AND 100 THEN 1 END) AS n_full,
       count(CASE WHEN throttle BETWEEN 98 AND 100 THEN 1 END)
         / nullif(count(CASE WHEN throttle BETWEEN 0 AND 100 THEN 1 END), 0) AS share
FROM base GROUP BY session_key, driver_number
"""


def drs_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings of the rear-wing flap and seconds open, per session and car."""
    return an.drs_usage(_base(spark, data_dir))


DRS_USAGE_SQL = f"""{_BASE},
n AS (
  SELECT *, coalesce(drs IN (10, 12, 14), false) AS is_open,
         coalesce(lag(drs) OVER w IN (10, 12, 14), false) AS prev_open,
         coalesce(epoch_us(lead(instant) OVER w) - epoch_us(instant), 0) / 1e6 AS hold
  FROM base WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY instant)
)
SELECT session_key, driver_number, count(CASE WHEN is_open AND NOT prev_open THEN 1 END) AS n_openings,
       sum(CASE WHEN is_open THEN hold ELSE 0 END) AS open_seconds
FROM n GROUP BY session_key, driver_number
"""


def resample_one_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's telemetry in one-second buckets aligned to the session start."""
    return an.resample_one_second(_base(spark, data_dir, keep_bounds=True))


RESAMPLE_ONE_SECOND_SQL = f"""{_BASE},
k AS (SELECT *, (epoch_us(instant) - epoch_us(s_start)) // 1000000 AS k FROM base)
SELECT session_key, driver_number, s_start + to_microseconds(k * 1000000) AS bucket_start,
       count(*) AS n_samples, avg(speed) AS avg_speed, max(rpm) AS max_rpm,
       arg_max(gear, (instant, -gear)) FILTER (WHERE gear IS NOT NULL) AS last_gear,
       coalesce(bool_or(brake = 100), false) AS any_brake
FROM k GROUP BY session_key, driver_number, s_start, k
"""


def acceleration_from_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitudinal acceleration between consecutive samples of each car."""
    return an.acceleration_from_speed(_base(spark, data_dir))


ACCELERATION_FROM_SPEED_SQL = f"""{_BASE},
n AS (
  SELECT session_key, driver_number, instant, speed,
         lag(speed) OVER w AS prev_speed, lag(instant) OVER w AS prev_instant
  FROM base WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY instant)
)
SELECT session_key, driver_number, instant, speed,
       (speed - prev_speed) / 3.6 / ((epoch_us(instant) - epoch_us(prev_instant)) / 1e6) AS accel_ms2
FROM n WHERE prev_instant IS NOT NULL
"""


def rolling_speed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed over the trailing ten seconds at every sample of each car."""
    return an.rolling_speed_mean(_base(spark, data_dir))


ROLLING_SPEED_MEAN_SQL = f"""{_BASE}
SELECT a.session_key, a.driver_number, a.instant, avg(b.speed) AS rolling_mean, count(b.speed) AS n_window
FROM base a JOIN base b ON b.session_key = a.session_key AND b.driver_number = a.driver_number
 AND b.instant <= a.instant AND b.instant > a.instant - INTERVAL 10 SECOND
GROUP BY a.session_key, a.driver_number, a.instant
"""


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than thirty seconds without samples inside a session."""
    return an.telemetry_gaps(_base(spark, data_dir))


TELEMETRY_GAPS_SQL = f"""{_BASE},
n AS (
  SELECT session_key, driver_number, instant,
         lead(instant) OVER (PARTITION BY session_key, driver_number ORDER BY instant) AS nxt
  FROM base
)
SELECT session_key, driver_number, instant AS gap_start, nxt AS gap_end,
       (epoch_us(nxt) - epoch_us(instant)) / 1e6 AS seconds
FROM n WHERE (epoch_us(nxt) - epoch_us(instant)) / 1e6 > 30
"""


def sample_rate_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average samples per second of each car per session."""
    return an.sample_rate(_base(spark, data_dir))


SAMPLE_RATE_PER_DRIVER_SQL = f"""{_BASE}
SELECT session_key, driver_number, count(*) AS n_samples,
       (epoch_us(max(instant)) - epoch_us(min(instant))) / 1e6 AS span_seconds,
       (count(*) - 1) / nullif((epoch_us(max(instant)) - epoch_us(min(instant))) / 1e6, 0) AS rate_hz
FROM base GROUP BY session_key, driver_number HAVING count(*) >= 2
"""


def season_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and car: sessions and races driven, samples and top speed."""
    t = Tables(spark, data_dir)
    return an.season_driver_summary(_base(spark, data_dir), t.sessions)


SEASON_DRIVER_SUMMARY_SQL = f"""{_BASE}
SELECT s.year, b.driver_number, count(DISTINCT b.session_key) AS n_sessions,
       count(DISTINCT CASE WHEN s.session_name = 'Race' THEN b.session_key END) AS n_races,
       count(*) AS n_samples, max(b.speed) AS top_speed
FROM base b JOIN sessions s ON s.session_key = b.session_key
GROUP BY s.year, b.driver_number
"""


def rank_drivers_by_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars of each resolved race ranked by top speed."""
    return an.rank_by_top_speed(_race_base(spark, data_dir, roster_only=True)).select(
        "session_key", "driver_number", "top_speed", "rank"
    )


RANK_DRIVERS_BY_TOP_SPEED_SQL = f"""{_RACE_BASE},
top AS (
  SELECT b.session_key, b.driver_number, max(b.speed) AS top_speed
  FROM base b JOIN races r ON r.session_key = b.session_key
  JOIN roster o ON o.session_key = b.session_key AND o.driver_number = b.driver_number
  WHERE b.speed IS NOT NULL GROUP BY b.session_key, b.driver_number
)
SELECT session_key, driver_number, top_speed, rank() OVER (PARTITION BY session_key ORDER BY top_speed DESC) AS rank
FROM top
"""


def top_speeds_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest samples of each resolved race."""
    return an.top_samples(_race_base(spark, data_dir, roster_only=True), 10)


TOP_SPEEDS_PER_RACE_SQL = f"""{_RACE_BASE},
fastest AS (
  SELECT b.session_key, b.driver_number, b.instant, b.speed,
         row_number() OVER (PARTITION BY b.session_key ORDER BY b.speed DESC, b.instant, b.driver_number) AS position
  FROM base b JOIN races r ON r.session_key = b.session_key
  JOIN roster o ON o.session_key = b.session_key AND o.driver_number = b.driver_number
  WHERE b.speed IS NOT NULL
)
SELECT session_key, position, driver_number, instant, speed FROM fastest WHERE position <= 10
"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per session and car."""
    return ap.speed_percentiles(_base(spark, data_dir))


def approx_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cars that sent samples, per year."""
    t = Tables(spark, data_dir)
    return ap.distinct_cars_per_year(t.car_samples, t.sessions)


APPROX_DISTINCT_CARS_SQL = """
SELECT s.year, count(DISTINCT x.driver_number) AS n_cars
FROM car_samples x JOIN sessions s ON s.session_key = x.session_key
GROUP BY s.year
"""


def approx_chunk_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session, car) pairs holding at least 2% of all samples."""
    return ap.heavy_pairs(Tables(spark, data_dir).car_samples, 0.02)


APPROX_CHUNK_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT session_key, driver_number, count(*) AS n FROM car_samples GROUP BY 1, 2)
SELECT session_key, driver_number, n AS est_count FROM c WHERE n >= 0.02 * (SELECT sum(n) FROM c)
"""


def gear_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upshifts and downshifts of each car per session."""
    return an.gear_shifts(_base(spark, data_dir))


GEAR_SHIFTS_SQL = f"""{_BASE},
n AS (
  SELECT session_key, driver_number, gear,
         lag(gear) OVER (PARTITION BY session_key, driver_number ORDER BY instant) AS prev_gear
  FROM base
)
SELECT session_key, driver_number, count(CASE WHEN gear > prev_gear THEN 1 END) AS n_upshifts,
       count(CASE WHEN gear < prev_gear THEN 1 END) AS n_downshifts
FROM n GROUP BY session_key, driver_number
"""


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every braking zone of every car: start, end, duration, entry and exit speed."""
    return an.braking_zones(_base(spark, data_dir))


BRAKING_ZONES_SQL = f"""{_BASE},
n AS (
  SELECT session_key, driver_number, instant, speed, coalesce(brake = 100, false) AS is_on,
         coalesce(lag(brake) OVER w = 100, false) AS prev_on,
         coalesce(lead(brake) OVER w = 100, false) AS next_on,
         lead(instant) OVER w AS next_instant, lead(speed) OVER w AS next_speed
  FROM base WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY instant)
),
s AS (
  SELECT session_key, driver_number, instant AS zone_start, speed AS entry_speed,
         row_number() OVER (PARTITION BY session_key, driver_number ORDER BY instant) AS k
  FROM n WHERE is_on AND NOT prev_on
),
e AS (
  SELECT session_key, driver_number, coalesce(next_instant, instant) AS zone_end,
         CASE WHEN next_instant IS NOT NULL THEN next_speed ELSE speed END AS exit_speed,
         row_number() OVER (PARTITION BY session_key, driver_number ORDER BY instant) AS k
  FROM n WHERE is_on AND NOT next_on
)
SELECT s.session_key, s.driver_number, s.zone_start, e.zone_end,
       (epoch_us(e.zone_end) - epoch_us(s.zone_start)) / 1e6 AS seconds, s.entry_speed, e.exit_speed
FROM s JOIN e ON e.session_key = s.session_key AND e.driver_number = s.driver_number AND e.k = s.k
"""
