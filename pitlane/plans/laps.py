"""Jobs over laps and car-to-car comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import catalog as cat
from pitlane.operators import laps as op
from pitlane.operators.samples import base_rows, dedupe_samples, with_instant
from pitlane.plans.sql_fragments import BASE_ROWS_CTE, RESOLVED_RACES_CTE, utc
from pitlane.sources.tables import Tables


def race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per car of every resolvable race: laps, best and ideal lap, gap, top speed, last sample."""
    t = Tables(spark, data_dir)
    races = t.sessions.join(cat.resolved_races(t.meetings, t.sessions).select("session_key"), "session_key", "left_semi")
    return op.race_report(races, t.drivers, t.laps, t.car_samples)


RACE_REPORT_SQL = f"""
WITH {RESOLVED_RACES_CTE},
lap AS (SELECT DISTINCT * FROM laps),
times AS (
  SELECT session_key, driver_number, count(lap_duration) AS n_laps,
         min(lap_duration) FILTER (NOT is_pit_out_lap) AS best_lap,
         min(duration_sector_1) FILTER (NOT is_pit_out_lap) + min(duration_sector_2) FILTER (NOT is_pit_out_lap)
           + min(duration_sector_3) FILTER (NOT is_pit_out_lap) AS ideal_lap
  FROM lap GROUP BY ALL
),
driven AS (
  SELECT x.session_key, x.driver_number, max(speed) AS top_speed, max({utc('x.date')}) AS last_sample
  FROM car_samples x JOIN races r ON r.session_key = x.session_key
  WHERE {utc('x.date')} >= race_start AND {utc('x.date')} < race_end GROUP BY ALL
)
SELECT o.session_key, o.driver_number, coalesce(n_laps, 0) AS n_laps, best_lap, ideal_lap,
       best_lap - min(best_lap) OVER (PARTITION BY o.session_key) AS gap, top_speed, last_sample
FROM roster o JOIN races USING (session_key)
LEFT JOIN times t ON t.session_key = o.session_key AND t.driver_number = o.driver_number
LEFT JOIN driven d ON d.session_key = o.session_key AND d.driver_number = o.driver_number
"""


def lap_telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, throttle and brake use of every lap, with the top speed in each sector."""
    t = Tables(spark, data_dir)
    return op.lap_telemetry_report(t.laps, t.car_samples)


# All samples once per instant, and every timed lap with the ends of its sectors.
_LAPS_CTE = f"""
{BASE_ROWS_CTE.replace("WHERE b.s_end IS NOT NULL AND i.instant >= b.s_start AND i.instant < b.s_end", "").replace(
    "FROM inst i JOIN bounds b", "FROM inst i LEFT JOIN bounds b")},
lap AS (
  SELECT DISTINCT session_key, driver_number, lap_number, lap_duration, is_pit_out_lap, {utc('date_start')} AS a,
         a + to_microseconds(CAST(round(lap_duration * 1e6) AS BIGINT)) AS z,
         a + to_microseconds(CAST(round(duration_sector_1 * 1e6) AS BIGINT)) AS z1,
         z1 + to_microseconds(CAST(round(duration_sector_2 * 1e6) AS BIGINT)) AS z2
  FROM laps WHERE date_start IS NOT NULL AND lap_duration IS NOT NULL
)"""

LAP_TELEMETRY_REPORT_SQL = f"""
WITH {_LAPS_CTE}
SELECT l.session_key, l.driver_number, lap_number, a AS lap_start, count(instant) AS n_samples, avg(speed) AS avg_speed,
       max(speed) AS top_speed,
       count(*) FILTER (throttle BETWEEN 98 AND 100) / nullif(count(*) FILTER (throttle BETWEEN 0 AND 100), 0),
       count(*) FILTER (brake = 100) / nullif(count(brake), 0),
       max(speed) FILTER (instant < z1), max(speed) FILTER (instant >= z1 AND instant < z2),
       max(speed) FILTER (instant >= z2)
FROM lap l LEFT JOIN base b
  ON b.session_key = l.session_key AND b.driver_number = l.driver_number AND instant >= a AND instant < z
GROUP BY ALL
"""


def fastest_lap_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each car's fastest lap wins or loses time against the session's fastest."""
    t = Tables(spark, data_dir)
    return op.fastest_lap_comparison(t.laps, t.car_samples)


def speed_trace_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car 1's speed against every other car's, second by second."""
    t = Tables(spark, data_dir)
    return op.speed_trace_compare(base_rows(t.car_samples, t.sessions, keep_bounds=True))


SPEED_TRACE_COMPARE_SQL = f"""
WITH {BASE_ROWS_CTE},
trace AS (
  SELECT session_key, driver_number, avg(speed) AS v,
         s_start + to_seconds((epoch_us(instant) - epoch_us(s_start)) // 1000000) AS bucket_start
  FROM base WHERE speed IS NOT NULL GROUP BY ALL
)
SELECT a.session_key, a.driver_number, b.driver_number, a.bucket_start, a.v, b.v, a.v - b.v
FROM trace a JOIN trace b ON a.session_key = b.session_key AND a.bucket_start = b.bucket_start
WHERE a.driver_number = 1 AND b.driver_number <> 1
"""


def rpm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose engine speed doesn't fit the car's speed and gear."""
    return op.rpm_outliers(dedupe_samples(with_instant(Tables(spark, data_dir).car_samples)))


RPM_OUTLIERS_SQL = f"""
WITH {_LAPS_CTE},
known AS (SELECT * FROM base WHERE speed IS NOT NULL AND rpm IS NOT NULL AND gear IS NOT NULL),
line AS (
  SELECT driver_number, gear, regr_slope(rpm, speed) AS k, avg(rpm) AS y, avg(speed) AS x
  FROM known GROUP BY ALL HAVING min(speed) < max(speed)
),
off AS (SELECT n.*, y + k * (speed - x) AS expected FROM known n JOIN line USING (driver_number, gear)),
scored AS (
  SELECT *, sqrt(avg((rpm - expected) ** 2) OVER (PARTITION BY driver_number, gear)) AS spread FROM off
)
SELECT session_key, driver_number, instant, speed, rpm, gear, expected, (rpm - expected) / spread
FROM scored WHERE spread > 1e-6 AND abs(rpm - expected) > 3 * spread
"""
