"""Sample jobs: filters, validation, de-duplication and roster checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import samples as sm
from pitlane.plans.sql_fragments import BASE_ROWS_CTE, BOUNDS_CTE, utc
from pitlane.session import fresh_folder
from pitlane.sources.tables import CHANNELS, SAMPLE_COLUMNS, Tables

_COLS = ", ".join(SAMPLE_COLUMNS)
_CH = ", ".join(CHANNELS)


def filter_driver_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the roster pairs of even-numbered sessions: a many-pair selection as a semi-join."""
    t = Tables(spark, data_dir)
    pairs = t.drivers.where(F.col("session_key") % 2 == 0)
    return sm.filter_driver_samples(t.car_samples, pairs).select(*SAMPLE_COLUMNS)


FILTER_DRIVER_SAMPLES_SQL = f"""
SELECT {_COLS} FROM car_samples x
WHERE EXISTS (SELECT 1 FROM drivers d WHERE d.session_key % 2 = 0
              AND d.session_key = x.session_key AND d.driver_number = x.driver_number)
"""


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples inside their session's [start, end), with the parsed instant."""
    t = Tables(spark, data_dir)
    return sm.filter_time_range(t.car_samples, t.sessions).select(*SAMPLE_COLUMNS, "instant")


FILTER_TIME_RANGE_SQL = f"""
WITH {BOUNDS_CTE}
SELECT {", ".join("x." + c for c in SAMPLE_COLUMNS)}, {utc('x.date')} AS instant
FROM car_samples x JOIN bounds b ON b.session_key = x.session_key
WHERE b.s_end IS NOT NULL AND {utc('x.date')} >= b.s_start AND {utc('x.date')} < b.s_end
"""


def scan_session_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples of every roster car in its session, without time bounds."""
    t = Tables(spark, data_dir)
    return sm.scan_session_samples(t.car_samples, t.drivers).select(*SAMPLE_COLUMNS)


SCAN_SESSION_SAMPLES_SQL = f"""
SELECT {_COLS} FROM car_samples x
WHERE EXISTS (SELECT 1 FROM drivers d WHERE d.session_key = x.session_key AND d.driver_number = x.driver_number)
"""


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample per car, session and instant, with the number of copies."""
    t = Tables(spark, data_dir)
    return sm.dedupe_samples(sm.with_instant(t.car_samples))


DEDUPE_SAMPLES_SQL = f"""
WITH inst AS (SELECT x.*, {utc('x.date')} AS instant FROM car_samples x),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY session_key, driver_number, instant) AS n_copies,
         row_number() OVER (PARTITION BY session_key, driver_number, instant
           ORDER BY (CAST(speed IS NULL AS INT) + CAST(rpm IS NULL AS INT) + CAST(throttle IS NULL AS INT)
                     + CAST(brake IS NULL AS INT) + CAST(gear IS NULL AS INT) + CAST(drs IS NULL AS INT)),
                    speed NULLS LAST, rpm NULLS LAST, throttle NULLS LAST, brake NULLS LAST,
                    gear NULLS LAST, drs NULLS LAST) AS rn
  FROM inst
)
SELECT session_key, driver_number, instant, {_CH}, n_copies FROM ranked WHERE rn = 1
"""

_RULES_SQL = f"""
CASE WHEN {utc('date')} IS NULL THEN 'bad_date'
     WHEN speed < 0 OR speed > 400 THEN 'speed'
     WHEN rpm < 0 OR rpm > 20000 THEN 'rpm'
     WHEN throttle < 0 OR throttle > 100 THEN 'throttle'
     WHEN brake NOT IN (0, 100) THEN 'brake'
     WHEN gear < 0 OR gear > 8 THEN 'gear'
     WHEN drs NOT IN (0, 1, 8, 10, 12, 14) THEN 'drs'
END"""


def quarantine_bad_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that break a value rule, with the first rule broken."""
    return sm.quarantine_bad_samples(Tables(spark, data_dir).car_samples)


QUARANTINE_BAD_SAMPLES_SQL = f"""
SELECT * FROM (SELECT {_COLS}, {_RULES_SQL} AS reason FROM car_samples) WHERE reason IS NOT NULL
"""


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct valid samples (typed, by meeting) and the quarantine of bad ones; read the clean table back."""
    root = fresh_folder(spark, "clean_samples")
    sm.write_clean_samples(Tables(spark, data_dir).car_samples, f"{root}/clean", f"{root}/quarantine")
    cols = ["session_key", "driver_number", "instant", *CHANNELS, "meeting_key"]
    schema = "session_key bigint, driver_number bigint, instant timestamp, " + ", ".join(
        f"{c} bigint" for c in CHANNELS
    ) + ", meeting_key bigint"
    return spark.read.schema(schema).parquet(f"{root}/clean").select(*cols)


CLEAN_SAMPLES_SQL = f"""
SELECT DISTINCT session_key, driver_number, {utc('date')} AS instant, {_CH}, meeting_key
FROM car_samples WHERE ({_RULES_SQL}) IS NULL
"""


def samples_outside_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and car: samples before the start and at or after the end."""
    t = Tables(spark, data_dir)
    return sm.samples_outside_session(t.car_samples, t.sessions)


SAMPLES_OUTSIDE_SESSION_SQL = f"""
WITH {BOUNDS_CTE}
SELECT * FROM (
  SELECT x.session_key, x.driver_number,
         count(CASE WHEN {utc('x.date')} < b.s_start THEN 1 END) AS n_before,
         count(CASE WHEN {utc('x.date')} >= b.s_end THEN 1 END) AS n_after
  FROM car_samples x JOIN bounds b ON b.session_key = x.session_key
  WHERE b.s_end IS NOT NULL
  GROUP BY x.session_key, x.driver_number
) WHERE n_before > 0 OR n_after > 0
"""


def off_roster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars sending samples in a session whose roster does not list them."""
    t = Tables(spark, data_dir)
    return sm.off_roster_samples(t.car_samples, t.drivers)


OFF_ROSTER_SAMPLES_SQL = """
SELECT x.session_key, x.driver_number, count(*) AS n_samples,
       bool_or(EXISTS (SELECT 1 FROM drivers o WHERE o.meeting_key = x.meeting_key
                       AND o.driver_number = x.driver_number)) AS on_other_roster
FROM car_samples x
WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.session_key = x.session_key AND d.driver_number = x.driver_number)
GROUP BY x.session_key, x.driver_number
"""

BASE_ROWS_SQL_CTE = BASE_ROWS_CTE
