"""Streaming jobs: the car_samples table read as a stream to completion, then the results read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans.sql_fragments import BOUNDS_CTE, RESOLVED_RACES_CTE, utc
from pitlane.session import fresh_folder
from pitlane.sources.tables import Tables, table_path
from pitlane.streaming import samples_stream as ss


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern: streams take a plain path for a folder, and the table may also be one file.
    return ss.read_sample_stream(spark, table_path(data_dir, "{car_samples}"))


def stream_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and distinct instants per car and session chunk, counted from the sample stream."""
    t = Tables(spark, data_dir)
    root = fresh_folder(spark, "stream_chunk_counts")
    q = ss.start_chunk_counts(_stream(spark, data_dir), t.sessions, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return ss.read_chunk_counts(spark, f"{root}/out")


STREAM_CHUNK_COUNTS_SQL = f"""
WITH {BOUNDS_CTE}
SELECT x.session_key, x.driver_number,
       (epoch_us({utc('x.date')}) - epoch_us(b.s_start)) // 600000000 AS chunk_number,
       count(*) AS n_records, count(DISTINCT {utc('x.date')}) AS n_distinct_instants
FROM car_samples x JOIN bounds b ON b.session_key = x.session_key
WHERE b.s_end > b.s_start AND {utc('x.date')} >= b.s_start AND {utc('x.date')} < b.s_end
GROUP BY 1, 2, 3
"""


def stream_driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running speed profile per session and car, kept from the sample stream."""
    t = Tables(spark, data_dir)
    root = fresh_folder(spark, "stream_driver_profile")
    q = ss.start_driver_profile(_stream(spark, data_dir), t.sessions, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return ss.read_driver_profile(spark, f"{root}/out")


STREAM_DRIVER_PROFILE_SQL = f"""
WITH {BOUNDS_CTE}
SELECT x.session_key, x.driver_number, count(*) AS n_samples, count(x.speed) AS speed_count,
       avg(x.speed) AS speed_mean, min(x.speed) AS speed_min, max(x.speed) AS speed_max
FROM car_samples x JOIN bounds b ON b.session_key = x.session_key
WHERE b.s_end > b.s_start AND {utc('x.date')} >= b.s_start AND {utc('x.date')} < b.s_end
GROUP BY 1, 2
"""


def stream_samples_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-session samples of roster cars appended from the stream to a store by year and meeting."""
    t = Tables(spark, data_dir)
    root = fresh_folder(spark, "stream_store")
    q = ss.start_store_writer(
        _stream(spark, data_dir), t.meetings, t.sessions, t.drivers, f"{root}/store", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return ss.read_store(spark, f"{root}/store")


STREAM_SAMPLES_TO_STORE_SQL = f"""
WITH {RESOLVED_RACES_CTE}, {BOUNDS_CTE}
SELECT m.year, replace(lower(m.meeting_name), ' ', '_') AS meeting_slug, o.name_acronym, x.session_key, x.driver_number,
       (epoch_us({utc('x.date')}) - epoch_us(b.s_start)) // 600000000 AS chunk_number, {utc('x.date')} AS date,
       x.speed, x.rpm, x.throttle, x.brake, x.gear, x.drs
FROM car_samples x JOIN bounds b ON b.session_key = x.session_key
JOIN roster o ON o.session_key = x.session_key AND o.driver_number = x.driver_number
JOIN meetings m ON m.meeting_key = b.meeting_key
WHERE b.s_end > b.s_start AND {utc('x.date')} >= b.s_start AND {utc('x.date')} < b.s_end
"""
