"""Race speed profile: the flagship report.

For every race that resolves from the catalog, each roster car's speed
count, mean, sample standard deviation, minimum and maximum over its
samples inside the race session. It is the single-driver inspection of the
downloader run for all races and cars at once, as one plan: the catalog
side (requests, race pick, roster) is tiny and broadcast after a size
check; the samples are scanned once with only the needed columns, filtered
in the scan's stage and aggregated with a map-side partial aggregate, so
the only shuffle carries one partial row per task and car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import catalog as cat
from pitlane.operators.samples import with_instant
from pitlane.operators.sizing import broadcast_if_small
from pitlane.plans.sql_fragments import RESOLVED_RACES_CTE, utc
from pitlane.sources.tables import Tables


def speed_profile(samples: DataFrame, meetings: DataFrame, sessions: DataFrame, drivers: DataFrame, channel: str = "speed") -> DataFrame:
    """Per resolved race and roster car: count, mean, stddev (n-1), min and max of one channel."""
    races = cat.resolved_races(meetings, sessions).select("meeting_slug", "session_key", "race_start", "race_end")
    cars = broadcast_if_small(races.join(cat.roster(drivers), "session_key"))
    x = with_instant(samples.select("session_key", "driver_number", "date", channel), for_ranges=True)
    inside = x.join(cars, ["session_key", "driver_number"]).where(
        (F.col("instant") >= F.col("race_start")) & (F.col("instant") < F.col("race_end"))
    )
    v = F.col(channel)
    return inside.groupBy("meeting_slug", "session_key", "driver_number", "name_acronym").agg(
        F.count(v).alias(f"{channel}_count"),
        F.round(F.avg(v), 6).alias(f"{channel}_mean"),
        F.round(F.stddev_samp(v), 6).alias(f"{channel}_stddev"),
        F.min(v).alias(f"{channel}_min"),
        F.max(v).alias(f"{channel}_max"),
    )


def race_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed profile of every roster car of every resolvable race."""
    t = Tables(spark, data_dir)
    return speed_profile(t.car_samples, t.meetings, t.sessions, t.drivers)


RACE_SPEED_PROFILE_SQL = f"""
WITH {RESOLVED_RACES_CTE}
SELECT r.meeting_slug, r.session_key, o.driver_number, o.name_acronym,
       count(x.speed) AS speed_count,
       round(avg(x.speed), 6) AS speed_mean,
       round(stddev_samp(x.speed), 6) AS speed_stddev,
       min(x.speed) AS speed_min,
       max(x.speed) AS speed_max
FROM races r
JOIN roster o ON o.session_key = r.session_key
JOIN car_samples x ON x.session_key = o.session_key AND x.driver_number = o.driver_number
WHERE {utc('x.date')} >= r.race_start AND {utc('x.date')} < r.race_end
GROUP BY r.meeting_slug, r.session_key, o.driver_number, o.name_acronym
"""
