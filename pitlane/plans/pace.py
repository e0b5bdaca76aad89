"""Jobs over lap times: running order, stints, team mates and season pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import pace as op
from pitlane.plans.sql_fragments import utc
from pitlane.sources.tables import Tables


def lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order of every race lap by lap: position, gaps and places won."""
    t = Tables(spark, data_dir)
    return op.lap_chart(t.sessions, t.laps)


LAP_CHART_SQL = f"""
WITH lap AS (
  SELECT DISTINCT session_key, driver_number, lap_number, {utc('date_start')} AS a, lap_duration
  FROM laps WHERE session_key IN (SELECT session_key FROM sessions WHERE session_name = 'Race')
), number AS (
  SELECT session_key, driver_number, lap_number FROM lap UNION SELECT session_key, driver_number, lap_number - 1 FROM lap
), ended AS (
  SELECT n.*, coalesce(f.a, l.a + to_microseconds(CAST(round(l.lap_duration * 1e6) AS BIGINT))) AS z
  FROM number n
  LEFT JOIN lap l ON l.session_key = n.session_key AND l.driver_number = n.driver_number AND l.lap_number = n.lap_number
  LEFT JOIN lap f ON f.session_key = n.session_key AND f.driver_number = n.driver_number AND f.lap_number = n.lap_number + 1
  WHERE n.lap_number >= 1
), placed AS (
  SELECT e.session_key, e.driver_number, e.lap_number, e.z, 1 + count(o.z) FILTER (o.z < e.z) AS position,
         (epoch_us(e.z) - epoch_us(min(o.z))) / 1e6 AS gap_to_first,
         (epoch_us(e.z) - epoch_us(max(o.z) FILTER (o.z < e.z))) / 1e6 AS gap_ahead
  FROM ended e JOIN ended o ON o.session_key = e.session_key AND o.lap_number = e.lap_number
  WHERE e.z IS NOT NULL GROUP BY e.session_key, e.driver_number, e.lap_number, e.z
)
SELECT p.*, b.position - p.position AS places_won FROM placed p
LEFT JOIN placed b ON b.session_key = p.session_key AND b.driver_number = p.driver_number AND b.lap_number = p.lap_number - 1
"""


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap times of every stint between two pit stops, and how much they rise per lap."""
    return op.stint_pace(Tables(spark, data_dir).laps)


STINT_PACE_SQL = """
WITH lap AS (SELECT DISTINCT session_key, driver_number, lap_number, lap_duration, coalesce(is_pit_out_lap, false) AS out FROM laps),
opening AS (
  SELECT session_key, driver_number, lap_number AS first_lap,
         row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) AS stint,
         lead(lap_number) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) AS next_lap
  FROM lap l WHERE out OR lap_number = (
    SELECT min(lap_number) FROM lap f WHERE f.session_key = l.session_key AND f.driver_number = l.driver_number)
), member AS (
  SELECT o.*, l.lap_number, CASE WHEN NOT out AND lap_number IS DISTINCT FROM next_lap - 1 THEN lap_duration END AS timed
  FROM opening o JOIN lap l ON l.session_key = o.session_key AND l.driver_number = o.driver_number
    AND l.lap_number >= first_lap AND (next_lap IS NULL OR l.lap_number < next_lap)
)
SELECT session_key, driver_number, stint, first_lap, max(lap_number) AS last_lap, count(*) AS n_laps, count(timed) AS n_timed,
       min(timed) AS best_lap, avg(timed) AS mean_lap,
       CASE WHEN count(timed) > 1 THEN round(regr_slope(timed, lap_number), 9) END AS loss_per_lap
FROM member GROUP BY session_key, driver_number, stint, first_lap
"""


def teammate_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team mates compared over a season by their best laps."""
    t = Tables(spark, data_dir)
    return op.teammate_duels(t.sessions, t.drivers, t.laps)


TEAMMATE_DUELS_SQL = """
WITH best AS (
  SELECT session_key, driver_number, min(lap_duration) AS best FROM laps WHERE NOT is_pit_out_lap GROUP BY ALL HAVING best IS NOT NULL
), entry AS (SELECT DISTINCT session_key, driver_number, team_name FROM drivers WHERE team_name IS NOT NULL)
SELECT s.year, s.session_type, a.team_name, a.driver_number AS driver_a, b.driver_number AS driver_b, count(*) AS n_sessions,
       count(*) FILTER (x.best < y.best) AS n_faster_a, count(*) FILTER (y.best < x.best) AS n_faster_b,
       round(avg(x.best - y.best), 9) AS mean_gap
FROM entry a JOIN entry b ON a.session_key = b.session_key AND a.team_name = b.team_name AND a.driver_number < b.driver_number
JOIN best x ON x.session_key = a.session_key AND x.driver_number = a.driver_number
JOIN best y ON y.session_key = b.session_key AND y.driver_number = b.driver_number
JOIN sessions s ON s.session_key = a.session_key WHERE s.year IS NOT NULL
GROUP BY ALL
"""


def season_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each car was over a season, on one scale for all sessions."""
    t = Tables(spark, data_dir)
    return op.season_pace(t.sessions, t.laps)
