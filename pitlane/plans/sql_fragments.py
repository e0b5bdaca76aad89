"""Common table expressions shared by the SQL statements of the jobs' results (DuckDB dialect).

Instants: text with offset cast to TIMESTAMPTZ, then read as a UTC wall
clock, so results compare with Spark timestamps in a UTC session.
"""


def utc(expr: str) -> str:
    """SQL for an ISO-8601 text -> naive UTC timestamp."""
    return f"timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ))"


SLUG = "replace(lower({name}), ' ', '_')"

# Requests, their resolution and the race of each resolved request.
RESOLVED_RACES_CTE = f"""
req AS (SELECT DISTINCT year, country_name FROM meetings),
req_match AS (
  SELECT r.year, r.country_name, count(m.meeting_key) AS n_matches, min(m.meeting_key) AS any_key
  FROM req r LEFT JOIN meetings m ON m.year = r.year AND m.country_name = r.country_name
  GROUP BY r.year, r.country_name
),
race_pick AS (
  SELECT meeting_key, session_key,
         row_number() OVER (PARTITION BY meeting_key
                            ORDER BY {utc('date_start')} NULLS LAST, session_key) AS rn
  FROM sessions WHERE session_name = 'Race'
),
races AS (
  SELECT q.year, q.country_name, m.meeting_key, m.meeting_name,
         {SLUG.format(name='m.meeting_name')} AS meeting_slug,
         s.session_key, s.date_start, s.date_end,
         {utc('s.date_start')} AS race_start, {utc('s.date_end')} AS race_end
  FROM req_match q
  JOIN meetings m ON m.meeting_key = q.any_key
  JOIN race_pick p ON p.meeting_key = m.meeting_key AND p.rn = 1
  JOIN sessions s ON s.session_key = p.session_key
  WHERE q.n_matches = 1
),
roster AS (
  SELECT session_key, driver_number, min(name_acronym) AS name_acronym
  FROM drivers GROUP BY session_key, driver_number
)"""

# Chunk tasks of every resolved race (10-minute grid anchored at the race start).
RACE_TASKS_CTE = RESOLVED_RACES_CTE + """,
race_grid AS (
  SELECT r.*, g.k AS chunk_number,
         r.race_start + to_microseconds(g.k * 600000000) AS chunk_start,
         least(r.race_start + to_microseconds((g.k + 1) * 600000000), r.race_end) AS chunk_end
  FROM races r,
       LATERAL (SELECT unnest(range(0, CAST(ceil((epoch_us(r.race_end) - epoch_us(r.race_start)) / 600000000.0) AS BIGINT))) AS k) g
  WHERE r.race_end > r.race_start
),
tasks AS (
  SELECT g.year, g.meeting_key, g.meeting_slug, g.session_key, o.driver_number, o.name_acronym,
         g.chunk_number, g.chunk_start, g.chunk_end,
         concat_ws('/', CAST(g.year AS VARCHAR), g.meeting_slug, 'race', 'telemetry', o.name_acronym,
                   printf('chunk_%03d.json', g.chunk_number)) AS path
  FROM race_grid g JOIN roster o ON o.session_key = g.session_key
)"""

# Session bounds as instants.
BOUNDS_CTE = f"""
bounds AS (
  SELECT session_key, meeting_key, session_name, year,
         {utc('date_start')} AS s_start, {utc('date_end')} AS s_end
  FROM sessions
)"""

# De-duplicated samples inside their session (the base rows of per-car analytics).
BASE_ROWS_CTE = BOUNDS_CTE + f""",
inst AS (
  SELECT x.*, {utc('x.date')} AS instant FROM car_samples x
),
inside AS (
  SELECT i.*, b.s_start, b.s_end FROM inst i JOIN bounds b ON b.session_key = i.session_key
  WHERE b.s_end IS NOT NULL AND i.instant >= b.s_start AND i.instant < b.s_end
),
ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY session_key, driver_number, instant) AS n_copies,
         row_number() OVER (PARTITION BY session_key, driver_number, instant
           ORDER BY (CAST(speed IS NULL AS INT) + CAST(rpm IS NULL AS INT) + CAST(throttle IS NULL AS INT)
                     + CAST(brake IS NULL AS INT) + CAST(gear IS NULL AS INT) + CAST(drs IS NULL AS INT)),
                    speed NULLS LAST, rpm NULLS LAST, throttle NULLS LAST, brake NULLS LAST,
                    gear NULLS LAST, drs NULLS LAST) AS rn
  FROM inside
),
base AS (
  SELECT session_key, driver_number, instant, speed, rpm, throttle, brake, gear, drs, n_copies, s_start, s_end
  FROM ranked WHERE rn = 1
)"""
