"""Jobs over the downloader's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import fetch_log as fl
from pitlane.sources.tables import Tables

_UNIQUE = "u AS (SELECT DISTINCT ON (request_id) * FROM fetch_log ORDER BY request_id)"
_CHUNKS = _UNIQUE + ", c AS (SELECT * FROM u WHERE endpoint = 'car_data')"


def fetch_with_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, attempts and implied waiting of every logged chunk request."""
    return fl.replay_outcomes(Tables(spark, data_dir).fetch_log)


FETCH_WITH_BACKOFF_SQL = f"""
WITH {_CHUNKS},
x AS (
  SELECT *, sum(CASE WHEN status_code = 429 THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id, session_key, driver_number, date_from, date_to
                    ORDER BY attempt, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n429
  FROM c
),
t AS (
  SELECT *, min(CASE WHEN status_code <> 429 OR n429 >= 7 THEN attempt * 1000000000 + request_id END)
              OVER (PARTITION BY run_id, session_key, driver_number, date_from, date_to) AS first_term
  FROM x
),
used AS (SELECT * FROM t WHERE first_term IS NULL OR attempt * 1000000000 + request_id <= first_term),
g AS (
  SELECT run_id, session_key, driver_number, date_from, date_to, count(*) AS n_attempts,
         sum(CASE WHEN status_code = 429 THEN CAST(pow(2, attempt) AS BIGINT) ELSE 0 END) AS wait429,
         arg_max(status_code, attempt * 1000000000 + request_id) AS last_status,
         bool_or(first_term IS NOT NULL) AS ended
  FROM used GROUP BY run_id, session_key, driver_number, date_from, date_to
)
SELECT run_id, session_key, driver_number, date_from, date_to,
       CASE WHEN NOT ended THEN 'unfinished' WHEN last_status = 429 THEN 'gave_up' WHEN last_status = 404 THEN 'empty'
            WHEN last_status = 200 THEN 'stored' ELSE 'failed' END AS outcome,
       n_attempts, wait429 + CASE WHEN last_status = 200 THEN 1 ELSE 0 END AS wait_seconds
FROM g
"""


def backoff_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries after rate limiting that did not wait the required back-off."""
    return fl.backoff_violations(Tables(spark, data_dir).fetch_log)


BACKOFF_COMPLIANCE_SQL = f"""
WITH {_CHUNKS},
x AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY run_id, session_key, driver_number, date_from, date_to
                                    ORDER BY attempt, request_id) AS prev_at
  FROM c
)
SELECT run_id, session_key, driver_number, date_from, attempt,
       (epoch_us(requested_at) - epoch_us(prev_at)) / 1e6 AS waited_seconds, pow(2, attempt - 1) AS required_seconds
FROM x WHERE attempt > 0 AND prev_at IS NOT NULL AND (epoch_us(requested_at) - epoch_us(prev_at)) / 1e6 < pow(2, attempt - 1)
"""


def failed_chunk_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk requests whose last attempt ever did not succeed."""
    return fl.failed_chunks(Tables(spark, data_dir).fetch_log)


FAILED_CHUNK_TASKS_SQL = f"""
WITH {_CHUNKS},
g AS (
  SELECT session_key, driver_number, date_from, date_to,
         arg_max(status_code, (requested_at, request_id)) AS last_status,
         arg_max(run_id, (requested_at, request_id)) AS last_run_id, count(*) AS n_attempts
  FROM c GROUP BY session_key, driver_number, date_from, date_to
)
SELECT * FROM g WHERE last_status NOT IN (200, 404)
"""


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by run, endpoint and status, with time spent."""
    return fl.status_summary(Tables(spark, data_dir).fetch_log)


FETCH_STATUS_SUMMARY_SQL = f"""
WITH {_UNIQUE}
SELECT run_id, endpoint, status_code, count(*) AS n_requests, sum(elapsed_ms) AS total_elapsed_ms,
       timezone('UTC', min(requested_at)) AS first_at, timezone('UTC', max(requested_at)) AS last_at
FROM u GROUP BY run_id, endpoint, status_code
"""


def rate_limit_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and share of 429 answers per run and minute."""
    return fl.rate_limit_pressure(Tables(spark, data_dir).fetch_log)


RATE_LIMIT_PRESSURE_SQL = f"""
WITH {_UNIQUE}
SELECT run_id, date_trunc('minute', timezone('UTC', requested_at)) AS minute, count(*) AS n_requests,
       count(CASE WHEN status_code = 429 THEN 1 END) AS n_429,
       count(CASE WHEN status_code = 429 THEN 1 END) / count(*) AS share_429
FROM u GROUP BY run_id, date_trunc('minute', timezone('UTC', requested_at))
"""
