"""The downloader's request log: outcomes, back-off checks and load.

The status rules of a chunk request (one request = one car, session and
time range within one download run, retried in attempt order):

* 404 ends the request with an empty chunk;
* 429 waits 2**attempt seconds (attempts count from 0) and tries again;
* seven 429 answers end it with 'gave_up' (after the last wait);
* any other 4xx or 5xx ends it with 'failed' at once;
* 200 waits 1 second and ends it with the chunk stored.

Requests are small groups (a handful of attempts), so per-request windows
are cheap and spread evenly over tasks by their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_ATTEMPTS = 7
PAUSE_AFTER_SUCCESS_S = 1
REQUEST_KEYS = ["run_id", "session_key", "driver_number", "date_from", "date_to"]
CHUNK_KEYS = ["session_key", "driver_number", "date_from", "date_to"]


def unique_requests(fetch_log: DataFrame) -> DataFrame:
    """Log rows with rows logged twice (same request_id) counted once."""
    return fetch_log.dropDuplicates(["request_id"])


def chunk_requests(fetch_log: DataFrame) -> DataFrame:
    """Unique car_data rows of the log."""
    return unique_requests(fetch_log).where(F.col("endpoint") == "car_data")


def replay_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Replay every chunk request's attempts under the status rules.

    One row per request: outcome ('stored', 'empty', 'failed', 'gave_up',
    or 'unfinished' when the log ends while still retrying), the number of
    attempts the rules consume and the seconds of waiting they imply.
    """
    r = chunk_requests(fetch_log)
    w = Window.partitionBy(*REQUEST_KEYS).orderBy("attempt", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    is429 = F.col("status_code") == 429
    x = r.withColumn("n429", F.sum(is429.cast("int")).over(w))
    terminal = (~is429) | (F.col("n429") >= MAX_ATTEMPTS)
    x = x.withColumn("term_pos", F.when(terminal, F.struct("attempt", "request_id")))
    wg = Window.partitionBy(*REQUEST_KEYS)
    x = x.withColumn("first_term", F.min("term_pos").over(wg))
    used = x.where(
        F.col("first_term").isNull() | (F.struct("attempt", "request_id") <= F.col("first_term"))
    )
    last = F.max_by(F.struct("status_code", "n429"), F.struct("attempt", "request_id"))
    agg = used.groupBy(*REQUEST_KEYS).agg(
        F.count("*").alias("n_attempts"),
        F.sum(F.when(is429, F.pow(F.lit(2), F.col("attempt")).cast("bigint")).otherwise(F.lit(0))).alias("wait429"),
        last.alias("last"),
        F.max(F.col("first_term").isNotNull()).alias("ended"),
    )
    status = F.col("last.status_code")
    outcome = (
        F.when(~F.col("ended"), F.lit("unfinished"))
        .when(status == 429, F.lit("gave_up"))
        .when(status == 404, F.lit("empty"))
        .when(status == 200, F.lit("stored"))
        .otherwise(F.lit("failed"))
    )
    wait = F.col("wait429") + F.when(status == 200, F.lit(PAUSE_AFTER_SUCCESS_S)).otherwise(F.lit(0))
    return agg.select(
        *REQUEST_KEYS, outcome.alias("outcome"), F.col("n_attempts").cast("bigint"), wait.cast("bigint").alias("wait_seconds")
    )


def backoff_violations(fetch_log: DataFrame) -> DataFrame:
    """Retries that came sooner than 2**(a-1) seconds after the previous attempt."""
    r = chunk_requests(fetch_log)
    w = Window.partitionBy(*REQUEST_KEYS).orderBy("attempt", "request_id")
    x = r.withColumn("prev_at", F.lag("requested_at").over(w))
    waited = (F.unix_micros("requested_at") - F.unix_micros("prev_at")) / F.lit(1e6)
    required = F.pow(F.lit(2.0), F.col("attempt") - 1)
    return x.where((F.col("attempt") > 0) & F.col("prev_at").isNotNull() & (waited < required)).select(
        "run_id",
        "session_key",
        "driver_number",
        "date_from",
        "attempt",
        waited.alias("waited_seconds"),
        required.alias("required_seconds"),
    )


def failed_chunks(fetch_log: DataFrame) -> DataFrame:
    """Chunk ranges whose last attempt over all runs was neither 200 nor 404."""
    r = chunk_requests(fetch_log)
    last = F.max_by(F.struct("status_code", "run_id"), F.struct("requested_at", "request_id"))
    agg = r.groupBy(*CHUNK_KEYS).agg(last.alias("last"), F.count("*").alias("n_attempts"))
    return agg.where(~F.col("last.status_code").isin(200, 404)).select(
        *CHUNK_KEYS,
        F.col("last.status_code").alias("last_status"),
        F.col("last.run_id").alias("last_run_id"),
        "n_attempts",
    )


def status_summary(fetch_log: DataFrame) -> DataFrame:
    """Per run, endpoint and status: requests, total elapsed time and first/last request time."""
    return unique_requests(fetch_log).groupBy("run_id", "endpoint", "status_code").agg(
        F.count("*").alias("n_requests"),
        F.sum("elapsed_ms").cast("bigint").alias("total_elapsed_ms"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def rate_limit_pressure(fetch_log: DataFrame) -> DataFrame:
    """Per run and UTC minute: requests, 429 answers and their share."""
    minute = F.date_trunc("minute", F.col("requested_at"))
    agg = unique_requests(fetch_log).groupBy("run_id", minute.alias("minute")).agg(
        F.count("*").alias("n_requests"), F.count(F.when(F.col("status_code") == 429, True)).alias("n_429")
    )
    return agg.withColumn("share_429", F.col("n_429") / F.col("n_requests"))
