"""Every job with a SQL statement of its result gives the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from pitlane.plans import catalog, samples
from tests.helpers import assert_same, duck

from pitlane.plans import analytics

CASES_ANALYTICS = [
    (n, getattr(analytics, n), getattr(analytics, n.upper() + "_SQL"))
    for n in [
        "driver_session_aggregates",
        "time_in_gear",
        "brake_share",
        "full_throttle_share",
        "drs_usage",
        "resample_one_second",
        "acceleration_from_speed",
        "rolling_speed_mean",
        "telemetry_gaps",
        "sample_rate_per_driver",
        "season_driver_summary",
        "rank_drivers_by_top_speed",
        "top_speeds_per_race",
        "approx_distinct_cars",
        "approx_chunk_heavy_hitters",
        "gear_shifts",
        "braking_zones",
    ]
]


@pytest.mark.parametrize("name,job,sql", CASES_ANALYTICS, ids=[c[0] for c in CASES_ANALYTICS])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_analytics_match_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


from pitlane.plans import fetch_log

CASES_LOG = [
    (n, getattr(fetch_log, n), getattr(fetch_log, n.upper() + "_SQL"))
    for n in ["fetch_with_backoff", "backoff_compliance", "failed_chunk_tasks", "fetch_status_summary", "rate_limit_pressure"]
]


@pytest.mark.parametrize("name,job,sql", CASES_LOG, ids=[c[0] for c in CASES_LOG])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_fetch_log_jobs_match_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
