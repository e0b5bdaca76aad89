"""Profile jobs over the car samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import profiling as pr
from pitlane.plans.sql_fragments import utc
from pitlane.sources.tables import CHANNELS, SAMPLE_COLUMNS, Tables


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of car_samples rows, repeated and damaged ones included."""
    return pr.record_count(Tables(spark, data_dir).car_samples)


RECORD_COUNT_SQL = "SELECT count(*) AS n_records FROM car_samples"


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every channel per session and car."""
    return pr.describe_by_group(Tables(spark, data_dir).car_samples, ["session_key", "driver_number"], CHANNELS)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT session_key, driver_number, '{c}' AS channel, count({c}) AS n_values, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max
FROM car_samples GROUP BY session_key, driver_number"""
    for c in CHANNELS
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten car samples in a repeatable order."""
    return pr.sample_preview(Tables(spark, data_dir).car_samples, 10)


_ORDER = ", ".join(
    [f"{utc('date')} NULLS FIRST", "session_key NULLS FIRST", "driver_number NULLS FIRST"]
    + [f"{c} NULLS FIRST" for c in SAMPLE_COLUMNS if c not in ("session_key", "driver_number")]
)

PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) AS rank, {", ".join(SAMPLE_COLUMNS)}
FROM car_samples ORDER BY {_ORDER} LIMIT 10
"""
