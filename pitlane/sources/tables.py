"""Parquet tables of a telemetry data set.

A data set is a folder holding one Parquet file (or folder) per table:
``meetings``, ``sessions``, ``drivers`` (the catalog), ``car_samples`` (the
sensor records), ``laps`` (lap and sector times), ``fetch_log`` (the
downloader's request log), ``service_replies`` (recorded answers of the
service; ``lossy_replies`` over a line that drops connections,
``catalog_replies`` to catalog lookups of many runs), ``chunk_files`` (the listing of the chunk-file store),
``chunk_files_stopped`` (the same after a stopped run) and ``chunk_lines``
(the raw lines of stored chunk files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = ("meetings", "sessions", "drivers")
TELEMETRY_TABLES = CATALOG_TABLES + (
    "car_samples",
    "laps",
    "fetch_log",
    "service_replies",
    "lossy_replies",
    "catalog_replies",
    "chunk_files",
    "chunk_files_stopped",
    "chunk_lines",
)

# Sensor channels of a car sample, in the order the service sends them.
CHANNELS = ("speed", "rpm", "throttle", "brake", "gear", "drs")

SAMPLE_COLUMNS = ("session_key", "driver_number", "date") + CHANNELS + ("meeting_key",)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data set; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data set folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TELEMETRY_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
