"""Load and inspect a positional chunk-file store.

:func:`load_store` turns every chunk file under a store root into one
typed table (race, car and chunk taken from the path), partitioned by year
and meeting, and quarantines lines that are not JSON records.
:func:`inspect_folder` is the per-car inspection of the downloader: the
files read, the inferred schema, the record count, a preview and per-column
statistics, each a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.profiling import describe_columns, record_count, schema_rows
from pitlane.sources.json_files import (
    chunk_file_lines,
    read_samples_json,
    source_files,
    typed_sample_lines,
)

TYPED_COLUMNS = (
    "year",
    "meeting_slug",
    "name_acronym",
    "session_key",
    "driver_number",
    "chunk_number",
    "date",
    "speed",
    "rpm",
    "throttle",
    "brake",
    "gear",
    "drs",
    "meeting_key",
)


# Partition columns are read with their own types, not re-inferred from folder names.
TYPED_SCHEMA = (
    "year bigint, meeting_slug string, name_acronym string, session_key bigint, driver_number bigint, "
    "chunk_number bigint, date timestamp, speed bigint, rpm bigint, throttle bigint, brake bigint, "
    "gear bigint, drs bigint, meeting_key bigint"
)


def typed_store_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of lines that are JSON records, quarantined lines with path and line_no)."""
    t = typed_sample_lines(lines)
    good = t.where(F.col("ok")).select(*TYPED_COLUMNS)
    bad = t.where(~F.col("ok")).select("path", "line_no", "line")
    return good, bad


def load_store(spark: SparkSession, root: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed table (partitioned by year and meeting_slug) and the quarantine; return the table."""
    good, bad = typed_store_rows(chunk_file_lines(spark, root))
    bad.write.mode("overwrite").parquet(quarantine_path)
    # One task per car folder and chunk: a busy car is spread over its chunks.
    good.repartition("year", "meeting_slug", "name_acronym", "chunk_number").write.mode("overwrite").partitionBy(
        "year", "meeting_slug"
    ).parquet(table_path)
    return spark.read.schema(TYPED_SCHEMA).parquet(table_path).select(*TYPED_COLUMNS)


def inspect_folder(spark: SparkSession, folder: str, n_preview: int = 10) -> dict[str, DataFrame]:
    """Inspection of one car folder: files, schema, record count, preview and column statistics.

    ``preview`` holds the first rows the scan returns (show it with
    ``truncate=False``); ``stats`` is :func:`describe_columns` of the data.
    Raises ``FileNotFoundError`` when the folder holds no ``.json`` file.
    """
    df = read_samples_json(spark, folder)
    return {
        "files": source_files(spark, folder),
        "schema": schema_rows(df),
        "count": record_count(df),
        "preview": df.limit(n_preview),
        "stats": describe_columns(df),
    }




def inspection_report(inspection: dict[str, DataFrame]) -> str:
    """The files, schema, record count and first rows of an inspection as text, nothing cut off."""
    parts = []
    for name in ("files", "schema", "count", "preview"):
        rows = inspection[name]
        parts += [f"{name}: " + ", ".join(rows.columns), *(f"  {tuple(r)}" for r in rows.toLocalIterator())]
    return "\n".join(parts)
