"""Profiles of a telemetry table: record count, per-column statistics, schema and a preview.

All statistics of one profile come from a single aggregate over the data
(count, mean, sample standard deviation, min and max per column), so a
profile is one pass with map-side partial aggregation, not one pass per
statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.timestamps import parse_instant
from pitlane.sources.tables import CHANNELS

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def record_count(df: DataFrame) -> DataFrame:
    """One row: n_records, every row counted whatever its values."""
    return df.agg(F.count(F.lit(1)).alias("n_records"))


def describe_by_group(df: DataFrame, keys: Sequence[str], columns: Sequence[str] = CHANNELS) -> DataFrame:
    """Per group and column: n_values, mean, stddev (n-1; null below two values), min, max."""
    aggs: list[Column] = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("channel"),
                F.col(f"{c}__n").alias("n_values"),
                F.col(f"{c}__mean").cast("double").alias("mean"),
                F.col(f"{c}__sd").cast("double").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(*keys, F.inline(rows))


def describe_columns(df: DataFrame) -> DataFrame:
    """Per numeric or string column: n_values, mean, stddev, min and max, like ``DataFrame.describe``.

    Strings get a mean over the values that read as numbers and a lexical
    min and max; numbers compare as numbers. min and max are returned as
    text so that all columns fit one table. Timestamps and booleans are
    left out.
    """
    cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) or isinstance(f.dataType, T.StringType)
    ]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n_values bigint, mean double, stddev double, min string, max string"
        )
    # Columns go by number inside: a field name may hold dots or any other sign.
    numbered = df.select(*[F.col(f"`{c.replace('`', '``')}`").alias(f"c{i}") for i, c in enumerate(cols)])
    aggs: list[Column] = []
    for i in range(len(cols)):
        c = f"c{i}"
        aggs += [
            F.count(c).alias(f"{c}_n"),
            F.avg(F.col(c).try_cast("double")).alias(f"{c}_mean"),
            F.stddev_samp(F.col(c).try_cast("double")).alias(f"{c}_sd"),
            F.min(c).cast("string").alias(f"{c}_min"),
            F.max(c).cast("string").alias(f"{c}_max"),
        ]
    wide = numbered.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}_n").alias("n_values"),
                F.col(f"c{i}_mean").alias("mean"),
                F.col(f"c{i}_sd").alias("stddev"),
                F.col(f"c{i}_min").alias("min"),
                F.col(f"c{i}_max").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def schema_rows(df: DataFrame) -> DataFrame:
    """The schema of a DataFrame as rows of (column_name, data_type, nullable)."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, nullable boolean")


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in the given order, with rank 1..n.

    The ordered limit runs as a per-task top-n merged on the Spark driver,
    so the whole table is never sorted.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def sample_preview(samples: DataFrame, n: int = 10) -> DataFrame:
    """Ten car samples in a repeatable order: instant, session, car, then the other columns, nulls first."""
    x = samples.withColumn("_instant", parse_instant("date"))
    rest = [c for c in samples.columns if c not in ("session_key", "driver_number")]
    order = [F.col("_instant").asc_nulls_first(), F.col("session_key").asc_nulls_first(), F.col("driver_number").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in rest]
    p = preview_rows(x, order, n)
    return p.select("rank", *samples.columns)
