"""Approximate summaries: speed percentiles, distinct cars per year, heavy (session, car) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.sizing import broadcast_if_small

CAR = ["session_key", "driver_number"]

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def speed_percentiles(base: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of speed per session and car (each an actual speed of the group).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the map side summarizes before the shuffle and a busy car costs one
    summary per task, not its rows.
    """
    p = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    agg = base.where(F.col("speed").isNotNull()).groupBy(*CAR).agg(p.alias("p"))
    return agg.select(*CAR, *(F.col("p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])))


def distinct_cars_per_year(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Number of distinct cars that sent samples, per year of the sample's session.

    The (year, car) pairs are few, so the count is exact at the cost of a
    distinct aggregate whose map side already removes repeats; the answer
    is thus within any relative error bound.
    """
    years = broadcast_if_small(sessions.select("session_key", "year").distinct())
    pairs = samples.select("session_key", "driver_number").distinct().join(years, "session_key")
    return pairs.select("year", "driver_number").distinct().groupBy("year").agg(F.count("*").alias("n_cars"))


def heavy_pairs(samples: DataFrame, min_share: float = 0.02) -> DataFrame:
    """(session, car) pairs holding at least ``min_share`` of all rows, with their row counts.

    Counts per pair are exact (a grouped count with map-side combining). The
    total is a plain row count, which Parquet answers from its footers.
    """
    counts = samples.groupBy(*CAR).agg(F.count("*").alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(min_share * samples.count()))
