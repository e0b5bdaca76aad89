"""Ordered per-car computations that stay balanced when one car holds much of the data.

Neighbour values (the previous or next sample of the same car) and
trailing time windows are window functions ordered by time. Partitioning
such a window by car alone would put every sample of a busy car into one
task. Here each car's timeline is cut into fixed time buckets first:

* neighbours are found inside each (car, bucket) partition, and the first
  and last rows of every bucket form a small edge table (one row per
  bucket), so rows at bucket borders still see their true neighbours;
* a trailing window of width W <= bucket width sees, besides its own
  bucket, only the last W of the previous bucket, which is copied into
  the next bucket as context rows (a halo, made by exploding each row into
  one or two copies) before the window runs.

Both give exactly the results of the unbucketed window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.timestamps import to_micros

BUCKET_SECONDS = 60


def _bucket(order_col: str, bucket_seconds: int):
    return F.floor(to_micros(order_col) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    cols: Sequence[str],
    bucket_seconds: int = BUCKET_SECONDS,
    prev: bool = True,
    next_: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for ``order_col`` and each of ``cols``.

    The previous (next) row is the one of the same ``keys`` just before
    (after) in ``order_col`` order; ``order_col`` must be non-null and
    unique within ``keys``. Null when there is no such row. Null keys are
    keys like any other.

    Rows are shuffled once, by keys and bucket. Both the windows inside the
    buckets and the edge table read that shuffle, as both use all columns of
    ``df``: pass only the columns needed. A window over the edge table links
    each bucket to the previous and next non-empty one, so gaps of any length
    are handled; it holds one row per bucket, however many samples a car sent.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    row = F.struct(order_col, *others)
    # One struct as the key: it is never null, so the join below adds no
    # filter to one side only, which would keep the shuffle from being shared.
    b = "_pl_bucket"
    x = df.withColumn(b, F.struct(*keys, _bucket(order_col, bucket_seconds).alias("_pl_number"))).repartition(b)
    in_bucket = Window.partitionBy(b).orderBy(order_col)
    buckets = Window.partitionBy(*[F.col(f"{b}.{k}") for k in keys]).orderBy(f"{b}._pl_number")
    edges = x.groupBy(b).agg(F.min(row).alias("_pl_first"), F.max(row).alias("_pl_last"))
    sides = []
    if prev:
        x = x.withColumn("_pl_lag", F.lag(row).over(in_bucket))
        edges = edges.withColumn("_pl_before", F.lag("_pl_last").over(buckets))
        sides.append(("prev", F.coalesce("_pl_lag", "_pl_before")))
    if next_:
        x = x.withColumn("_pl_lead", F.lead(row).over(in_bucket))
        edges = edges.withColumn("_pl_after", F.lead("_pl_first").over(buckets))
        sides.append(("next", F.coalesce("_pl_lead", "_pl_after")))
    joined = x.join(edges.drop("_pl_first", "_pl_last"), b, "left")
    carried = dict.fromkeys([order_col, *cols])
    return joined.select(*df.columns, *[near[c].alias(f"{side}_{c}") for side, near in sides for c in carried])


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width_micros: int,
    aggs: dict,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add one column per ``aggs`` item computed over rows of the same keys with time in (t - width, t].

    ``aggs`` maps an output name to a function of a Window spec returning a
    Column (for example ``lambda w: F.avg("speed").over(w)``).
    """
    bucket_us = bucket_seconds * 1_000_000
    if width_micros > bucket_us:
        raise ValueError("window width must not exceed the bucket width")
    keys = list(keys)
    b, own, t = "_pl_bucket", "_pl_own", "_pl_t"
    x = df.withColumn(t, to_micros(order_col))
    home = F.floor(F.col(t) / F.lit(bucket_us)).cast("bigint")
    in_halo = F.col(t) - home * F.lit(bucket_us) >= F.lit(bucket_us - width_micros)
    # Every row goes to its own bucket; rows in the last ``width`` of a bucket
    # also go, as context only, to the next bucket. One pass, no self-union.
    mine = F.struct(home.alias("bucket"), F.lit(True).alias("own"))
    context = F.struct((home + 1).alias("bucket"), F.lit(False).alias("own"))
    copies = F.when(in_halo, F.array(mine, context)).otherwise(F.array(mine))
    both = x.select("*", F.explode(copies).alias("_pl_copy")).select(
        "*", F.col("_pl_copy.bucket").alias(b), F.col("_pl_copy.own").alias(own)
    ).drop("_pl_copy")
    w = Window.partitionBy(*keys, b).orderBy(t).rangeBetween(-(width_micros - 1), 0)
    out = both
    for name, fn in aggs.items():
        out = out.withColumn(name, fn(w))
    return out.where(F.col(own)).drop(b, own, t)
