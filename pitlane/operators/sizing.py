"""Size-checked broadcast joins.

Catalog-derived frames (session bounds, race rosters, fetch tasks) are small
next to the samples, so joining them by broadcast avoids shuffling the
samples. Their size is checked before the hint is given: the frame is
fetched with a row bound, and only when it fits is it rebuilt as a local
relation (its exact size then known to the planner) and broadcast; a frame
over the bound stays distributed and is joined by an ordinary shuffle join,
with adaptive query execution free to pick the strategy and split skewed
partitions. Fetching the small side once also means the catalog plan runs
once, not once for the check and again for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog frames are a few columns of numbers and short strings, so this many
# rows stays far below the memory of the Spark driver and of one executor.
BROADCAST_MAX_ROWS = 1_000_000


def local_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """(``df`` rebuilt as a local relation, True) when it has at most ``max_rows`` rows, else (``df``, False).

    A local relation is computed once: later plans that use it do not run
    the plan that produced it again.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        return df, False
    return df.sparkSession.createDataFrame(table, schema=df.schema), True


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` as a broadcast local relation when it has at most ``max_rows`` rows, else ``df`` itself."""
    local, small = local_if_small(df, max_rows)
    return F.broadcast(local) if small else df
