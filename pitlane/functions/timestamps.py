"""ISO-8601 instants as the timing service writes them.

The service sends times as text with an explicit UTC offset, with or without
a fraction of a second (``2025-07-20T13:01:42+00:00``,
``2025-07-20T15:09:50.172019+02:00``). Instants are compared in UTC to the
microsecond, so every operator first turns such text into a Spark
``timestamp`` (an absolute instant) with the helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form: date, 'T', time, optional fraction, then 'Z' or +HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with offset -> timestamp; null when the text does not parse."""
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


# An instant before every session: text that does not parse maps here in range filters.
FLOOR_INSTANT = "0001-01-01 00:00:00"


def parse_instant_for_ranges(c: Column | str) -> Column:
    """Like :func:`parse_instant`, but text that does not parse gives :data:`FLOOR_INSTANT`.

    For rows that are about to be kept or dropped by a time range: the floor
    lies before every range, so such rows drop out, and because the column
    is never null Spark adds no separate not-null filter that would parse
    the text a second time.
    """
    return F.coalesce(parse_instant(c), F.to_timestamp(F.lit(FLOOR_INSTANT)))


def parse_instant_strict(c: Column | str, what: str = "time") -> Column:
    """Like :func:`parse_instant`, but text that does not parse raises an error.

    Null stays null. The error is raised inside the expression, so it fires
    for every row that reaches it, not only for rows of a preview.
    """
    text = _col(c)
    parsed = parse_instant(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text)).cast("timestamp"),
    ).otherwise(parsed)


def to_micros(c: Column | str) -> Column:
    """Timestamp -> microseconds since the epoch (bigint)."""
    return F.unix_micros(_col(c))


def from_micros(c: Column | str) -> Column:
    """Microseconds since the epoch -> timestamp."""
    return F.timestamp_micros(_col(c))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Seconds from one timestamp to another, as a double with microsecond precision."""
    return (to_micros(later) - to_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def format_instant_utc(c: Column | str) -> Column:
    """Timestamp -> 'yyyy-MM-ddTHH:mm:ss.ffffff+00:00', whatever the session time zone."""
    wall_utc = F.to_utc_timestamp(_col(c), F.current_timezone())
    return F.concat(F.date_format(wall_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
