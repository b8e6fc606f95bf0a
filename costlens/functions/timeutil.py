"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY_US)).cast("int"))


def hour_bucket(ts: Column) -> Column:
    """Hours since the epoch (UTC), a join key for bucketed range joins."""
    return F.floor(micros(ts) / F.lit(HOUR_US)).cast("bigint")


def hour_floor(ts: Column) -> Column:
    return F.timestamp_micros(hour_bucket(ts) * F.lit(HOUR_US))


def hour_buckets(start: Column, end: Column) -> Column:
    """All hour buckets that a closed interval [start, end] touches."""
    return F.sequence(hour_bucket(start), hour_bucket(end))


def within_spans(ts: Column, spans: list[tuple[int, int]]) -> Column:
    """Whether ``ts`` lies in one of the closed spans, given in microseconds.

    The bounds are literals, so a scan of a log skips the files and row groups outside them.
    """
    inside = F.lit(False)
    for start, end in spans:
        inside = inside | ts.between(F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
    return inside


def dates_within_spans(day: Column, spans: list[tuple[int, int]]) -> Column:
    """Whether the UTC date ``day`` has a moment in one of the closed spans, given in microseconds.

    The bounds are literals, so a table partitioned by date is read only where it needs to be.
    """
    inside = F.lit(False)
    for start, end in spans:
        first, last = (date(1970, 1, 1) + timedelta(days=us // DAY_US) for us in (start, end))
        inside = inside | day.between(F.lit(first), F.lit(last))
    return inside


def shift_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(hours * HOUR_US))
