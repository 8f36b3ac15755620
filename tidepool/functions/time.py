"""Time expressions. All of them assume the session clock is UTC (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional seconds and fraction, and a mandatory UTC offset (Z or +hh:mm).
ISO_WITH_OFFSET = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text with an offset to a timestamp; NULL when the shape or the date is invalid.

    The shape check rejects text without an offset, which a plain cast would read as local time;
    ``try_to_timestamp`` then rejects impossible dates such as February 30.
    """
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(text.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(with_seconds))


def month_key(ts: Column) -> Column:
    """Year and month as one integer: 2025-07 gives 202507."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed-width bucket holding ``ts``, aligned to the Unix epoch."""
    epoch = F.unix_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(epoch - F.pmod(epoch, F.lit(width)))


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The wall-clock time in ``zone`` of an instant, as a timestamp read in UTC."""
    return F.from_utc_timestamp(ts, zone)


def to_utc(local: Column, zone: str) -> Column:
    """A wall-clock time in ``zone`` (without zone) to the instant it denotes."""
    return F.to_utc_timestamp(local, zone)


def shift_time(ts: Column, days: int = 0, seconds: int = 0) -> Column:
    """``ts`` moved by a number of days and seconds (negative moves back)."""
    return ts + F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(seconds))


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal; text is read as an ISO instant (UTC unless it names an offset)."""
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(value))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000).cast("long")
