"""Epoch-aligned time arithmetic on microseconds.

All bucketing is done on ``unix_micros`` so the results do not depend on
the session time zone: a UTC hour or day is an epoch-aligned multiple of
3,600 or 86,400 seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c, seconds: float) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding timestamp ``c``."""
    step = int(round(seconds * MICROS))
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def bucket_end(c, seconds: float) -> Column:
    """End (exclusive) of the epoch-aligned bucket holding ``c``."""
    return shift(floor_time(c, seconds), seconds)


def shift(c, seconds: float) -> Column:
    """Timestamp ``c`` moved by ``seconds`` (may be negative)."""
    return F.timestamp_micros(F.unix_micros(_col(c)) + F.lit(int(round(seconds * MICROS))))


def utc_hour(c) -> Column:
    return floor_time(c, 3600)


def utc_minute(c) -> Column:
    return floor_time(c, 60)


def utc_date(c) -> Column:
    """UTC calendar date of timestamp ``c``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400 * MICROS)).cast("int"))


def epoch_seconds_floor(c) -> Column:
    """Whole epoch seconds of ``c``, rounded down."""
    us = F.unix_micros(_col(c))
    return ((us - F.pmod(us, F.lit(MICROS))) / F.lit(MICROS)).cast("long")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def utc_clock(c) -> Column:
    """``HH:mm:ss`` of ``c`` in UTC, zero-padded."""
    secs = F.pmod(epoch_seconds_floor(c), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))


def utc_iso_millis(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` of ``c`` in UTC, milliseconds truncated."""
    us = F.unix_micros(_col(c))
    millis = (F.pmod(us, F.lit(MICROS)) / 1000).cast("int")
    return F.format_string("%sT%s.%03dZ", utc_date(c).cast("string"), utc_clock(c), millis)
