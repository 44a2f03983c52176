"""Event-time expressions: epoch conversion, window starts and local dates.

Window starts are computed arithmetically on epoch values, which keeps them
inside whole-stage code generation and independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHANGHAI = "Asia/Shanghai"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_seconds(ts_s: Column | str) -> Column:
    """Instant ``ts_s`` seconds after the epoch."""
    return F.timestamp_seconds(col_(ts_s))


def from_millis(ts_ms: Column | str) -> Column:
    """Instant ``ts_ms`` milliseconds after the epoch."""
    return F.timestamp_millis(col_(ts_ms))


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(col_(ts))


def floor_to(value: Column | str, size: int, offset: int = 0) -> Column:
    """Largest ``offset + k * size`` not above ``value`` (any sign)."""
    v = col_(value)
    return v - F.pmod(v - F.lit(offset), F.lit(size))


def window_start_seconds(ts_s: Column | str, size_s: int, offset_s: int = 0) -> Column:
    """Start instant of the epoch-aligned window of ``size_s`` holding ``ts_s``."""
    return F.timestamp_seconds(floor_to(ts_s, size_s, offset_s))


def window_start_millis(ts_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    return F.timestamp_millis(floor_to(ts_ms, size_ms, offset_ms))


def utc_date_of_seconds(ts_s: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(col_(ts_s) / 86400).cast("int"))


def utc_date_of_millis(ts_ms: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(col_(ts_ms) / 86400000).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_seconds(F.unix_seconds(col_(ts)))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone`` (session zone pinned to UTC)."""
    return F.to_date(F.from_utc_timestamp(col_(ts), zone))


def local_format(ts: Column | str, zone: str, pattern: str) -> Column:
    """Format an instant as wall-clock text of ``zone``."""
    return F.date_format(F.from_utc_timestamp(col_(ts), zone), pattern)
