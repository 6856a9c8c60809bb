"""Time helpers on UTC timestamps (microsecond precision)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def ceil_time(ts: Column | str, seconds: int) -> Column:
    """Round up to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    m = micros(ts)
    r = F.pmod(m, F.lit(step))
    return F.timestamp_micros(F.when(r == 0, m).otherwise(m - r + step))


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC (the jobs run with the session zone set to UTC)."""
    return F.to_date(_col(ts))


def day_bucket(ts: Column | str, days: int = 1) -> Column:
    """Integer bucket of ``days`` whole UTC days, for splitting per-asset time series."""
    return F.floor(micros(ts) / F.lit(days * 86_400 * MICROS_PER_SECOND)).cast("long")
