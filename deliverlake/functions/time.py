"""Calendar and duration expressions over instants, independent of the session zone.

Every instant in the marketplace is UTC. Spark's ``hour()``, ``to_date()`` and
``date_trunc()`` follow ``spark.sql.session.timeZone``, so a job started on a
host with another zone would silently shift hours and days. These helpers
work on epoch seconds instead, which keeps the result the same in any session
and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, floored (10:00:00.9 gives 10:00:00)."""
    return F.unix_seconds(_col(ts))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0-23, in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour containing ``ts``."""
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def utc_week_start(ts: str | Column) -> Column:
    """Monday 00:00 UTC of the week containing ``ts`` (1970-01-01 was a Thursday)."""
    day = utc_unix_day(ts).cast("long")
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    return F.timestamp_seconds(monday * F.lit(SECONDS_PER_DAY))


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """``year, month, day, hour`` of ``ts`` in UTC; all null when ``ts`` is null."""
    d = utc_date(ts)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour(ts),
    }


def minutes_between_whole_seconds(end: str | Column, start: str | Column) -> Column:
    """(end - start) in fractional minutes, each instant floored to the second first.

    10:00:00.9 to 10:01:00.1 gives 1.0; negative spans stay negative; null in, null out.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def minutes_between(end: str | Column, start: str | Column) -> Column:
    """(end - start) in fractional minutes, exact to the microsecond."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000.0)
