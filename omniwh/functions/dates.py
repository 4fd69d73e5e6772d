"""Calendar helpers that cut days in UTC whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime or ISO text and return a date."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def utc_timestamp(value) -> dt.datetime | None:
    """Accept a datetime or ISO text and return an aware UTC datetime."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        stamp = value
    elif isinstance(value, dt.date):
        stamp = dt.datetime(value.year, value.month, value.day)
    else:
        stamp = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)


def utc_midnight(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_range(ts: Column | str, start, end) -> Column:
    """Rows whose UTC day lies in [start, end], written as a timestamp range.

    A plain comparison against timestamp literals reaches the Parquet reader as
    a pushed filter, so row groups outside the range are skipped.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = utc_midnight(start)
    hi = utc_midnight(as_date(end) + dt.timedelta(days=1))
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def sunday_week(day: Column) -> Column:
    """Week of year counted from Sunday, 0-53 (the C library's %U)."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")
