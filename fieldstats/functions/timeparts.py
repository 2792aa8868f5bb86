"""UTC calendar arithmetic that does not depend on the session time zone.

Dates are taken from the instant's microseconds since the epoch, so a job
gives the same calendar dates whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_ending_sunday(d: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding date ``d``."""
    # 1970-01-01 was a Thursday: (unix_date + 3) mod 7 is 0 on Mondays.
    weekday = F.pmod(F.unix_date(d) + F.lit(3), F.lit(7))
    return F.date_add(d, (F.lit(6) - weekday).cast("int"))


def period_end(ts: Column, period: str) -> Column:
    """Label of the period holding ``ts``: D its date, W its Sunday, M month end."""
    d = utc_date(ts)
    if period == "D":
        return d
    if period == "W":
        return week_ending_sunday(d)
    if period == "M":
        return F.last_day(d)
    raise ValueError(f"period must be D, W or M, not {period!r}")


def month_start(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_midnight(day: dt.date) -> dt.datetime:
    """00:00 UTC of ``day`` as an aware datetime (a time-zone-free literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
