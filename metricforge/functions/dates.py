"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | Column


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def calendar_age(date: Column, unit: str = "year", as_of: DateLike | None = None) -> Column:
    """Calendar boundaries crossed from ``date`` to ``as_of`` (default today).

    Years and months count boundaries, not completed periods: 2020-12-31 to
    2021-01-01 is one year, one month and one day. Later dates give negative
    values; NULL stays NULL. Result is an int.
    """
    end = F.current_date() if as_of is None else _date(as_of)
    years = F.year(end) - F.year(date)
    if unit == "year":
        out = years
    elif unit == "month":
        out = years * 12 + F.month(end) - F.month(date)
    elif unit == "day":
        out = F.datediff(end, date)
    else:
        raise ValueError(f"unit must be year, month or day, not {unit!r}")
    return out.cast("int")


def fiscal_quarter(date: Column) -> Column:
    """``Qn-YYYY`` for a fiscal year that starts on 1 April and is named by
    its start year: 2024-03-31 is ``Q4-2023``, 2024-04-01 ``Q1-2024``.
    NULL stays NULL (``concat`` propagates it)."""
    shifted = F.add_months(date, -3)
    return F.concat(F.lit("Q"), F.quarter(shifted), F.lit("-"), F.year(shifted))


def week_start(value: Column) -> Column:
    """The Monday on or before the (session time zone, UTC) date of a
    timestamp or date."""
    return F.to_date(F.date_trunc("week", value))


def month_start(value: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(value, "month")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(3_600_000_000.0)


def as_date(value: DateLike) -> dt.date:
    """Parse a date argument given as text or date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Parse a timestamp argument as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(str(value).replace(" UTC", "").replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def audit_stamp(df, name: str = "loaded_at", now=None):
    """Stamp every row with one run time (the same instant on every row,
    unlike a per-row clock)."""
    import datetime as _dt

    ts = now if now is not None else _dt.datetime.now(tz=_dt.timezone.utc)
    return df.withColumn(name, F.lit(ts).cast("timestamp"))
