"""Run parameters of the scheduled jobs.

Results depend on the run's date (ages, tenure, freshness, latest-day scores).
It is taken from the setting METRICFORGE_AS_OF (a date, which the command
line's ``--as-of`` sets) when this module is first imported; without it, jobs
repeat the nightly run of 1 July 2024. Library functions take dates as keyword
arguments and default to the wall clock.
"""

from __future__ import annotations

import datetime as dt
import os

UTC = dt.timezone.utc

# Nightly build: business date and the run's timestamp.
AS_OF = dt.date.fromisoformat(os.environ.get("METRICFORGE_AS_OF", "2024-07-01"))
NOW = dt.datetime.combine(AS_OF, dt.time(6), tzinfo=UTC)
# Latest complete day of the daily feeds, scored by the anomaly jobs.
METRICS_AS_OF = AS_OF - dt.timedelta(days=1)
# Backfill month: that of the latest complete day.
BACKFILL_FIRST, BACKFILL_LAST = METRICS_AS_OF.replace(day=1), METRICS_AS_OF
# Cutoff of the previous incremental run (loads before it are already merged).
PREVIOUS_CUTOFF = dt.datetime.combine(BACKFILL_FIRST, dt.time(), tzinfo=UTC)

# The first monthly run on record: a month after the shop opened.
FIRST_MONTHLY_RUN = dt.date(2021, 5, 1)


def year_before(last: dt.date) -> dt.date:
    """The first day of the twelve months that end with ``last``."""
    after = last + dt.timedelta(days=1)
    return after.replace(year=after.year - 1) if (after.month, after.day) != (2, 29) else dt.date(after.year - 1, 3, 1)


def now_or_clock(now: dt.datetime | None) -> dt.datetime:
    """The given run time, or the current UTC time."""
    return now if now is not None else dt.datetime.now(tz=UTC)


def today_or_clock(as_of: dt.date | None) -> dt.date:
    """The given business date, or today's UTC date."""
    return as_of if as_of is not None else dt.datetime.now(tz=UTC).date()
