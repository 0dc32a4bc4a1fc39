"""Trailing calendar-day window statistics over a daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_stats(daily: DataFrame, groups: Sequence[str], date: str, value: str,
                   days: int, prefix: str = "rolling_") -> DataFrame:
    """Adds, for each row, statistics of ``value`` over the same group's rows
    dated ``date - (days - 1)`` through ``date`` (calendar days; absent days
    are absent, not zero): ``<prefix>sum``, ``days_in_window`` (rows with a
    non-NULL value), ``<prefix>mean`` and ``<prefix>stddev`` (sample, NULL
    below two days).

    ``daily`` holds one row per group and day, so each window partition is
    one group's days: bounded by the time span, not by the data volume.
    """
    w = (Window.partitionBy(*groups).orderBy(F.unix_date(F.col(date)))
         .rangeBetween(-(days - 1), 0))
    v = F.col(value)
    total = F.sum(v).over(w)
    n = F.count(v).over(w).cast("int")
    return (daily.withColumn(f"{prefix}sum", total)
            .withColumn("days_in_window", n)
            .withColumn(f"{prefix}mean",
                        F.when(n > 0, F.col(f"{prefix}sum").cast("double") / n))
            .withColumn(f"{prefix}stddev", F.stddev_samp(v.cast("double")).over(w)))
