"""Running totals over a calendar, from changes instead of exploded intervals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(changes: DataFrame, groups: Sequence[str], day: str, values: Sequence[str],
                   first: dt.date, last: dt.date) -> DataFrame:
    """For every group of ``changes`` and day from ``first`` to ``last``: the sums
    of ``values`` over the group's changes up to and including that day.

    An interval is two changes: plus one where it begins, minus one where it has
    ended. Changes are summed per group and day first, so the running sum sees at
    most one row a day, however many intervals there are. Changes before ``first``
    count from there on, later ones than ``last`` don't.
    """
    groups = list(groups)
    daily = (changes.where(F.col(day) <= F.lit(last))
             .groupBy(*groups, F.greatest(F.col(day), F.lit(first)).alias(day))
             .agg(*[F.sum(v).alias(v) for v in values]))
    calendar = daily.select(*groups).distinct().withColumn(
        day, F.explode(F.sequence(F.lit(first), F.lit(last))))
    zeros = calendar.select(*groups, day, *[F.lit(0).cast(daily.schema[v].dataType).alias(v) for v in values])
    every = daily.unionByName(zeros).groupBy(*groups, day).agg(*[F.sum(v).alias(v) for v in values])
    w = Window.partitionBy(*groups).orderBy(day)
    return every.select(*groups, day, *[F.sum(v).over(w).alias(v) for v in values])
