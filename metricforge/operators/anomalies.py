"""Z-score anomaly scoring against a trailing baseline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.functions.dates import as_date


def nan_to_null(c: Column) -> Column:
    """NaN is treated as a missing value (Spark orders NaN above every
    number, so it would otherwise read as an extreme score)."""
    return F.when(~F.isnan(c), c)


def _clean(df: DataFrame, metric: str) -> DataFrame:
    dtype = dict(df.dtypes)[metric]
    if dtype in ("double", "float"):
        return df.withColumn(metric, nan_to_null(F.col(metric)))
    return df


def day_moments(df: DataFrame, keys: Sequence[str | Column], value: str) -> DataFrame:
    """Per key (a group and a day): ``part``, the count, mean and sum of squared
    distances from the mean of ``value``, NULLs skipped, and its least and greatest
    value ``low`` and ``high``."""
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(F.struct(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                          (F.var_pop(v) * F.count(v)).alias("ss")).alias("part"),
                                 F.min(v).alias("low"), F.max(v).alias("high"))


def baseline_stats(days: DataFrame, groups: Sequence[str], mean_col: str = "mean_val",
                   stddev_col: str = "stddev_val", extra: Sequence[Column] = ()) -> DataFrame:
    """Per group of the ``part`` values of :func:`day_moments`: count ``__n``,
    mean and sample deviation (NULL below two values), plus ``extra`` aggregates.

    A group has one part a day, so its parts fit an array, over which the
    deviation is computed in two passes: the mean first, then the squared
    distances from it. Data whose deviations are exactly representable (counts,
    cents, flat series) get an exact deviation, so a z-score at a limit compares
    as it should, in whatever order the parts arrive.
    """
    zero, n, mean = F.lit(0.0), F.col("__n"), F.col(mean_col)
    parts = F.array_sort(F.collect_list(F.when(F.col("part.n") > 0, F.col("part"))))
    out = days.groupBy(*groups).agg(parts.alias("__parts"), F.coalesce(F.sum("part.n"), F.lit(0)).alias("__n"), *extra)
    total = F.aggregate("__parts", zero, lambda t, p: t + p["n"] * p["mean"])
    out = out.withColumn(mean_col, F.when(n > 0, total / n))
    squares = F.aggregate("__parts", zero, lambda t, p: t + p["ss"] + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
    return out.withColumn(stddev_col, F.when(n >= 2, F.sqrt(squares / (n - 1)))).drop("__parts")


def metric_baselines(df: DataFrame, metric: str, groups: Sequence[str], lookback_days: int = 28,
                     date: str = "metric_date", as_of=None) -> DataFrame:
    """The baseline that :func:`score_rows` holds a day's rows against, one row per
    group: ``mean_val``, ``stddev_val``, ``min_val`` and ``max_val``, all NULL
    without a value. Equal values have deviation 0."""
    start = (as_date(as_of) if as_of is not None else dt.date.today()) - dt.timedelta(days=lookback_days)
    d = F.to_date(F.col(date))
    days = day_moments(_clean(df, metric).where(d >= F.lit(start)), [*groups, d.alias("__day")], metric)
    stats = baseline_stats(days, groups, extra=[F.min("low").alias("min_val"), F.max("high").alias("max_val")])
    flat = (F.col("__n") >= 2) & (F.col("min_val") == F.col("max_val"))
    return stats.select(*groups, "mean_val", F.when(flat, 0.0).otherwise(F.col("stddev_val")).alias("stddev_val"), "min_val", "max_val")


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """``(value - mean) / stddev``; NULL when the deviation is 0 or NULL."""
    return F.when(stddev != 0, (value.cast("double") - mean) / stddev)


def score_rows(df: DataFrame, metric: str, groups: Sequence[str] = (), lookback_days: int = 28,
               date: str = "metric_date", as_of=None, exclude_current: bool = False) -> DataFrame:
    """Rows dated ``as_of`` with their group's baseline (``mean_val``,
    ``stddev_val``: mean and sample deviation of ``metric`` over rows dated
    ``as_of - lookback_days`` or later) and ``z_score``.

    The baseline has no upper bound unless ``exclude_current``, which also
    stops it at the day before ``as_of`` (for backfills). Groups join by
    plain equality, so NULL groups drop out; without groups one global
    baseline applies.
    """
    day = as_date(as_of) if as_of is not None else dt.date.today()
    start = day - dt.timedelta(days=lookback_days)
    df = _clean(df, metric)
    d = F.to_date(F.col(date))
    window = d >= F.lit(start)
    if exclude_current:
        window = window & (d < F.lit(day))
    base = day_moments(df.where(window), [*groups, d.alias("__day")], metric)
    m = F.col(metric)
    current = df.where(d == F.lit(day))
    groups = list(groups)
    if groups:
        stats = baseline_stats(base, groups).drop("__n")
        scored = current.join(stats, groups, "inner")
    else:
        stats = baseline_stats(base, ()).select(F.struct("mean_val", "stddev_val")).scalar()
        scored = current.withColumn("__stats", stats).select(*df.columns, "__stats.*")
    return scored.withColumn("z_score", zscore(m, F.col("mean_val"), F.col("stddev_val")))


def flag_anomalies(scored: DataFrame, metric: str, threshold: float = 3.0,
                   only_anomalies: bool = True) -> DataFrame:
    """Adds ``is_anomaly`` (``|z| > threshold``, false for NULL z) and
    ``metric_name``; keeps only anomalies unless told otherwise."""
    flag = F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False))
    out = scored.withColumn("is_anomaly", flag).withColumn("metric_name", F.lit(metric))
    return out.where("is_anomaly") if only_anomalies else out


def detect_anomalies(df: DataFrame, metric: str, groups: Sequence[str] = (),
                     lookback_days: int = 28, z_threshold: float = 3.0,
                     date: str = "metric_date", as_of=None,
                     exclude_current: bool = False) -> DataFrame:
    """The day's rows whose absolute z-score is strictly above the threshold:
    groups, date, metric, ``mean_val``, ``stddev_val``, ``z_score``,
    ``is_anomaly`` and ``metric_name``."""
    scored = score_rows(df, metric, groups, lookback_days, date, as_of, exclude_current)
    cols = [*groups, date, metric, "mean_val", "stddev_val", "z_score"]
    return flag_anomalies(scored.select(*cols), metric, z_threshold)


def backfill_scores(df: DataFrame, metric: str, groups: Sequence[str], date: str,
                    first_day, last_day, lookback_days: int = 28) -> DataFrame:
    """Scores for every day ``d`` from ``first_day`` to ``last_day`` against
    the group's rows dated ``d - lookback_days`` through ``d - 1``.

    The rows are first reduced to one per group and day. Only these feed the
    baselines of the (at most ``lookback_days``) days after them: each is
    exploded into those run days and combined per run day and group.
    """
    first, last = as_date(first_day), as_date(last_day)
    df = _clean(df, metric)
    d = F.to_date(F.col(date))
    hist = df.where((d >= F.lit(first - dt.timedelta(days=lookback_days))) & (d < F.lit(last)))
    day = F.col("__day")
    run_day = F.explode(F.sequence(F.greatest(F.date_add(day, 1), F.lit(first)),
                                   F.least(F.date_add(day, lookback_days), F.lit(last))))
    m = F.col(metric)
    days = day_moments(hist, [*groups, d.alias("__day")], metric)
    stats = baseline_stats(days.select(*groups, "part", run_day.alias("__run")), ["__run", *groups]).drop("__n")
    current = df.where((d >= F.lit(first)) & (d <= F.lit(last))).withColumn("__run", d)
    scored = current.join(stats, ["__run", *groups], "inner").drop("__run")
    return scored.withColumn("z_score", zscore(m, F.col("mean_val"), F.col("stddev_val")))
