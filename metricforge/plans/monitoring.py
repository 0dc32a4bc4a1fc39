"""Build-metric monitoring: anomaly scores, backfills, rolling trends and a
lookback recompute of stored daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.operators.anomalies import (
    backfill_scores, detect_anomalies, flag_anomalies, metric_baselines, nan_to_null, score_rows,
)
from metricforge.operators.rolling import trailing_stats
from metricforge.plans import runs
from metricforge.sources.catalog import read_source

GROUPS = ["team_id", "service"]
SCORE_COLUMNS = ["metric_date", "mean_val", "stddev_val", "z_score"]


def metric_zscores(metrics: DataFrame, metric: str = "build_minutes", *, as_of=None,
                   lookback_days: int = 28, z_threshold: float = 3.0) -> DataFrame:
    """Every row of the day scored against its group's baseline, with the
    anomaly flag, anomalous or not."""
    scored = score_rows(metrics, metric, GROUPS, lookback_days, "metric_date",
                        runs.today_or_clock(as_of))
    cols = [*GROUPS, "metric_date", metric, "mean_val", "stddev_val", "z_score"]
    return flag_anomalies(scored.select(*cols), metric, z_threshold, only_anomalies=False)


def anomaly_backfill(metrics: DataFrame, first_day, last_day, metric: str = "build_minutes",
                     lookback_days: int = 28, z_threshold: float = 3.0) -> DataFrame:
    """Anomalies of every day in the range, each day scored only against
    the ``lookback_days`` before it."""
    scored = backfill_scores(metrics, metric, GROUPS, "metric_date", first_day, last_day,
                             lookback_days)
    cols = [*GROUPS, "metric_date", metric, "mean_val", "stddev_val", "z_score"]
    return flag_anomalies(scored.select(*cols), metric, z_threshold)


def daily_team_minutes(metrics: DataFrame) -> DataFrame:
    """Sum of build minutes per team and day (NaN and NULL skipped)."""
    return (metrics.groupBy("team_id", "metric_date")
            .agg(F.sum(nan_to_null(F.col("build_minutes"))).alias("daily_value")))


def rolling_metric_trend(metrics: DataFrame, days: int = 7) -> DataFrame:
    """Daily team build minutes with trailing ``days``-day statistics."""
    t = trailing_stats(daily_team_minutes(metrics), ["team_id"], "metric_date", "daily_value", days)
    return t.select("team_id", "metric_date", "daily_value", "rolling_sum", "days_in_window",
                    "rolling_mean", "rolling_stddev")


def daily_team_totals(metrics: DataFrame) -> DataFrame:
    """Per team and day: total build minutes and failed builds."""
    return (metrics.groupBy("team_id", "metric_date")
            .agg(F.sum(nan_to_null(F.col("build_minutes"))).alias("total_minutes"),
                 F.sum("failed_builds").alias("failed")))


def recompute_lookback(stored: DataFrame, source: DataFrame, metric_fn, *, as_of=None,
                       days: int = 90, date: str = "metric_date") -> DataFrame:
    """Stored results dated before ``as_of - days`` kept as they are, plus
    ``metric_fn`` recomputed over the source for the lookback; a recent
    stored date without source rows disappears."""
    start = runs.today_or_clock(as_of) - dt.timedelta(days=days)
    keep = stored.where(F.col(date) < F.lit(start))
    fresh = metric_fn(source.where(F.col(date) >= F.lit(start)))
    return keep.unionByName(fresh.select(*stored.columns))


def metric_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build-time anomalies of the latest day per team and service."""
    return detect_anomalies(read_source(spark, "daily_metrics", source_dir), "build_minutes",
                            GROUPS, 28, 3.0, "metric_date", runs.METRICS_AS_OF)


def metric_anomalies_global_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed-build anomalies of the latest day against one global baseline."""
    return detect_anomalies(read_source(spark, "daily_metrics", source_dir), "failed_builds",
                            (), 28, 3.0, "metric_date", runs.METRICS_AS_OF)


def metric_zscores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every build-time row of the latest day with its z-score and flag."""
    return metric_zscores(read_source(spark, "daily_metrics", source_dir), as_of=runs.METRICS_AS_OF)


def anomaly_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill June: every scored row is stored in one partition per day
    (so a rerun of a day replaces that whole day, even when it no longer has
    anomalies) and the stored anomalies of the range are returned."""
    from metricforge.session import table_path
    from metricforge.sources.files import replace_partitions

    metrics = read_source(spark, "daily_metrics", source_dir)
    scored = backfill_scores(metrics, "build_minutes", GROUPS, "metric_date",
                             runs.BACKFILL_FIRST, runs.BACKFILL_LAST)
    cols = [*GROUPS, "metric_date", "build_minutes", "mean_val", "stddev_val", "z_score"]
    flagged = flag_anomalies(scored.select(*cols), "build_minutes", 3.0, only_anomalies=False)
    path = table_path(spark, "build_minute_scores", source_dir)
    replace_partitions(flagged, path, ["metric_date"])
    stored = spark.read.parquet(path).select(*flagged.columns)
    return stored.where(F.col("metric_date").between(F.lit(runs.BACKFILL_FIRST),
                                                     F.lit(runs.BACKFILL_LAST))
                        & F.col("is_anomaly"))


def rolling_metric_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily team build minutes with trailing seven-day statistics."""
    return rolling_metric_trend(read_source(spark, "daily_metrics", source_dir))


def refresh_daily_totals(spark: SparkSession, source: DataFrame, path: str, *, as_of=None,
                         days: int = 90) -> DataFrame:
    """Monthly recalculation of the stored daily team totals at ``path``
    (stored in ``metric_month`` folders).

    Only the months that the ``days`` lookback touches are rewritten: their
    rows dated before the lookback are carried over as stored, the rest is
    recomputed from ``source``, so a recent date that lost its source rows
    disappears. Older months are not read or written.
    """
    from metricforge.session import ensure_checkpoint_dir
    from metricforge.sources.files import replace_partitions

    start = runs.today_or_clock(as_of) - dt.timedelta(days=days)
    first_month = start.replace(day=1)
    stored = spark.read.parquet(path).where(F.col("metric_month") >= F.lit(first_month))
    cols = ["team_id", "metric_date", "total_minutes", "failed"]
    out = recompute_lookback(stored.select(*cols), source, daily_team_totals, as_of=as_of,
                             days=days)
    ensure_checkpoint_dir(spark)
    frozen = out.withColumn("metric_month", F.trunc("metric_date", "month")).checkpoint(eager=True)
    replace_partitions(frozen, path, ["metric_month"])
    return spark.read.parquet(path).select(*cols)


def store_daily_totals(totals: DataFrame, path: str) -> None:
    """Store daily team totals in ``metric_month`` folders."""
    (totals.withColumn("metric_month", F.trunc("metric_date", "month"))
     .write.mode("overwrite").partitionBy("metric_month").parquet(path))


def metric_baselines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, deviation, least and greatest build time behind the anomaly alerts."""
    return metric_baselines(read_source(spark, "daily_metrics", source_dir), "build_minutes", GROUPS, as_of=runs.METRICS_AS_OF)
