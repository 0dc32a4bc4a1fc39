"""Delivery performance: deployments, lead times, failures and restores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.dates import hours_between, week_start
from metricforge.operators.latest import latest_per_key
from metricforge.operators.joins import null_safe_join
from metricforge.operators.quantiles import exact_median, group_quantiles
from metricforge.sources.catalog import read_source

LEAD_QUANTILES = (0.5, 0.9, 0.99)


def weekly_deployments(deployments: DataFrame, failed_col: str = "failed_share") -> DataFrame:
    """Per service and week of deployment: count, median commit-to-deploy
    hours (negative clock skew kept) and the failed share of deployments
    with a known outcome."""
    lead = hours_between(F.col("committed_at"), F.col("deployed_at"))
    failed = F.col("failed")
    weekly = deployments.withColumn("week_start", week_start(F.col("deployed_at")))
    counts = (weekly.groupBy("service", "week_start")
              .agg(F.count(F.lit(1)).alias("deployments"),
                   F.try_divide(F.count_if(failed), F.count(failed)).alias(failed_col)))
    medians = exact_median(weekly, ["service", "week_start"], lead, "median_lead_hours")
    return (null_safe_join(counts, medians, ["service", "week_start"], "left")
            .select("service", "week_start", "deployments", "median_lead_hours", failed_col))


def resolved_incidents(incidents: DataFrame) -> DataFrame:
    """Current state of each incident, resolved ones only, with restore
    hours and the week it opened."""
    cur = latest_per_key(incidents, "incident_id", "_loaded_at").where(F.col("resolved_at").isNotNull())
    return (cur.withColumn("restore_hours", hours_between(F.col("opened_at"), F.col("resolved_at")))
            .withColumn("week_start", week_start(F.col("opened_at"))))


def weekly_restores(incidents: DataFrame) -> DataFrame:
    """Resolved incidents per service and opening week, with mean restore hours."""
    return (resolved_incidents(incidents).groupBy("service", "week_start")
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg("restore_hours").alias("mttr_hours")))


def incident_mttr_trend(incidents: DataFrame, periods: int = 2) -> DataFrame:
    """Weekly mean time to restore per service; ``rising`` after
    ``periods`` consecutive rises over the service's previous weeks with
    resolved incidents."""
    weekly = weekly_restores(incidents)
    w = Window.partitionBy("service").orderBy("week_start")
    m = F.col("mttr_hours")
    rising = F.lit(True)
    for k in range(periods):
        cur = m if k == 0 else F.lag(m, k).over(w)
        rising = rising & (cur > F.lag(m, k + 1).over(w))
    return weekly.withColumn("rising", F.coalesce(rising, F.lit(False)))


def dora_metrics(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per service and week with deployments or resolved incidents:
    deployment count, median lead time, change failure rate, incidents
    resolved and mean time to restore."""
    dep = weekly_deployments(deployments, "change_failure_rate")
    inc = weekly_restores(incidents).withColumnRenamed("incidents", "incidents_resolved")
    j = dep.join(inc, ["service", "week_start"], "full")
    return j.select("service", "week_start",
                    F.coalesce(F.col("deployments"), F.lit(0)).alias("deployments"),
                    "median_lead_hours", "change_failure_rate",
                    F.coalesce(F.col("incidents_resolved"), F.lit(0)).alias("incidents_resolved"),
                    "mttr_hours")


def lead_time_quantiles(deployments: DataFrame, quantiles=LEAD_QUANTILES,
                        rank_error: float = 0.01) -> DataFrame:
    """Approximate lead-time quantiles per service within ``rank_error``."""
    lead = hours_between(F.col("committed_at"), F.col("deployed_at"))
    return group_quantiles(deployments, ["service"], lead, quantiles, "deployments",
                           "lead_hours", rank_error)


def delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly deployments, median lead time and failed share per service."""
    return weekly_deployments(read_source(spark, "deployments", source_dir))


def incident_mttr_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean time to restore per service with the rising flag."""
    return incident_mttr_trend(read_source(spark, "incidents", source_dir))


def dora_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly delivery metrics per service: frequency, lead time, failure rate, restore time."""
    return dora_metrics(read_source(spark, "deployments", source_dir),
                        read_source(spark, "incidents", source_dir))


def approx_lead_time_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lead-time quantiles (median, p90, p99) per service."""
    return lead_time_quantiles(read_source(spark, "deployments", source_dir))
