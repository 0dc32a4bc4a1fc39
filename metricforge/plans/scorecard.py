"""Delivery seen from the team that owns a service and from the code it ships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.functions.dates import hours_between
from metricforge.functions.engineering import top_directory
from metricforge.operators.latest import latest_per_key
from metricforge.plans.delivery import dora_metrics
from metricforge.plans.engineering import engineering_metrics_job
from metricforge.sources.catalog import read_source


def change_failure_by_directory(deployments: DataFrame, changes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per top-level folder that a deployment's commit touched: deployments, failed
    ones, failure rate, and the incidents blamed on them with their mean time to
    restore.

    Deployments and folders are many-to-many. File changes are reduced to one row
    per commit and folder, and incidents to one row per deployment, before they
    meet, so a deployment counts once in each of its folders.
    """
    touched = (changes.where(F.col("file_path").isNotNull())
               .select("commit_id", top_directory(F.col("file_path")).alias("top_directory")).distinct())
    hours = hours_between(F.col("opened_at"), F.col("resolved_at"))
    blamed = (latest_per_key(incidents, "incident_id", "_loaded_at").groupBy("deployment_id")
              .agg(F.count(F.lit(1)).alias("incidents"), F.count(hours).alias("resolved"), F.sum(hours).alias("hours")))
    shipped = (deployments.where(F.col("commit_id").isNotNull()).dropDuplicates(["deployment_id"])
               .select("deployment_id", "commit_id", "failed").join(blamed, "deployment_id", "left"))
    failed = F.col("failed")
    return (shipped.join(touched, "commit_id").groupBy("top_directory")
            .agg(F.count(F.lit(1)).alias("deployments"), F.count_if(failed).alias("failed"),
                 F.try_divide(F.count_if(failed), F.count(failed)).alias("failure_rate"),
                 F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents"),
                 F.try_divide(F.sum("hours"), F.sum("resolved")).alias("mttr_hours")))


def service_owners(metrics: DataFrame) -> DataFrame:
    """The team of each service: that of its newest daily metrics row."""
    return latest_per_key(metrics.select("service", "team_id", "metric_date"), "service", "metric_date").drop("metric_date")


def team_scorecard(developer_weeks: DataFrame, deployments: DataFrame, incidents: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per team and week: the productivity of its developers beside the delivery and
    incident recovery of its services.

    Deployments and incidents are relabelled with the owning team and measured over
    the team's services together, so medians and means are those of all its
    deployments and incidents, not of per-service figures. Services without a team
    are left out.
    """
    people = developer_weeks.groupBy("team_id", "week_start").agg(
        F.count(F.lit(1)).alias("developers"), F.sum("commits").alias("commits"), F.sum("merged_prs").alias("merged_prs"),
        F.avg("velocity").alias("avg_velocity"), F.avg("complexity").alias("avg_complexity"))
    owners = service_owners(metrics)

    def by_team(rows: DataFrame) -> DataFrame:
        return rows.join(owners, "service").withColumn("service", F.col("team_id")).drop("team_id")

    delivery = dora_metrics(by_team(deployments.dropDuplicates(["deployment_id"])), by_team(incidents)).withColumnRenamed("service", "team_id")
    counts = ("developers", "commits", "merged_prs", "deployments", "incidents_resolved")
    columns = ("developers", "commits", "merged_prs", "avg_velocity", "avg_complexity", "deployments", "median_lead_hours",
               "change_failure_rate", "incidents_resolved", "mttr_hours")
    return people.join(delivery, ["team_id", "week_start"], "full").select(
        "team_id", "week_start", *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else F.col(c) for c in columns])


def change_failure_by_directory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed deployments and incidents by the top-level folders they shipped."""
    return change_failure_by_directory(*[read_source(spark, t, source_dir) for t in ("deployments", "file_changes", "incidents")])


def team_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly productivity, delivery and recovery per team."""
    return team_scorecard(engineering_metrics_job(spark, source_dir),
                          *[read_source(spark, t, source_dir) for t in ("deployments", "incidents", "daily_metrics")])
