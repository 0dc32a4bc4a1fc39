"""Reports over the statistical checks: which groups changed, appeared or went
missing, and how a check's status moved from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.plans.qc import GROUPS, load_checks, planned_values, qc_catalog, statistical_qc_backfill_job
from metricforge.sources.catalog import Catalog, read_source

CHANGES = ("i_id long, qc_group1 string, qc_group2 string, qc_group3 string, reporting_date date, presence string, "
           "current_value double, historical_avg double, pct_change double, last_seen date")
STATUSES = ("WARN", "FAIL", "LARGEVAR", "NO_DATA")


def group_changes(checks: DataFrame, catalog: Catalog) -> DataFrame:
    """Every group of every check with a value on the table's latest date or in the
    history before it: the latest value against the mean of its history.

    ``presence`` is ``both``, ``new`` (no history) or ``missing`` (nothing on the
    latest date, which counts as 0). One aggregate sees both sides of each group,
    NULL groups included, so none is lost as in a join of the two.
    """
    cfg = load_checks(checks)
    daily, plan = planned_values(catalog, cfg) if cfg else (None, None)
    if daily is None:
        return catalog.spark.createDataFrame([], CHANGES)
    is_now, value = F.col("metric_date") == F.col("reporting_date"), F.col("daily_value")
    now, before = F.count_if(is_now), F.count_if(~is_now)
    groups = (daily.join(F.broadcast(plan), "i_id").groupBy("i_id", *GROUPS, "reporting_date")
              .agg(F.when(before == 0, "new").when(now == 0, "missing").otherwise("both").alias("presence"),
                   F.when(now == 0, F.lit(0.0)).otherwise(F.max(F.when(is_now, value))).alias("current_value"),
                   F.avg(F.when(~is_now, value)).alias("historical_avg"), F.max("metric_date").alias("last_seen")))
    mean = F.col("historical_avg")
    return groups.select("i_id", *GROUPS, "reporting_date", "presence", "current_value", mean,
                         F.when(mean != 0, F.col("current_value") / mean - 1).alias("pct_change"), "last_seen")


def status_history(results: DataFrame) -> DataFrame:
    """Per check and group: its run dates in order with their statuses, and the
    first run date of each status other than PASS. A group has one row a run, so
    the lists are as long as the backfill."""
    runs = F.array_sort(F.collect_list(F.struct("run_date", "qc_status")))
    firsts = [F.min(F.when(F.col("qc_status") == s, F.col("run_date"))).alias(f"first_{s.lower()}") for s in STATUSES]
    return (results.groupBy("i_id", *GROUPS).agg(runs.alias("runs"), *firsts)
            .select("i_id", *GROUPS, F.col("runs.run_date").alias("run_dates"), F.col("runs.qc_status").alias("statuses"),
                    *[f"first_{s.lower()}" for s in STATUSES]))


def qc_group_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest value, historical mean and presence of every check's groups."""
    return group_changes(read_source(spark, "stats_qc_checks", source_dir), qc_catalog(spark, source_dir))


def qc_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses of every check and group over the backfilled month."""
    return status_history(statistical_qc_backfill_job(spark, source_dir))
