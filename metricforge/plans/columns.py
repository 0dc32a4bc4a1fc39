"""Monitoring of landed tables by load date: rows and NULLs of every column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.operators.anomalies import zscore
from metricforge.sources.catalog import read_source

MONITORED = ("raw_customers", "raw_orders", "raw_payments", "git_commits", "file_changes", "pull_requests", "deployments",
             "incidents", "daily_metrics")
#: A z-score this close to the limit counts as the limit itself.
ROUNDING = 1e-9


def load_profile(table: DataFrame, name: str, loaded_at: str = "_loaded_at") -> DataFrame:
    """Per load date of a table: its rows (``row_count``) and every column's share of
    NULLs (``null_share``), one row each, from one pass over the table. NaN and empty
    text are values."""
    columns = [c for c in table.columns if c != loaded_at]
    rows = F.count(F.lit(1))
    per_day = (table.where(F.col(loaded_at).isNotNull()).groupBy(F.to_date(loaded_at).alias("load_date"))
               .agg(rows.cast("double").alias("__rows"), *[(F.count_if(F.col(f"`{c}`").isNull()) / rows).alias(f"__{i}") for i, c in enumerate(columns)]))
    one = [F.struct(F.lit("row_count").alias("metric_name"), F.lit(None).cast("string").alias("column_name"), F.col("__rows").alias("metric_value"))]
    shares = [F.struct(F.lit("null_share").alias("metric_name"), F.lit(c).alias("column_name"), F.col(f"__{i}").alias("metric_value"))
              for i, c in enumerate(columns)]
    return per_day.select(F.lit(name).alias("table_name"), "load_date", F.explode(F.array(*one, *shares)).alias("m")).select(
        "table_name", "m.metric_name", "m.column_name", "load_date", "m.metric_value")


def monitor_columns(tables: Mapping[str, DataFrame], lookback_days: int = 28, z_threshold: float = 3.0) -> DataFrame:
    """Every load date's profile against the same figure on the ``lookback_days``
    calendar days before it.

    A figure that never changed has deviation 0 and no z-score; any other value is then
    an anomaly, such as the first NULL of a column. Windows only see one row a day.
    """
    profile = reduce(DataFrame.unionByName, [load_profile(t, name) for name, t in tables.items()])
    w = (Window.partitionBy("table_name", "metric_name", "column_name").orderBy(F.unix_date("load_date"))
         .rangeBetween(-lookback_days, -1))
    value, low = F.col("metric_value"), F.min("metric_value").over(w)
    flat = low == F.max("metric_value").over(w)
    scored = profile.select(
        "*", F.when(flat, low).otherwise(F.avg(value).over(w)).alias("mean_val"),
        F.when(F.count(value).over(w) > 1, F.when(flat, 0.0).otherwise(F.stddev_samp(value).over(w))).alias("stddev_val"))
    scored = scored.withColumn("z_score", zscore(value, F.col("mean_val"), F.col("stddev_val")))
    odd = (F.abs("z_score") > z_threshold + ROUNDING) | ((F.col("stddev_val") == 0) & (value != F.col("mean_val")))
    return scored.withColumn("is_anomaly", F.coalesce(odd, F.lit(False)))


def source_column_monitor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row volume and NULL shares of all landed tables by load date, with alerts."""
    return monitor_columns({t: read_source(spark, t, source_dir) for t in MONITORED})
