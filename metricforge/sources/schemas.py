"""Declared schemas of the landed source tables.

Sources are read with these schemas rather than inferred ones, so a changed
upstream type fails at the scan instead of silently changing results.
All columns are nullable: data tests must be able to see bad rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("date_of_birth", DateType()),
    ("first_order_date", DateType()),
    ("customer_tier", StringType()),
    ("_loaded_at", TimestampType()),
)

RAW_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("amount", MONEY),
    ("payment_method", StringType()),
    ("country", StringType()),
    ("_loaded_at", TimestampType()),
)

RAW_PAYMENTS = _schema(
    ("payment_id", StringType()),
    ("order_id", StringType()),
    ("payment_date", DateType()),
    ("amount", MONEY),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
    ("currency", StringType()),
    ("_loaded_at", TimestampType()),
)

STATS_QC_CHECKS = _schema(
    ("t_cntl_typ", StringType()),
    ("t_cntl_grp", StringType()),
    ("t_db", StringType()),
    ("t_schema", StringType()),
    ("t_table_view_name", StringType()),
    ("t_date_field", StringType()),
    ("t_metric_column", StringType()),
    ("t_group_1", StringType()),
    ("t_group_2", StringType()),
    ("t_group_3", StringType()),
    ("t_where_clause", StringType()),
    ("i_sample_size", IntegerType()),
    ("i_fail_above_th", DoubleType()),
    ("i_warn_above_th", DoubleType()),
    ("i_fail_below_th", DoubleType()),
    ("i_warn_below_th", DoubleType()),
    ("i_id", LongType()),
    ("active_check", StringType()),
)

TEAM_MEMBERS = _schema(
    ("team_id", StringType()),
    ("team_name", StringType()),
    ("developer_id", StringType()),
    ("developer_name", StringType()),
    ("developer_email", StringType()),
    ("start_date", DateType()),
    ("is_active", BooleanType()),
)

GIT_COMMITS = _schema(
    ("commit_id", StringType()),
    ("author_id", StringType()),
    ("author_email", StringType()),
    ("is_merge_commit", BooleanType()),
    ("committed_at", TimestampType()),
    ("message", StringType()),
    ("_loaded_at", TimestampType()),
)

FILE_CHANGES = _schema(
    ("commit_id", StringType()),
    ("file_path", StringType()),
    ("file_type", StringType()),
    ("lines_added", LongType()),
    ("lines_deleted", LongType()),
    ("_loaded_at", TimestampType()),
)

PULL_REQUESTS = _schema(
    ("pull_request_id", StringType()),
    ("author_id", StringType()),
    ("title", StringType()),
    ("state", StringType()),
    ("opened_at", TimestampType()),
    ("merged_at", TimestampType()),
    ("closed_at", TimestampType()),
    ("review_cycle_time", DoubleType()),
    ("_loaded_at", TimestampType()),
)

DEPLOYMENTS = _schema(
    ("deployment_id", LongType()),
    ("service", StringType()),
    ("environment", StringType()),
    ("commit_id", StringType()),
    ("committed_at", TimestampType()),
    ("deployed_at", TimestampType()),
    ("failed", BooleanType()),
    ("_loaded_at", TimestampType()),
)

INCIDENTS = _schema(
    ("incident_id", LongType()),
    ("service", StringType()),
    ("severity", StringType()),
    ("deployment_id", LongType()),
    ("opened_at", TimestampType()),
    ("resolved_at", TimestampType()),
    ("summary", StringType()),
    ("_loaded_at", TimestampType()),
)

DAILY_METRICS = _schema(
    ("metric_date", DateType()),
    ("team_id", StringType()),
    ("service", StringType()),
    ("build_minutes", DoubleType()),
    ("failed_builds", LongType()),
    ("_loaded_at", TimestampType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
    "stats_qc_checks": STATS_QC_CHECKS,
    "team_members": TEAM_MEMBERS,
    "git_commits": GIT_COMMITS,
    "file_changes": FILE_CHANGES,
    "pull_requests": PULL_REQUESTS,
    "deployments": DEPLOYMENTS,
    "incidents": INCIDENTS,
    "daily_metrics": DAILY_METRICS,
}
