"""Declared data tests of the sources and models, as runnable suites.

Each suite returns one row per test: name (``type_table_column``), table,
column, failure count, severity and status (``pass`` or the severity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.functions.codes import ACCEPTED_STATUSES, ACCEPTED_TIERS
from metricforge.operators.checks import DataTest, failing_values, run_tests
from metricforge.plans import runs
from metricforge.plans.customers import VALUE_DEFAULT, VALUE_LIMITS, staged_inputs
from metricforge.sources.catalog import read_source

VALUE_SEGMENTS = tuple(label for _, label in VALUE_LIMITS) + (VALUE_DEFAULT,)

RAW_SHOP_TESTS = (
    DataTest("not_null", "raw_customers", "customer_id"),
    DataTest("unique", "raw_customers", "customer_id"),
    DataTest("not_null", "raw_customers", "email"),
    DataTest("relationships", "raw_customers", "email", severity="warn",
             parent="stage_orders", field="customer_id"),
    DataTest("not_null", "raw_orders", "order_id"),
    DataTest("unique", "raw_orders", "order_id"),
    DataTest("relationships", "raw_orders", "customer_id", parent="stage_customers",
             field="customer_id"),
    DataTest("not_null", "raw_orders", "amount"),
    DataTest("not_null", "raw_payments", "payment_id"),
    DataTest("unique", "raw_payments", "payment_id"),
    DataTest("relationships", "raw_payments", "order_id", parent="stage_orders",
             field="order_id"),
)

GIT_SOURCE_TESTS = (
    DataTest("unique", "git_commits", "commit_id"),
    DataTest("not_null", "git_commits", "commit_id"),
    DataTest("unique", "pull_requests", "pull_request_id"),
    DataTest("not_null", "pull_requests", "pull_request_id"),
    DataTest("not_null", "file_changes", "file_path"),
    DataTest("range", "file_changes", "lines_added", low=0),
    DataTest("range", "file_changes", "lines_deleted", low=0),
)

STAGING_TESTS = (
    DataTest("not_null", "stage_customers", "customer_id"),
    DataTest("unique", "stage_customers", "customer_id"),
    DataTest("accepted_values", "stage_customers", "customer_tier", values=ACCEPTED_TIERS),
    DataTest("not_null", "stage_orders", "order_id"),
    DataTest("unique", "stage_orders", "order_id"),
    DataTest("not_null", "stage_orders", "amount_usd"),
    DataTest("accepted_values", "stage_orders", "status", values=ACCEPTED_STATUSES),
)

ROLLUP_TESTS = (
    DataTest("not_null", "customer_order_rollup", "customer_id"),
    DataTest("unique", "customer_order_rollup", "customer_id"),
    DataTest("not_null", "customer_order_rollup", "total_spent_usd"),
)

MART_TESTS = (
    DataTest("not_null", "customer_value_mart", "customer_id"),
    DataTest("unique", "customer_value_mart", "customer_id"),
    DataTest("not_null", "customer_value_mart", "projected_annual_value"),
    DataTest("accepted_values", "customer_value_mart", "value_segment", values=VALUE_SEGMENTS),
)

QC_TESTS = (
    DataTest("not_null", "statistical_qc", "control_type"),
    DataTest("not_null", "statistical_qc", "control_group"),
    DataTest("not_null", "statistical_qc", "table_name"),
    DataTest("not_null", "statistical_qc", "i_id"),
    DataTest("unique", "statistical_qc", "i_id"),
    DataTest("not_null", "statistical_qc", "processed_at"),
    DataTest("not_null", "statistical_qc", "check_id"),
)


def mart_tests(mart: DataFrame) -> DataFrame:
    """The declared tests of the customer value mart."""
    return run_tests({"customer_value_mart": mart}, MART_TESTS)


def qc_tests(qc: DataFrame) -> DataFrame:
    """The declared tests of the QC result table."""
    return run_tests({"statistical_qc": qc}, QC_TESTS)


def raw_source_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared tests of the raw shop sources."""
    customers, orders = staged_inputs(spark, source_dir)
    tables = {name: read_source(spark, name, source_dir)
              for name in ("raw_customers", "raw_orders", "raw_payments")}
    tables.update(stage_customers=customers, stage_orders=orders)
    return run_tests(tables, RAW_SHOP_TESTS)


def git_source_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared tests of the git sources."""
    tables = {name: read_source(spark, name, source_dir)
              for name in ("git_commits", "pull_requests", "file_changes")}
    return run_tests(tables, GIT_SOURCE_TESTS)


def model_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared tests of the built models (staging views, rollup, mart
    and QC table), each run on the stored node right after it is built."""
    from metricforge.plans.build import full_build

    return full_build(spark, source_dir).drop("node")


def declared_test_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that fails a declared test of the sources or the built models.
    Tests without a severity of their own are errors for sources, warnings for
    models."""
    from metricforge.plans.build import built_tables

    tables = {name: read_source(spark, name, source_dir)
              for name in ("raw_customers", "raw_orders", "raw_payments", "git_commits", "pull_requests", "file_changes")}
    tables.update(built_tables(spark, source_dir))
    return (failing_values(tables, RAW_SHOP_TESTS + GIT_SOURCE_TESTS)
            .unionByName(failing_values(tables, STAGING_TESTS + ROLLUP_TESTS + MART_TESTS + QC_TESTS, severity="warn")))


def quarantine_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders tagged with the declared tests they fail, in a fixed order:
    ``missing_amount``, ``unknown_status``, ``orphan_customer``."""
    from metricforge.operators.joins import attach_by_key

    keys = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("__cnt")))
    known = customers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    flags = keys.join(known, "customer_id", "left").select(
        "customer_id", "__cnt", F.col("__known").isNull().alias("__orphan"))
    with_key = attach_by_key(orders.where(F.col("customer_id").isNotNull()), flags,
                             ["customer_id"], "__cnt", collapse_copies=True)
    without_key = orders.where(F.col("customer_id").isNull()).withColumn("__orphan", F.lit(False))
    tagged = with_key.unionByName(without_key)
    status = F.col("status")
    reasons = F.filter(F.array(
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        F.when(status.isNotNull() & ~status.isin(list(ACCEPTED_STATUSES)), F.lit("unknown_status")),
        F.when(F.col("__orphan"), F.lit("orphan_customer")),
    ), lambda r: r.isNotNull())
    return tagged.select(*orders.columns, reasons.alias("reasons"))


# ---------------------------------------------------------------------------
# Single declared tests, returning their violations
# ---------------------------------------------------------------------------

def test_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows failing the not-null test on amount."""
    from metricforge.operators.checks import check_not_null
    return check_not_null(read_source(spark, "raw_orders", source_dir), "amount")


def test_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids occurring more than once, with their counts."""
    from metricforge.operators.checks import check_unique
    return check_unique(read_source(spark, "raw_orders", source_dir), "order_id")


def test_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer tiers outside the accepted list, with their counts."""
    from metricforge.operators.checks import check_accepted_values
    return check_accepted_values(read_source(spark, "raw_customers", source_dir), "customer_tier",
                                 ACCEPTED_TIERS)


def test_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose customer id matches no customer."""
    from metricforge.operators.checks import check_relationship
    return check_relationship(read_source(spark, "raw_orders", source_dir), "customer_id",
                              read_source(spark, "raw_customers", source_dir), "customer_id")


def test_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """File-change rows with negative line counts, once per failing column."""
    from metricforge.operators.checks import check_between
    changes = read_source(spark, "file_changes", source_dir)
    parts = [check_between(changes, c, low=0).withColumn("failing_column", F.lit(c))
             for c in ("lines_added", "lines_deleted")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Freshness of the git sources
# ---------------------------------------------------------------------------

# Hours after the newest load before a source warns and errors.
FRESHNESS_LIMITS = (
    ("git_commits", 24, 36),
    ("pull_requests", 12, 36),
    ("file_changes", 24, 36),
)


def source_freshness(tables: dict[str, DataFrame], limits=FRESHNESS_LIMITS, *,
                     loaded_at: str = "_loaded_at", now=None) -> DataFrame:
    """One row per table: newest load time, its age in hours and ``pass``,
    ``warn`` or ``error`` (an empty table errors)."""
    from metricforge.functions.dates import hours_between

    now = runs.now_or_clock(now)
    parts = []
    for name, warn, error in limits:
        if loaded_at not in tables[name].columns:
            raise ValueError(f"table {name} has no column {loaded_at}")
        age = hours_between(F.col("max_loaded_at"), F.lit(now))
        status = (F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error), "error")
                  .when(F.col("age_hours") > warn, "warn").otherwise("pass"))
        parts.append(tables[name].agg(F.max(loaded_at).alias("max_loaded_at"))
                     .select(F.lit(name).alias("table_name"), "max_loaded_at",
                             age.alias("age_hours"), F.lit(warn).cast("int").alias("warn_after_hours"),
                             F.lit(error).cast("int").alias("error_after_hours"))
                     .withColumn("status", status))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: The raw shop tables declare no limits of their own: the general ones hold.
SHOP_FRESHNESS_LIMITS = tuple((name, 24, 36) for name in ("raw_customers", "raw_orders", "raw_payments"))


def raw_source_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of the raw shop tables, read with the columns that they have."""
    tables = {name: spark.read.parquet(f"{source_dir}/{name}.parquet") for name, _, _ in SHOP_FRESHNESS_LIMITS}
    return source_freshness(tables, SHOP_FRESHNESS_LIMITS, now=runs.NOW)


def source_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of the git sources against their warn and error limits."""
    tables = {name: read_source(spark, name, source_dir) for name, _, _ in FRESHNESS_LIMITS}
    return source_freshness(tables, now=runs.NOW)


# ---------------------------------------------------------------------------
# Quarantine of invalid orders
# ---------------------------------------------------------------------------

def order_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag raw orders with their failed tests, store clean rows and
    quarantined rows in two tables and the counts per reason in a third;
    return all tagged rows as stored."""
    from metricforge.session import ensure_checkpoint_dir, table_path
    from metricforge.sources.files import read_table, write_table

    tagged = quarantine_reasons(read_source(spark, "raw_orders", source_dir),
                                read_source(spark, "raw_customers", source_dir))
    ensure_checkpoint_dir(spark)
    frozen = tagged.checkpoint(eager=True)
    clean_path = table_path(spark, "orders_clean", source_dir)
    bad_path = table_path(spark, "orders_quarantine", source_dir)
    write_table(frozen.where(F.size("reasons") == 0), clean_path)
    write_table(frozen.where(F.size("reasons") > 0), bad_path)
    counts = (frozen.select(F.explode("reasons").alias("reason")).groupBy("reason")
              .agg(F.count(F.lit(1)).alias("rows")))
    write_table(counts, table_path(spark, "orders_quarantine_counts", source_dir))
    return read_table(spark, clean_path).unionByName(read_table(spark, bad_path))
