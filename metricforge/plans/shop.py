"""Shop analytics beyond the mart: payments, revenue trends, cohorts,
quantiles, filters and order validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.functions.dates import month_start
from metricforge.functions.money import convert_currency
from metricforge.operators.cohorts import cohort_activity
from metricforge.operators.filters import filter_equals
from metricforge.operators.latest import latest_per_key
from metricforge.operators.quantiles import group_quantiles
from metricforge.operators.rolling import trailing_stats
from metricforge.plans import runs
from metricforge.plans.customers import build_rollup, order_amount_usd, stage_orders
from metricforge.sources.catalog import read_source

MONEY38 = "decimal(38,4)"
SPEND_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def payments_usd(payments: DataFrame) -> DataFrame:
    """Payments with ``amount_usd`` converted from their own currency."""
    return payments.withColumn("amount_usd", convert_currency(F.col("amount"), F.col("currency")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id in either table: latest order status and USD value, net
    successful payments and refunds, and the difference (NULL without an
    order row)."""
    latest = latest_per_key(orders, "order_id", "_loaded_at").select(
        "order_id", F.col("status").alias("order_status"),
        order_amount_usd().cast(MONEY38).alias("order_amount_usd"))
    p = payments_usd(payments.dropDuplicates())
    st = F.col("payment_status")
    paid = (p.groupBy("order_id")
            .agg(F.sum(F.when(st == "successful", F.col("amount_usd"))).alias("paid"),
                 F.sum(F.when(st == "refunded", F.col("amount_usd"))).alias("refunded")))
    j = latest.join(paid, "order_id", "full")
    zero = F.lit(0).cast(MONEY38)
    paid_usd = F.coalesce(F.col("paid").cast(MONEY38), zero)
    refunded_usd = F.coalesce(F.col("refunded").cast(MONEY38), zero)
    return j.select("order_id", "order_status", "order_amount_usd",
                    paid_usd.alias("paid_usd"), refunded_usd.alias("refunded_usd"),
                    (paid_usd - refunded_usd - F.col("order_amount_usd")).cast(MONEY38)
                    .alias("difference_usd"))


def completed(staged_orders: DataFrame) -> DataFrame:
    """Staged orders whose status is exactly ``completed``."""
    return staged_orders.where(F.col("status") == "completed")


def fiscal_quarter_revenue(staged_orders: DataFrame) -> DataFrame:
    """Completed orders and USD revenue per fiscal quarter and country."""
    return (completed(staged_orders).groupBy("order_fiscal_quarter", "country")
            .agg(F.count(F.lit(1)).alias("completed_orders"),
                 F.sum("amount_usd").cast(MONEY38).alias("revenue_usd")))


def rolling_revenue_trend(staged_orders: DataFrame, days: int = 28) -> DataFrame:
    """Daily completed USD revenue per country with trailing statistics."""
    daily = (completed(staged_orders).groupBy("country", "order_date")
             .agg(F.sum("amount_usd").cast(MONEY38).alias("daily_revenue_usd")))
    t = trailing_stats(daily, ["country"], "order_date", "daily_revenue_usd", days, "r_")
    return t.select("country", "order_date", "daily_revenue_usd",
                    F.col("r_sum").cast(MONEY38).alias("rolling_sum_usd"), "days_in_window",
                    F.col("r_mean").alias("rolling_mean_usd"),
                    F.col("r_stddev").alias("rolling_stddev_usd"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly customer cohorts by first order month."""
    return cohort_activity(orders, "customer_id", month_start(F.col("order_date")), "month",
                           "cohort_month", "months_since", "active_customers", "cohort_size")


def spend_quantiles(rollup: DataFrame, quantiles=SPEND_QUANTILES,
                    rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles of USD spend per tier."""
    return group_quantiles(rollup, ["customer_tier"], F.col("total_spent_usd"), quantiles,
                           "customers", "spend_usd", rank_error)


def payment_currency_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment with its amount converted to US dollars."""
    p = payments_usd(read_source(spark, "raw_payments", source_dir))
    return p.select("payment_id", "order_id", "currency", "amount", "amount_usd")


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's USD value against its net successful payments and refunds."""
    return payment_reconciliation(read_source(spark, "raw_orders", source_dir),
                                  read_source(spark, "raw_payments", source_dir))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_orders(read_source(spark, "raw_orders", source_dir), now=runs.NOW)


def fiscal_quarter_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed USD revenue per fiscal quarter and country."""
    return fiscal_quarter_revenue(_staged(spark, source_dir))


def rolling_revenue_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily completed USD revenue per country with trailing 28-day statistics."""
    return rolling_revenue_trend(_staged(spark, source_dir))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer cohorts by first order month and their retention."""
    return customer_cohorts(read_source(spark, "raw_orders", source_dir))


def spend_quantiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of customer USD spend per tier."""
    return spend_quantiles(build_rollup(spark, source_dir))


# Example filter of the order-search screen: completed UK orders, any method.
FILTER_COLUMNS = ("status", "country", "payment_method")
FILTER_VALUES = ("completed", "UK", None)


def dynamic_equality_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders matching the configured column-value pairs."""
    return filter_equals(read_source(spark, "raw_orders", source_dir), FILTER_COLUMNS, FILTER_VALUES)
