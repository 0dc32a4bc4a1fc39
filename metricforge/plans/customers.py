"""Customer value: staging, per-customer rollup and the lifetime value mart.

Lineage: ``raw_customers -> stage_customers``, ``raw_orders -> stage_orders``,
both into ``customer_order_rollup`` (a stored table) and then
``customer_value_mart`` (stored, one folder per first-order fiscal quarter,
clustered by tier).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from metricforge.functions.codes import status_code, tier_code
from metricforge.functions.dates import calendar_age, fiscal_quarter
from metricforge.functions.money import USD_RATES, convert_currency, country_currency
from metricforge.operators.ranking import rank_and_percent
from metricforge.plans import runs
from metricforge.session import ensure_checkpoint_dir, table_path
from metricforge.sources.catalog import read_source
from metricforge.sources.files import publish_view, read_stored, write_partitioned, write_table

ROLLUP_KEYS = ["customer_id", "first_name", "last_name", "customer_tier", "customer_age"]

ROLLUP_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("customer_tier", StringType()),
    StructField("customer_age", IntegerType()),
    StructField("first_order_date", DateType()),
    StructField("most_recent_order_date", DateType()),
    StructField("number_of_orders", LongType()),
    StructField("total_spent", DecimalType(28, 2)),
    StructField("total_spent_usd", DecimalType(32, 4)),
    StructField("average_order_value", DoubleType()),
    StructField("largest_order_value", DecimalType(18, 2)),
    StructField("months_since_first_order", IntegerType()),
])

MART_SCHEMA = StructType(ROLLUP_SCHEMA.fields + [
    StructField("value_segment", StringType()),
    StructField("frequency_segment", StringType()),
    StructField("tenure_segment", StringType()),
    StructField("monthly_spending_rate", DoubleType()),
    StructField("first_order_fiscal_quarter", StringType()),
    StructField("recent_order_fiscal_quarter", StringType()),
    StructField("projected_annual_value", DoubleType()),
    StructField("projected_two_year_value", DoubleType()),
    StructField("tier_rank", LongType()),
    StructField("percentile_rank", DoubleType()),
    StructField("loaded_at", TimestampType()),
])

# Segment limits: USD spend, order count and tenure months.
VALUE_LIMITS = ((1000, "High Value"), (500, "Medium Value"))
VALUE_DEFAULT = "Low Value"
FREQUENCY_LIMITS = ((5, "Frequent"), (2, "Occasional"))
FREQUENCY_DEFAULT = "One-time"
TENURE_LIMITS = ((3, "New"), (12, "Established"))
TENURE_DEFAULT = "Long-term"


def stage_customers(raw: DataFrame, *, as_of: dt.date | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Raw customers with calendar age, first-order fiscal quarter, tier code
    and load time. Input values are copied unchanged; repeats are kept."""
    as_of = runs.today_or_clock(as_of)
    return raw.select(
        "customer_id", "first_name", "last_name", "email", "date_of_birth",
        calendar_age(F.col("date_of_birth"), "year", as_of).alias("customer_age"),
        "first_order_date", "customer_tier",
        fiscal_quarter(F.col("first_order_date")).alias("first_order_fiscal_quarter"),
        tier_code(F.col("customer_tier")).alias("customer_tier_rank"),
        F.lit(runs.now_or_clock(now)).alias("loaded_at"),
    )


def order_amount_usd(rates=USD_RATES):
    """USD value of an order: NULL amount counts 0, currency from country."""
    amount = F.coalesce(F.col("amount"), F.lit(Decimal("0.00")).cast("decimal(18,2)"))
    return convert_currency(amount, country_currency(F.col("country")), "USD", rates)


def stage_orders(raw: DataFrame, *, now: dt.datetime | None = None, rates=USD_RATES) -> DataFrame:
    """Raw orders with fiscal quarter, exact USD amount, status code and load
    time. Input values are copied unchanged; repeats are kept."""
    return raw.select(
        "order_id", "customer_id", "order_date", "status", "amount", "payment_method", "country",
        fiscal_quarter(F.col("order_date")).alias("order_fiscal_quarter"),
        order_amount_usd(rates).alias("amount_usd"),
        status_code(F.col("status")).alias("status_code"),
        F.lit(runs.now_or_clock(now)).alias("loaded_at"),
    )


ORDER_STATE = ["customer_id", "__first", "__last", "__n", "__spent", "__usd", "__done_sum",
               "__done_n", "__largest"]
COPY_KEYS = ["customer_id", "first_name", "last_name", "customer_tier", "date_of_birth"]


def order_aggregates(orders: DataFrame) -> DataFrame:
    """Mergeable per-customer-id order aggregates of staged orders: first and
    last order date, order count, completed spend (local, with 0 for other
    statuses; USD), completed amount sum and count, largest completed amount.

    A partial aggregate, so a very active account is combined map-side. Two
    aggregate tables merge exactly with :func:`merge_order_aggregates`.
    """
    done = F.col("status") == "completed"
    zero2 = F.lit(Decimal("0.00")).cast("decimal(18,2)")
    zero4 = F.lit(Decimal("0.0000")).cast("decimal(22,4)")
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("__first"),
            F.max("order_date").alias("__last"),
            F.count("order_id").alias("__n"),
            F.sum(F.when(done, F.col("amount")).otherwise(zero2)).cast("decimal(38,2)").alias("__spent"),
            F.sum(F.when(done, F.col("amount_usd")).otherwise(zero4)).cast("decimal(38,4)").alias("__usd"),
            F.sum(F.when(done, F.col("amount"))).cast("decimal(38,2)").alias("__done_sum"),
            F.count(F.when(done, F.col("amount"))).alias("__done_n"),
            F.max(F.when(done, F.col("amount"))).alias("__largest"),
        )
    )


def merge_order_aggregates(parts: DataFrame) -> DataFrame:
    """Combine order aggregate rows of the same customer id (sums add,
    NULL sums stay NULL only if every part is NULL, extremes combine)."""
    return parts.groupBy("customer_id").agg(
        F.min("__first").alias("__first"), F.max("__last").alias("__last"),
        F.sum("__n").alias("__n"), F.sum("__spent").cast("decimal(38,2)").alias("__spent"),
        F.sum("__usd").cast("decimal(38,4)").alias("__usd"),
        F.sum("__done_sum").cast("decimal(38,2)").alias("__done_sum"),
        F.sum("__done_n").alias("__done_n"), F.max("__largest").alias("__largest"))


def customer_copies(customers: DataFrame) -> DataFrame:
    """Number of customer rows per (id, names, tier, birth date): mergeable
    by summing ``__copies``."""
    return customers.groupBy(*COPY_KEYS).agg(F.count(F.lit(1)).alias("__copies"))


def merge_customer_copies(parts: DataFrame) -> DataFrame:
    """Combine customer row counts of the same group by summing them."""
    return parts.groupBy(*COPY_KEYS).agg(F.sum("__copies").alias("__copies"))


def rollup_from_aggregates(copies: DataFrame, per_id: DataFrame, *,
                           as_of: dt.date | None = None) -> DataFrame:
    """The rollup from customer row copies and per-id order aggregates.

    Semantics are those of a left join of every customer row to every order
    row of its id, grouped by id, names, tier and age: each customer group
    is joined to its id's aggregates (one row each) and counts and sums are
    scaled by the number of identical customer rows.
    """
    as_of = runs.today_or_clock(as_of)
    groups = (copies.withColumn("customer_age",
                                calendar_age(F.col("date_of_birth"), "year", as_of))
              .groupBy(*ROLLUP_KEYS).agg(F.sum("__copies").alias("__copies")))
    j = groups.join(per_id.withColumn("__matched", F.lit(True)), "customer_id", "left")
    k = F.col("__copies")
    matched = F.col("__matched").isNotNull()
    return j.select(
        *ROLLUP_KEYS,
        F.col("__first").alias("first_order_date"),
        F.col("__last").alias("most_recent_order_date"),
        (F.coalesce(F.col("__n"), F.lit(0)) * k).cast("long").alias("number_of_orders"),
        F.when(matched, F.col("__spent") * k).otherwise(F.lit(0))
        .cast("decimal(28,2)").alias("total_spent"),
        F.when(matched, F.col("__usd") * k).otherwise(F.lit(0))
        .cast("decimal(32,4)").alias("total_spent_usd"),
        F.when(F.col("__done_n") > 0,
               F.col("__done_sum").cast("double") / F.col("__done_n")).alias("average_order_value"),
        F.col("__largest").cast("decimal(18,2)").alias("largest_order_value"),
        calendar_age(F.col("__first"), "month", as_of).alias("months_since_first_order"),
    )


def customer_order_rollup(customers: DataFrame, orders: DataFrame, *,
                          as_of: dt.date | None = None,
                          tiers: Sequence[str] | None = None) -> DataFrame:
    """Per staged customer group: order dates, count, completed spend (local
    and USD), mean and largest completed order, tenure months.

    Semantics are those of a left join of every customer row to every order
    row of its id, grouped by id, names, tier and age: repeated customer rows
    multiply counts and sums. It is computed without materialising that
    join: orders are reduced per customer id first (a partial aggregate, so a
    reseller account with a tenth of all orders is combined map-side), then
    joined to the customer groups, one row each, and scaled by the number of
    identical customer rows. ``tiers`` keeps only those tiers (exact match).
    """
    if tiers is not None:
        customers = customers.where(F.col("customer_tier").isin(list(tiers)))
    return rollup_from_aggregates(customer_copies(customers), order_aggregates(orders), as_of=as_of)


def _segment(value, limits, default: str, above: bool = True):
    out = None
    for limit, label in limits:
        cond = value >= limit if above else value <= limit
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def value_segment(spent_usd):
    """Value segment of a customer's completed spend in USD."""
    return _segment(spent_usd, VALUE_LIMITS, VALUE_DEFAULT)


def customer_lifetime_value(rollup: DataFrame, *, now: dt.datetime | None = None,
                            rank_buckets: int | None = None) -> DataFrame:
    """The mart: rollup columns, value/frequency/tenure segments, monthly
    spending rate and its 12- and 24-month projections, fiscal quarters of
    first and latest order, spend rank within tier (highest first, ties
    share a rank) and global percent rank of spend, and the load time.

    Ranks are computed from value counts rather than a window over all
    customers (see :mod:`metricforge.operators.ranking`).
    """
    months = F.col("months_since_first_order")
    rate = F.when(months != 0, F.col("total_spent_usd").cast("double") / months)
    seg = rollup.select(
        *ROLLUP_SCHEMA.fieldNames(),
        value_segment(F.col("total_spent_usd")).alias("value_segment"),
        _segment(F.col("number_of_orders"), FREQUENCY_LIMITS, FREQUENCY_DEFAULT)
        .alias("frequency_segment"),
        _segment(months, TENURE_LIMITS, TENURE_DEFAULT, above=False).alias("tenure_segment"),
        rate.alias("monthly_spending_rate"),
        fiscal_quarter(F.col("first_order_date")).alias("first_order_fiscal_quarter"),
        fiscal_quarter(F.col("most_recent_order_date")).alias("recent_order_fiscal_quarter"),
        (rate * 12).alias("projected_annual_value"),
        (rate * 24).alias("projected_two_year_value"),
    )
    ranked = rank_and_percent(seg, "total_spent_usd", ["customer_tier"], "tier_rank",
                              "percentile_rank", rank_buckets)
    return ranked.withColumn("loaded_at", F.lit(runs.now_or_clock(now))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields])


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------

def staged_inputs(spark: SparkSession, source_dir: str, *, as_of=runs.AS_OF, now=runs.NOW):
    """Staged customers and orders of a source folder for one run."""
    customers = stage_customers(read_source(spark, "raw_customers", source_dir), as_of=as_of, now=now)
    orders = stage_orders(read_source(spark, "raw_orders", source_dir), now=now)
    return customers, orders


def stage_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``stage_customers`` as a view recomputed on each read."""
    customers, _ = staged_inputs(spark, source_dir)
    return publish_view(customers, "stage_customers")


def stage_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``stage_orders`` as a view recomputed on each read."""
    _, orders = staged_inputs(spark, source_dir)
    return publish_view(orders, "stage_orders")


def build_rollup(spark: SparkSession, source_dir: str, *, tiers=None,
                 as_of=runs.AS_OF, now=runs.NOW) -> DataFrame:
    """The per-customer order rollup of a source folder (lazy)."""
    customers, orders = staged_inputs(spark, source_dir, as_of=as_of, now=now)
    return customer_order_rollup(customers, orders, as_of=as_of, tiers=tiers)


def customer_order_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored rollup table in full and return it."""
    path = table_path(spark, "customer_order_rollup", source_dir)
    write_table(build_rollup(spark, source_dir), path)
    return read_stored(spark, path, ROLLUP_SCHEMA)


def gold_tier_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Development-target rollup: Gold customers only (exact tier match)."""
    return build_rollup(spark, source_dir, tiers=["Gold"])


def build_mart(spark: SparkSession, source_dir: str, *, as_of=runs.AS_OF,
               now=runs.NOW) -> DataFrame:
    """The mart, built from a checkpoint of the rollup, which the rank passes
    would otherwise recompute."""
    ensure_checkpoint_dir(spark)
    rollup = build_rollup(spark, source_dir, as_of=as_of, now=now).checkpoint()
    return customer_lifetime_value(rollup, now=now)


def store_mart(mart: DataFrame, path: str) -> DataFrame:
    """Replace the stored mart (partitioned, clustered) and return it as stored."""
    write_partitioned(mart, path, "first_order_fiscal_quarter", ["customer_tier"], ["customer_id"])
    return read_stored(mart.sparkSession, path, MART_SCHEMA)


def customer_value_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored mart (partitioned by first-order fiscal quarter,
    clustered by tier), run the declared model tests on it and return it.
    The test report is stored beside the mart."""
    from metricforge.plans.suites import mart_tests

    path = table_path(spark, "customer_value_mart", source_dir)
    stored = store_mart(build_mart(spark, source_dir), path)
    write_table(mart_tests(stored), table_path(spark, "customer_value_mart_tests", source_dir))
    return stored


def calendar_age_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of every customer row in calendar years, months and days."""
    raw = read_source(spark, "raw_customers", source_dir)
    b = F.col("date_of_birth")
    return raw.select("customer_id", "date_of_birth",
                      calendar_age(b, "year", runs.AS_OF).alias("age_years"),
                      calendar_age(b, "month", runs.AS_OF).alias("age_months"),
                      calendar_age(b, "day", runs.AS_OF).alias("age_days"))


def customer_latest_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every customer: its most recently loaded row."""
    from metricforge.operators.latest import latest_per_key

    return latest_per_key(read_source(spark, "raw_customers", source_dir), "customer_id", "_loaded_at")




def segment_summary(mart: DataFrame) -> DataFrame:
    """Customers, USD spend, mean monthly rate and projected annual value
    per tier and value/frequency/tenure segment combination."""
    return mart.groupBy("customer_tier", "value_segment", "frequency_segment", "tenure_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent_usd").cast("decimal(38,4)").alias("total_spent_usd"),
        F.avg("monthly_spending_rate").alias("avg_monthly_spending_rate"),
        F.sum("projected_annual_value").alias("projected_annual_value"))


def customer_segment_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment summary of the customer value mart built from the sources."""
    return segment_summary(build_mart(spark, source_dir))
