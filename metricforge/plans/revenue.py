"""Revenue by what was true at the time, and projections held against what
followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.dates import fiscal_quarter, month_start
from metricforge.operators.asof import as_of_join, version_spans
from metricforge.operators.latest import latest_per_key
from metricforge.plans import runs
from metricforge.plans.customers import order_amount_usd, value_segment
from metricforge.sources.catalog import read_source

MONEY38 = "decimal(38,4)"


def current_orders(orders: DataFrame) -> DataFrame:
    """The newest row of each order, with ``amount_usd``."""
    return latest_per_key(orders, "order_id", "_loaded_at").withColumn("amount_usd", order_amount_usd())


def tier_revenue_at_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders and their USD revenue per fiscal quarter and the tier the
    customer held at the end of the order's day (the earliest known tier for
    orders before it). Orders of unknown customers are left out.

    Orders are summed per customer and day before they meet the tiers, so an
    account with very many orders is combined map-side.
    """
    days = (current_orders(orders).where(F.col("status") == "completed")
            .groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast(MONEY38).alias("revenue_usd"))
            .withColumn("day_end", F.timestamp_micros(F.unix_micros(F.date_add("order_date", 1).cast("timestamp")) - 1)))
    tiers = customers.select("customer_id", "_loaded_at", "customer_tier")
    return (as_of_join(days, tiers, ["customer_id"], "day_end", "_loaded_at", earliest_covers_past=True)
            .groupBy(fiscal_quarter(F.col("order_date")).alias("order_fiscal_quarter"), "customer_tier")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue_usd").cast(MONEY38).alias("revenue_usd")))


def months_known(first: Column, cutoff: Column) -> Column:
    """Calendar months crossed from a customer's first order to ``cutoff``."""
    return (F.year(cutoff) * 12 + F.month(cutoff)) - (F.year(first) * 12 + F.month(first))


def flat_projection(past: Column, months: Column) -> Column:
    """Twelve times the spend per calendar month so far; NULL below one month."""
    return F.when(months > 0, 12 * past.cast("double") / months)


def projection_backtest(orders: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """Per value segment: the annual spend projected from orders before ``cutoff``
    and the actual spend from ``cutoff`` up to, but not on, ``end``.

    Every customer with an order before the cutoff counts, those who never came
    back too. A projection is twelve times the spend per calendar month since the
    first order.
    """
    past = F.col("order_date") < F.lit(cutoff)
    spent = F.when(F.col("status") == "completed", F.col("amount_usd"))
    zero = F.lit(0).cast(MONEY38)
    per_customer = (current_orders(orders).where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(end)))
                    .groupBy("customer_id")
                    .agg(F.min("order_date").alias("first"),
                         F.coalesce(F.sum(F.when(past, spent)).cast(MONEY38), zero).alias("past"),
                         F.coalesce(F.sum(F.when(~past, spent)).cast(MONEY38), zero).alias("actual"))
                    .where(F.col("first") < F.lit(cutoff)))
    months = months_known(F.col("first"), F.lit(cutoff))
    return (per_customer.withColumn("projected", flat_projection(F.col("past"), months))
            .groupBy(value_segment(F.col("past")).alias("value_segment"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("projected").alias("projected_usd"),
                 F.sum("actual").cast(MONEY38).alias("actual_usd"),
                 F.avg(F.abs(F.col("projected") - F.col("actual").cast("double"))).alias("mean_abs_error")))


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Per fiscal quarter with completed orders: the spend of the quarter before, what
    new, returning, growing, shrinking and lost customers changed, and the spend now.

    Each customer and quarter is one row, seen twice: as the present of its own
    quarter and as the past of the next one. Windows only cover a customer's quarters.
    """
    bought = current_orders(orders).where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    quarter = F.year("order_date") * 4 + F.quarter("order_date")
    spent = (bought.groupBy("customer_id", quarter.alias("quarter"))
             .agg(F.sum("amount_usd").cast(MONEY38).alias("usd"), F.min(fiscal_quarter(F.col("order_date"))).alias("label")))
    w = Window.partitionBy("customer_id").orderBy("quarter")
    zero = F.lit(0).cast(MONEY38)
    spent = spent.select("quarter", "label", "usd", F.lag("quarter").over(w).alias("last"), F.lag("usd").over(w).alias("last_usd"),
                         F.lead("quarter").over(w).alias("next"))
    stayed = F.col("last") == F.col("quarter") - 1
    change = F.when(stayed, F.col("usd") - F.col("last_usd"))
    now = spent.select("quarter", "label", F.when(stayed, F.col("last_usd")).alias("opening"), F.col("usd").alias("closing"),
                       F.when(F.col("last").isNull(), F.col("usd")).alias("new"), F.when(~stayed, F.col("usd")).alias("returning"),
                       F.when(change > 0, change).alias("growth"), F.when(change < 0, change).alias("decline"),
                       F.lit(None).cast(MONEY38).alias("lost"))
    gone = spent.where(F.col("next").isNull() | (F.col("next") > F.col("quarter") + 1))
    none = {c: F.lit(None).cast(MONEY38) for c in ("closing", "new", "returning", "growth", "decline")}
    lost = gone.select((F.col("quarter") + 1).alias("quarter"), F.lit(None).cast("string").alias("label"), F.col("usd").alias("opening"),
                       *[c.alias(n) for n, c in none.items()], (-F.col("usd")).cast(MONEY38).alias("lost"))
    money = ("opening", "new", "returning", "growth", "decline", "lost", "closing")
    return (now.unionByName(lost).groupBy("quarter")
            .agg(F.min("label").alias("fiscal_quarter"), *[F.coalesce(F.sum(c).cast(MONEY38), zero).alias(f"{c}_usd") for c in money],
                 *[F.count(c).alias(f"{c}_customers") for c in ("new", "returning", "lost")])
            .where(F.col("fiscal_quarter").isNotNull()).drop("quarter"))


def revenue_restatement(orders: DataFrame, first_run: dt.date, last_run: dt.date, run_hour: int = 6,
                        lookback_days: int = 90) -> DataFrame:
    """What each monthly run reported for every order month before it, the change since
    the run before, and the part of that change which a recalculation of the last
    ``lookback_days`` leaves out.

    Runs take place at ``run_hour`` UTC on the first of each month and know the rows
    loaded before. An order's version enters the books at the first run that knows it
    and leaves them at the first that knows a newer one, so all runs come out of one
    pass over these two events, and running sums only see a month's runs.
    """
    def first_run_after(t):
        return F.add_months(month_start(t - F.expr(f"INTERVAL {run_hour} HOURS")), 1)

    zero = F.lit(0).cast(MONEY38)
    priced = orders.select("order_id", "_loaded_at", "order_date", (F.col("status") == "completed").alias("counts"),
                           order_amount_usd().cast(MONEY38).alias("usd"))
    versions = version_spans(priced, ["order_id"], "_loaded_at")
    enters, leaves = first_run_after(F.col("__from")), first_run_after(F.col("__until"))
    events = F.array(F.struct(enters.alias("run_date"), F.lit(1).alias("sign")), F.struct(leaves.alias("run_date"), F.lit(-1).alias("sign")))
    first = F.greatest(F.col("e.run_date"), F.lit(first_run))
    known = (versions.where("counts AND (__until IS NULL OR __from < __until)").select("order_date", "usd", F.explode(events).alias("e"))
             .where(F.col("e.run_date") <= F.lit(last_run))
             .select(month_start(F.col("order_date")).alias("order_month"), first.alias("run_date"), F.col("e.sign").alias("orders"),
                     (F.col("usd") * F.col("e.sign")).cast(MONEY38).alias("usd"),
                     (F.datediff(first, "order_date") > lookback_days).alias("old")))
    changes = known.groupBy("order_month", "run_date").agg(
        F.sum("orders").alias("orders"), F.sum("usd").cast(MONEY38).alias("usd"),
        F.coalesce(F.sum(F.when(F.col("old"), F.col("usd"))).cast(MONEY38), zero).alias("missed"))
    months = orders.select(month_start(F.col("order_date")).alias("order_month")).where("order_month IS NOT NULL").distinct()
    runs_of = F.explode(F.sequence(F.lit(first_run), F.lit(last_run), F.expr("INTERVAL 1 MONTH")))
    calendar = months.select("order_month", runs_of.alias("run_date"))
    w = Window.partitionBy("order_month").orderBy("run_date")
    usd, missed = F.coalesce("usd", zero), F.coalesce("missed", zero)
    reported = calendar.join(changes, ["order_month", "run_date"], "left").select(
        "order_month", "run_date", F.coalesce(F.sum("orders").over(w), F.lit(0)).alias("completed_orders"),
        F.sum(usd).over(w).cast(MONEY38).alias("revenue_usd"), usd.alias("change"), missed.alias("missed"))
    begins = F.greatest(F.add_months("order_month", 1), F.lit(first_run))
    later = F.col("run_date") > begins
    return reported.where(F.col("run_date") >= begins).select(
        "order_month", "run_date", "completed_orders", "revenue_usd", F.when(later, F.col("change")).alias("change_usd"),
        F.when(later, F.col("missed")).alias("missed_usd"))


def tier_revenue_at_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue per fiscal quarter by the tier held when ordering."""
    return tier_revenue_at_order(read_source(spark, "raw_orders", source_dir),
                                 read_source(spark, "raw_customers", source_dir))


def projection_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last year's projections of annual spend against the year that followed."""
    end = runs.AS_OF
    return projection_backtest(read_source(spark, "raw_orders", source_dir), runs.year_before(runs.METRICS_AS_OF), end)


def revenue_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fiscal quarter's change in revenue by customer movement."""
    return revenue_bridge(read_source(spark, "raw_orders", source_dir))


def revenue_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue changed from one monthly run to the next."""
    return revenue_restatement(read_source(spark, "raw_orders", source_dir), runs.FIRST_MONTHLY_RUN, runs.AS_OF.replace(day=1))
