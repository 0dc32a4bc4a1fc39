"""Forecast of every customer's spend over the next twelve months.

How often someone orders tells more about next year than how much they spent: a few
large orders rarely repeat. Customers are banded by their yearly orders, damped for
those known briefly, and each band learns from the year before the cutoff how much
spend follows an order of that rate. The median is used, as it keeps the mean error
low where few customers spend most of the money.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.operators.quantiles import exact_median
from metricforge.plans import runs
from metricforge.plans.revenue import MONEY38, current_orders, flat_projection, months_known
from metricforge.sources.catalog import read_source

#: Months without orders that every customer is taken to have had before the first one.
DAMPING_MONTHS = 24
#: Bands of yearly orders are half powers of two from 1/8 to 8; the outer ones are open.
BANDS_PER_DOUBLING, OUTER_BAND = 2, 6


def customer_years(orders: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Per cutoff and customer with an order before it: the number of orders and the
    completed spend until then (``n``, ``past``), the first order's date and the spend
    of the following twelve months (``actual``).

    All cutoffs come out of one aggregation by customer, combined map-side, so
    customers with very many orders cost no task more than others.
    """
    day, zero = F.col("order_date"), F.lit(0).cast(MONEY38)
    spent = F.when(F.col("status") == "completed", F.col("amount_usd"))

    def at(cutoff: dt.date) -> Column:
        c = F.lit(cutoff)
        return F.struct(c.alias("cutoff"), F.count_if(day < c).alias("n"), F.coalesce(F.sum(F.when(day < c, spent)).cast(MONEY38), zero).alias("past"),
                        F.coalesce(F.sum(F.when((day >= c) & (day < F.add_months(c, 12)), spent)).cast(MONEY38), zero).alias("actual"))

    known = current_orders(orders).where(F.col("customer_id").isNotNull() & day.isNotNull())
    per_customer = known.groupBy("customer_id").agg(F.min(day).alias("first"), F.array(*map(at, cutoffs)).alias("at"))
    return per_customer.select("customer_id", "first", F.inline("at")).where("n > 0")


def forecast_spend(orders: DataFrame, test: dt.date, now: dt.date) -> DataFrame:
    """Per customer with an order before the cutoff, for the cutoffs ``test`` and
    ``now``: ``forecast_usd``, the flat projection and, at ``test``, the actual spend of
    the twelve months that followed.

    A forecast only uses orders before its cutoff: what it learns is how the customers
    of a year earlier went on until then. Bands that nobody was in then, and data
    without such a year, fall back on the flat projection. Forecasts are never negative.
    """
    lessons = [(dt.date(c.year - 1, c.month, min(c.day, 28)), c) for c in (test, now)]
    years = customer_years(orders, sorted({d for pair in lessons for d in pair}))
    months = months_known(F.col("first"), F.col("cutoff"))
    rate = 12 * F.col("n") / (months + DAMPING_MONTHS)
    band = F.greatest(F.lit(-OUTER_BAND), F.least(F.lit(OUTER_BAND), F.floor(BANDS_PER_DOUBLING * F.log2(rate)).cast("int")))
    years = years.withColumn("rate", rate).withColumn("band", band).withColumn("projected_usd", flat_projection(F.col("past"), months))
    taught_to = F.create_map(*[F.lit(d) for pair in lessons for d in pair])
    past = years.withColumn("cutoff", taught_to[F.col("cutoff")]).where("cutoff IS NOT NULL")
    learned = exact_median(past, ["cutoff", "band"], F.col("actual").cast("double") / F.col("rate"), "per_order")
    found = years.where(F.col("cutoff").isin(test, now)).join(F.broadcast(learned), ["cutoff", "band"], "left")
    guess = F.coalesce(F.col("rate") * F.col("per_order"), F.col("projected_usd"), F.lit(0.0))
    return found.select("cutoff", "customer_id", F.greatest(guess, F.lit(0.0)).alias("forecast_usd"), "projected_usd",
                        F.when(F.col("cutoff") != F.lit(now), F.col("actual")).alias("actual_usd"))


def customer_value_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend forecasts for the coming year, and last year's beside what followed."""
    return forecast_spend(read_source(spark, "raw_orders", source_dir), runs.year_before(runs.METRICS_AS_OF), runs.AS_OF)
