"""Customer value: a hand-computed case and the distributed ranks."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from metricforge.operators.ranking import rank_and_percent
from metricforge.plans.customers import (
    customer_lifetime_value, customer_order_rollup, stage_customers, stage_orders,
)
from metricforge.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

AS_OF = dt.date(2024, 7, 1)
NOW = dt.datetime(2024, 7, 1, 6, tzinfo=dt.timezone.utc)
D = dt.date


def customers_df(spark, rows):
    full = [(cid, f"F{cid}", f"L{cid}", None, D(1990, 1, 1), None, tier, NOW) for cid, tier in rows]
    return spark.createDataFrame(full, RAW_CUSTOMERS)


def orders_df(spark, rows):
    full = [(f"o{i}", cid, d, status, None if amt is None else Decimal(amt), "card", country, NOW)
            for i, (cid, d, status, amt, country) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_ORDERS)


@pytest.fixture(scope="module")
def mart(spark):
    cust = customers_df(spark, [("a", "Gold"), ("b", "Gold"), ("c", "Gold"), ("d", "Silver"), ("e", None)])
    orders = orders_df(spark, [
        ("a", D(2024, 3, 31), "completed", "500", "UK"),
        ("a", D(2024, 4, 1), "completed", "390", "US"),
        ("a", D(2024, 5, 1), "returned", "80", "US"),
        ("b", D(2024, 4, 30), "completed", "1000", None),
        ("c", D(2023, 6, 30), "processing", "10", "CA"),
        ("c", D(2023, 8, 1), "completed", "800", "CA"),
        ("d", D(2024, 7, 1), "completed", "100", "AU"),
        ("zz", D(2024, 7, 1), "completed", "5", "US"),
    ])
    rollup = customer_order_rollup(stage_customers(cust, as_of=AS_OF, now=NOW),
                                   stage_orders(orders, now=NOW), as_of=AS_OF)
    return {r["customer_id"]: r for r in customer_lifetime_value(rollup, now=NOW).collect()}


def test_hand_computed_rollup(mart):
    a, b, c, d, e = (mart[k] for k in "abcde")
    assert (a.number_of_orders, a.total_spent, a.total_spent_usd) == (3, Decimal("890.00"), Decimal("1000.0000"))
    assert a.average_order_value == pytest.approx(445.0)
    assert a.months_since_first_order == 4
    assert (b.total_spent_usd, b.months_since_first_order) == (Decimal("1000.0000"), 3)
    assert (c.number_of_orders, c.total_spent, c.total_spent_usd, c.months_since_first_order) == (
        2, Decimal("800.00"), Decimal("600.0000"), 13)
    assert (d.total_spent_usd, d.months_since_first_order) == (Decimal("68.0000"), 0)
    assert (e.number_of_orders, e.total_spent, e.total_spent_usd) == (0, Decimal("0.00"), Decimal("0.0000"))
    assert e.average_order_value is None and e.months_since_first_order is None
    assert "zz" not in mart


def test_hand_computed_segments_and_projection(mart):
    a, b, c, d, e = (mart[k] for k in "abcde")
    assert (a.value_segment, a.frequency_segment, a.tenure_segment) == ("High Value", "Occasional", "Established")
    assert (b.value_segment, b.frequency_segment, b.tenure_segment) == ("High Value", "One-time", "New")
    assert (c.value_segment, c.frequency_segment, c.tenure_segment) == ("Medium Value", "Occasional", "Long-term")
    assert (d.value_segment, d.tenure_segment) == ("Low Value", "New")
    assert (e.value_segment, e.frequency_segment, e.tenure_segment) == ("Low Value", "One-time", "Long-term")
    assert a.monthly_spending_rate == pytest.approx(250.0)
    assert a.projected_annual_value == pytest.approx(3000.0)
    assert b.monthly_spending_rate == pytest.approx(1000 / 3)
    assert c.projected_annual_value == pytest.approx(553.846154, rel=1e-6)
    assert d.monthly_spending_rate is None and e.projected_annual_value is None
    assert a.first_order_fiscal_quarter == "Q4-2023" and a.recent_order_fiscal_quarter == "Q1-2024"


def test_hand_computed_ranks(mart):
    got = {k: (mart[k].tier_rank, mart[k].percentile_rank) for k in "abcde"}
    assert got == {"a": (1, 0.75), "b": (1, 0.75), "c": (3, 0.5), "d": (1, 0.25), "e": (1, 0.0)}


def test_repeated_customer_rows_multiply(spark):
    cust = customers_df(spark, [("a", "Gold"), ("a", "Gold")])
    orders = orders_df(spark, [("a", D(2024, 1, 5), "completed", "10", "US"),
                               ("a", D(2024, 2, 5), "completed", None, "US")])
    r = customer_order_rollup(stage_customers(cust, as_of=AS_OF, now=NOW),
                              stage_orders(orders, now=NOW), as_of=AS_OF).collect()
    assert len(r) == 1
    assert (r[0].number_of_orders, r[0].total_spent, r[0].total_spent_usd) == (4, Decimal("20.00"), Decimal("20.0000"))
    assert r[0].average_order_value == 10.0 and r[0].largest_order_value == Decimal("10.00")


def test_all_completed_null_amounts_sum_is_null(spark):
    cust = customers_df(spark, [("a", "Gold")])
    orders = orders_df(spark, [("a", D(2024, 1, 5), "completed", None, "UK")])
    r = customer_order_rollup(stage_customers(cust, as_of=AS_OF, now=NOW),
                              stage_orders(orders, now=NOW), as_of=AS_OF).first()
    assert r.total_spent is None and r.total_spent_usd == Decimal("0.0000")


def test_gold_filter_keeps_values(spark):
    cust = customers_df(spark, [("a", "Gold"), ("b", "gold"), ("c", None)])
    orders = orders_df(spark, [("a", D(2024, 1, 5), "completed", "10", "US")])
    rows = customer_order_rollup(stage_customers(cust, as_of=AS_OF, now=NOW),
                                 stage_orders(orders, now=NOW), as_of=AS_OF, tiers=["Gold"]).collect()
    assert [r.customer_id for r in rows] == ["a"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Gold", "Silver", None]),
                          st.integers(min_value=0, max_value=6)), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_distributed_ranks_equal_window_ranks(spark, rows, buckets):
    df = spark.createDataFrame([(i, t, Decimal(v)) for i, (t, v) in enumerate(rows)],
                               "id int, tier string, v decimal(10,2)")
    got = rank_and_percent(df, "v", ["tier"], "r", "p", buckets=buckets)
    want = df.select("id", F.rank().over(Window.partitionBy("tier").orderBy(F.desc("v"))).alias("r"),
                     F.percent_rank().over(Window.orderBy("v")).alias("p"))
    expected = sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, got.select("id", "r", "p").collect())) == expected


def test_ranks_equal_window_ranks_on_a_real_rollup(spark, sf001):
    from metricforge.plans.customers import build_rollup

    rollup = build_rollup(spark, sf001).checkpoint()
    got = customer_lifetime_value(rollup, now=NOW, rank_buckets=50).select("customer_tier", "total_spent_usd", "tier_rank", "percentile_rank")
    want = got.select("customer_tier", "total_spent_usd",
                      F.rank().over(Window.partitionBy("customer_tier").orderBy(F.desc("total_spent_usd"))).cast("long"),
                      F.percent_rank().over(Window.orderBy("total_spent_usd")))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
