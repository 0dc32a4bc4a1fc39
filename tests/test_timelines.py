"""As-of joins, backlogs over a calendar, projections against what followed."""

import datetime as dt

from pyspark.sql import functions as F

from metricforge.operators.asof import as_of_join
from metricforge.plans.backlog import pull_request_backlog
from metricforge.plans.revenue import projection_backtest, tier_revenue_at_order

UTC = dt.timezone.utc
ORDERS = "order_id string, customer_id string, order_date date, status string, amount decimal(18,2), country string, _loaded_at timestamp"


def ts(day, hour=0, minute=0, month=1, year=2024):
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def test_version_valid_at_the_event(spark):
    versions = spark.createDataFrame([("a", ts(2), "x"), ("a", ts(4), None), ("a", ts(4), None), ("a", ts(6), "z"), (None, ts(1), "n")],
                                     "k string, since timestamp, v string")
    events = spark.createDataFrame([("a", ts(1)), ("a", ts(2)), ("a", ts(5)), ("a", ts(6)), ("a", ts(6)), ("b", ts(3)), (None, ts(3))],
                                   "k string, at timestamp")
    got = lambda **kw: sorted((r["at"].day, r.v or "-") for r in as_of_join(events, versions, ["k"], "at", "since", **kw).collect())
    assert got() == [(2, "x"), (5, "-"), (6, "z"), (6, "z")]
    assert got(earliest_covers_past=True) == [(1, "x"), (2, "x"), (5, "-"), (6, "z"), (6, "z")]


def test_revenue_follows_the_tier_held_when_ordering(spark):
    customers = spark.createDataFrame(
        [("c1", "Silver", ts(10)), ("c1", "Gold", ts(20)), ("c1", "Gold", ts(20)), ("c2", None, ts(5))],
        "customer_id string, customer_tier string, _loaded_at timestamp")
    day = lambda d: dt.date(2024, 1, d)
    orders = spark.createDataFrame([
        ("1", "c1", day(3), "completed", 10.0, "US", ts(3)),   # before any version: the earliest
        ("2", "c1", day(19), "completed", 1.0, "US", ts(19)),  # Gold begins when this day ends
        ("3", "c1", day(20), "completed", 5.0, "US", ts(20)),
        ("4", "c1", day(20), "completed", 5.0, "US", ts(20)),
        ("4", "c1", day(20), "returned", 5.0, "US", ts(21)),   # its newest row isn't completed
        ("5", "c2", day(9), "completed", None, "US", ts(9)),
        ("6", "nobody", day(9), "completed", 7.0, "US", ts(9)),
        ("7", None, day(9), "completed", 7.0, "US", ts(9))], ORDERS.replace("decimal(18,2)", "double")).withColumn(
            "amount", F.col("amount").cast("decimal(18,2)"))
    got = {(r.order_fiscal_quarter, r.customer_tier): (r.orders, float(r.revenue_usd)) for r in tier_revenue_at_order(orders, customers).collect()}
    assert got == {("Q4-2023", "Silver"): (2, 11.0), ("Q4-2023", "Gold"): (1, 5.0), ("Q4-2023", None): (1, 0.0)}


def test_backlog_counts_requests_open_when_a_day_ends(spark):
    prs = spark.createDataFrame([
        ("1", "d1", "open", ts(2, 12), None, None, ts(2)),
        ("2", "d1", "merged", ts(1), ts(4), None, ts(4)),            # ends at midnight: open when 3 January ends
        ("2", "d1", "open", ts(1), None, None, ts(1)),
        ("3", "d1", "closed", ts(2, 1), None, ts(2, 9), ts(3)),      # opened and closed in one day
        ("4", "d1", "merged", ts(2), None, None, ts(3)),             # no time of ending
        ("5", "d9", "open", ts(2), None, None, ts(3)),               # author not on the roster
        ("6", "d2", "open", ts(20, month=12, year=2023), None, None, ts(1))],
        "pull_request_id string, author_id string, state string, opened_at timestamp, merged_at timestamp, closed_at timestamp, _loaded_at timestamp")
    roster = spark.createDataFrame([("t1", "T", "d1", dt.date(2023, 1, 1), False), ("t2", "U", "d1", dt.date(2024, 1, 2), True),
                                    ("t3", "V", "d2", dt.date(2023, 1, 1), True)],
                                   "team_id string, team_name string, developer_id string, start_date date, is_active boolean")
    rows = pull_request_backlog(prs, roster, dt.date(2024, 1, 1), dt.date(2024, 1, 4)).collect()
    got = {(r.team_id, r.backlog_date.day): (r.open_prs, r.mean_age_hours, r.beyond_sla) for r in rows}
    assert got == {("t1", 1): (1, 24.0, 0), ("t1", 2): (1, 48.0, 0), ("t1", 3): (1, 72.0, 1),
                   ("t2", 2): (1, 12.0, 0), ("t2", 3): (1, 36.0, 0), ("t2", 4): (1, 60.0, 1),
                   **{("t3", d): (1, 24.0 * (12 + d), 1) for d in (1, 2, 3, 4)}}


def test_projection_counts_customers_who_never_return(spark):
    rows = [("1", "a", dt.date(2023, 6, 30), "completed", "100.00"), ("2", "a", dt.date(2023, 7, 1), "completed", "50.00"),
            ("3", "b", dt.date(2023, 1, 5), "completed", "600.00"), ("4", "c", dt.date(2023, 7, 2), "completed", "9.00"),
            ("5", "a", dt.date(2024, 7, 1), "completed", "9.00"), ("6", "d", dt.date(2022, 7, 9), "returned", "9.00")]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, status string, amount string").selectExpr(
        "order_id", "customer_id", "order_date", "status", "CAST(amount AS DECIMAL(18,2)) AS amount", "'US' AS country", "TIMESTAMP '2024-07-01' AS _loaded_at")
    got = {r.value_segment: (r.customers, r.projected_usd, float(r.actual_usd), r.mean_abs_error)
           for r in projection_backtest(orders, dt.date(2023, 7, 1), dt.date(2024, 7, 1)).collect()}
    assert got == {"Low Value": (2, 1200.0, 50.0, 575.0), "Medium Value": (1, 1200.0, 0.0, 1200.0)}
