"""Upserts, incremental refreshes, histories and retention."""

import datetime as dt
import tempfile
from pathlib import Path
from metricforge.plans import maintenance as M
from metricforge.plans.monitoring import daily_team_totals, refresh_daily_totals, store_daily_totals

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 6, day, hour, tzinfo=UTC)


def fresh_dir():
    return tempfile.mkdtemp(prefix="mf-test-")


def _aware(v):
    return v.astimezone(UTC) if isinstance(v, dt.datetime) else v


def rows(df):
    out = [tuple(_aware(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_upsert_increment_records_cutoff(spark):
    root = fresh_dir()
    schema = "k string, v string, _loaded_at timestamp"
    src = spark.createDataFrame([("a", "1", ts(1)), ("a", "2", ts(5)), ("b", "1", ts(6))], schema)
    M.upsert_increment(spark, src, root + "/t", "k", root + "/s", until=ts(4))
    assert M.read_cutoff(spark, root + "/s") == ts(1)
    out = rows(M.upsert_increment(spark, src, root + "/t", "k", root + "/s"))
    assert [(k, v) for k, v, _ in out] == [("a", "2"), ("b", "1")]
    assert rows(M.upsert_increment(spark, src, root + "/t", "k", root + "/s")) == out


def test_snapshot_history_versions(spark):
    path = fresh_dir() + "/h"
    schema = "id string, tier string, _loaded_at timestamp"
    src = spark.createDataFrame([("a", "Gold", ts(1)), ("a", "Gold", ts(2)), ("a", None, ts(3)),
                                 ("a", None, ts(3)), ("a", "Gold", ts(4)), ("b", "x", ts(2))], schema)
    hist = M.refresh_history(spark, src, path, "id", ["tier"], "_loaded_at", buckets=4)
    got = rows(hist.select("id", "tier", "valid_from", "valid_to", "is_current"))
    assert got == [("a", None, ts(3), ts(4), False), ("a", "Gold", ts(1), ts(3), False),
                   ("a", "Gold", ts(4), None, True), ("b", "x", ts(2), None, True)]
    again = M.refresh_history(spark, src, path, "id", ["tier"], "_loaded_at", buckets=4)
    assert rows(again.select("id", "tier", "valid_from", "valid_to", "is_current")) == got
    more = src.union(spark.createDataFrame([("b", "y", ts(9))], schema))
    grown = M.refresh_history(spark, more, path, "id", ["tier"], "_loaded_at", buckets=4)
    assert ("b", "x", ts(2), ts(9), False) in rows(grown.select("id", "tier", "valid_from", "valid_to", "is_current"))


def test_retention(spark):
    df = spark.createDataFrame([(ts(1),), (dt.datetime(2023, 7, 2, tzinfo=UTC),),
                                (dt.datetime(2023, 7, 1, 23, tzinfo=UTC),)], "_loaded_at timestamp")
    kept = M.apply_retention(df, days=365, as_of=dt.date(2024, 7, 1)).count()
    assert kept == 2


def test_lookback_refresh_rewrites_only_recent_months(spark):
    path = fresh_dir() + "/totals"
    schema = "metric_date date, team_id string, service string, build_minutes double, failed_builds long, _loaded_at timestamp"
    d = dt.date
    old = spark.createDataFrame([(d(2024, 1, 5), "t", "s", 1.0, 1, ts(1)),
                                 (d(2024, 6, 10), "t", "s", 2.0, 0, ts(1)),
                                 (d(2024, 6, 11), "t", "s", 3.0, 0, ts(1))], schema)
    store_daily_totals(daily_team_totals(old), path)
    source = spark.createDataFrame([(d(2024, 1, 5), "t", "s", 100.0, 9, ts(20)),
                                    (d(2024, 6, 10), "t", "s", 5.0, 1, ts(20))], schema)
    out = refresh_daily_totals(spark, source, path, as_of=d(2024, 7, 1), days=90)
    got = rows(out)
    assert got == [("t", d(2024, 1, 5), 1.0, 1), ("t", d(2024, 6, 10), 5.0, 1)]


def test_merge_state_replay_is_skipped(spark):
    from metricforge.plans.customers import merge_customer_copies

    path = fresh_dir() + "/copies"
    schema = "customer_id string, first_name string, last_name string, customer_tier string, date_of_birth date, __copies long"
    d = dt.date(1990, 1, 1)
    first = spark.createDataFrame([("a", "A", "B", "Gold", d, 2)], schema)
    M.merge_state(spark, path, first, "customer_id", merge_customer_copies, ts(1), buckets=4)
    delta = spark.createDataFrame([("a", "A", "B", "Gold", d, 1), ("b", "C", "D", None, None, 1)], schema)
    M.merge_state(spark, path, delta, "customer_id", merge_customer_copies, ts(2), buckets=4)
    M.merge_state(spark, path, delta, "customer_id", merge_customer_copies, ts(2), buckets=4)
    got = sorted((r["customer_id"], r["__copies"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", 3), ("b", 1)]


def test_incremental_mart_equals_full_build(spark):
    from metricforge.plans.customers import customer_lifetime_value, customer_order_rollup, stage_customers, stage_orders
    from metricforge.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS
    from decimal import Decimal

    d = dt.date
    cust = spark.createDataFrame([
        ("a", "A", "X", None, d(1990, 5, 1), None, "Gold", ts(1)),
        ("a", "A", "X", None, d(1990, 5, 1), None, "Gold", ts(1)),
        ("b", "B", "Y", None, None, None, "Silver", ts(1)),
        ("b", "B", "Y", None, None, None, "Gold", ts(5)),
        ("c", "C", "Z", None, d(2001, 1, 1), None, None, ts(6))], RAW_CUSTOMERS)
    orders = spark.createDataFrame([
        ("o1", "a", d(2024, 1, 1), "completed", Decimal("10.00"), "card", "UK", ts(1)),
        ("o2", "b", d(2024, 2, 1), "completed", None, "card", "US", ts(2)),
        ("o3", "a", d(2024, 3, 1), "returned", Decimal("5.00"), "card", "US", ts(5)),
        ("o4", "b", d(2024, 5, 1), "completed", Decimal("7.00"), "card", "AU", ts(6)),
        ("o5", "zz", d(2024, 5, 1), "completed", Decimal("1.00"), "card", "US", ts(6))], RAW_ORDERS)
    root = fresh_dir()
    now = dt.datetime(2024, 7, 1, 6, tzinfo=UTC)
    M.refresh_customer_value(spark, cust, orders, root, until=ts(4), as_of=d(2024, 7, 1), now=now, buckets=4)
    inc = M.refresh_customer_value(spark, cust, orders, root, as_of=d(2024, 7, 1), now=now, buckets=4)
    full = customer_lifetime_value(customer_order_rollup(
        stage_customers(cust, as_of=d(2024, 7, 1), now=now), stage_orders(orders, now=now),
        as_of=d(2024, 7, 1)), now=now)
    assert rows(inc) == rows(full)


def test_history_notices_a_row_changed_in_place(spark):
    path, schema = fresh_dir() + "/h", "id string, tier string, _loaded_at timestamp"
    for tier in ("Gold", "Silver"):
        src = spark.createDataFrame([("a", tier, ts(1)), ("b", "x", ts(1))], schema)
        hist = M.refresh_history(spark, src, path, "id", ["tier"], "_loaded_at", buckets=4)
        assert sorted((r.id, r.tier) for r in hist.collect()) == [("a", tier), ("b", "x")]
    gone = M.refresh_history(spark, src.where("id = 'b'"), path, "id", ["tier"], "_loaded_at", buckets=64)
    assert [r.id for r in gone.where("id = 'b'").collect()] == ["b"]


def test_upsert_takes_rows_that_land_late_in_a_merged_load(spark):
    root, schema = fresh_dir(), "k string, v string, _loaded_at timestamp"
    first = [("a", "1", ts(1))]
    M.upsert_increment(spark, spark.createDataFrame(first, schema), root + "/t", "k", root + "/s")
    out = M.upsert_increment(spark, spark.createDataFrame([*first, ("b", "1", ts(1))], schema), root + "/t", "k", root + "/s")
    assert [r.k for r in out.orderBy("k").collect()] == ["a", "b"]


def test_lookback_starts_the_given_days_before(spark):
    from metricforge.plans.monitoring import recompute_lookback

    schema = "team_id string, metric_date date, total_minutes double, failed long"
    days = [dt.date(2024, 4, 1), dt.date(2024, 4, 2), dt.date(2024, 4, 3)]
    stored = spark.createDataFrame([("t", d, 1.0, 1) for d in days], schema)
    source = spark.createDataFrame([("t", d, 2.0, 2) for d in days], "team_id string, metric_date date, build_minutes double, failed_builds long")
    got = recompute_lookback(stored, source, daily_team_totals, as_of=dt.date(2024, 7, 1), days=90)
    assert [r.total_minutes for r in got.orderBy("metric_date").collect()] == [1.0, 2.0, 2.0]


def test_a_stopped_mart_refresh_counts_no_load_twice(spark, monkeypatch):
    import metricforge.plans.customers as customers
    from test_customers import NOW, AS_OF, D, customers_df, orders_df
    import pytest
    from pyspark.sql import functions as F

    def loads(n):
        """Orders of the first ``n`` loads, one a day."""
        cust = customers_df(spark, [("a", "Gold")]).withColumn("_loaded_at", F.lit(ts(1)))
        orders = [orders_df(spark, [("a", D(2024, 1, i), "completed", "10", "US")]).withColumn("_loaded_at", F.lit(ts(i)))
                  .withColumn("order_id", F.lit(f"o{i}")) for i in range(1, n + 1)]
        out = orders[0]
        for o in orders[1:]:
            out = out.unionByName(o)
        return cust, out

    root = fresh_dir()
    refresh = lambda n: M.refresh_customer_value(spark, *loads(n), root, as_of=AS_OF, now=NOW, buckets=2)
    refresh(1)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(customers, "store_mart", stop)
        with pytest.raises(RuntimeError):
            refresh(2)
    row = refresh(3).first()
    assert row.total_spent_usd == 30


def test_weeks_without_a_known_outcome_have_no_failed_share(spark):
    from metricforge.plans.delivery import weekly_deployments

    df = spark.createDataFrame([("s", ts(3), ts(4), None), ("t", ts(3), ts(4), True), ("t", ts(3), ts(4), None)],
                               "service string, committed_at timestamp, deployed_at timestamp, failed boolean")
    got = {r.service: (r.deployments, r.failed_share, r.median_lead_hours) for r in weekly_deployments(df).collect()}
    assert got == {"s": (1, None, 24.0), "t": (2, 1.0, 24.0)}


VERSIONED = "k string, v string, _loaded_at timestamp"


def test_purge_leaves_kept_days_alone(spark):
    path = fresh_dir() + "/t"
    M.store_by_load_day(spark.createDataFrame([("a", "1", ts(1)), ("b", "2", ts(2, 5)), ("b", "2", ts(2, 5)), ("c", "2", ts(2, 7)), ("d", "3", ts(3))], VERSIONED), path)
    kept = {p: p.stat().st_mtime_ns for p in Path(path).glob("load_day=2024-06-03/*.parquet")}
    for _ in range(2):
        out = M.purge_expired(spark, path, days=1, as_of=ts(3, 6))
        assert sorted(r.k for r in out.collect()) == ["c", "d"] and out.columns == ["k", "v", "_loaded_at"]
    assert kept == {p: p.stat().st_mtime_ns for p in Path(path).glob("load_day=2024-06-03/*.parquet")}


def test_purge_takes_one_task_a_day_and_reads_no_emptied_day(spark):
    path = fresh_dir() + "/t"
    rows = [("a", "1", ts(1)), ("b", None, ts(2)), (None, "3", ts(8)), ("d", "4", ts(9)), ("d", "4", ts(9)), ("e", "5", None)]
    M.store_by_load_day(spark.createDataFrame(rows, VERSIONED), path)
    sc = spark.sparkContext
    sc.setJobGroup("purge", "purge of two days")
    out = M.purge_expired(spark, path, days=1, as_of=ts(9))
    sc.setJobGroup("other", "other")
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("purge") for s in tracker.getJobInfo(j).stageIds]
    assert {s.numTasks for s in stages if s.name.startswith("parquet")} == {1}
    assert sorted(out.collect(), key=str) == sorted(spark.createDataFrame(rows[2:], VERSIONED).collect(), key=str)
    scan = out._jdf.queryExecution().executedPlan().toString()
    assert "load_day" in scan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert spark.read.parquet(path).count() == 4
