"""Operators against brute-force versions on small, skewed inputs."""

import datetime as dt

from pyspark.sql import functions as F

from metricforge.operators.cohorts import cohort_activity
from metricforge.operators.filters import filter_equals
from metricforge.operators.joins import attach_by_key
from metricforge.operators.latest import latest_per_key
from metricforge.operators.rolling import trailing_stats

import pytest


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(v) for v in r))


@pytest.mark.parametrize("collapse", [False, True])
def test_attach_by_key_hot_keys_equal_plain_join(spark, collapse):
    # one hot key holding most rows, some of them exact copies, and a NULL key
    rows = [("hot", i % 7) for i in range(300)] + [("hot", 1)] * 50 + [("a", 1), ("b", 2), (None, 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    table = df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("label", F.concat(F.lit("L"), "k"))
    keep = F.col("k").isNull() | (F.col("k") != "b")
    got = attach_by_key(df, table.where(keep), ["k"], "n", min_hot_rows=10, salts=4,
                        collapse_copies=collapse)
    lookup = {r.k: r.label for r in table.collect() if r.k != "b"}
    want = [(k, v, lookup[k]) for k, v in rows if k in lookup]
    want = sorted(want, key=lambda r: tuple(str(v) for v in r))
    assert sorted_rows(got.select("k", "v", "label")) == want


def test_latest_per_key(spark):
    t = dt.datetime
    df = spark.createDataFrame([("a", 1, t(2024, 1, 1)), ("a", 2, t(2024, 1, 3)), ("a", 3, t(2024, 1, 2)),
                                ("b", 4, None), ("b", 5, t(2024, 1, 1))], "k string, v int, ts timestamp")
    got = {r.k: r.v for r in latest_per_key(df, "k", "ts").collect()}
    assert got == {"a": 2, "b": 5}


def test_trailing_stats_brute_force(spark):
    d0 = dt.date(2024, 1, 1)
    days = [0, 1, 2, 5, 9, 10, 17]
    rows = [("g", d0 + dt.timedelta(days=d), float(d * d % 11)) for d in days] + [("h", d0, 4.0)]
    df = spark.createDataFrame(rows, "g string, d date, v double")
    got = {(r.g, r.d): r for r in trailing_stats(df, ["g"], "d", "v", 7).collect()}
    import statistics
    for g, d, _ in rows:
        window = [v for gg, dd, v in rows if gg == g and d - dt.timedelta(days=6) <= dd <= d]
        r = got[(g, d)]
        assert r.days_in_window == len(window)
        assert r.rolling_sum == pytest.approx(sum(window))
        assert r.rolling_mean == pytest.approx(sum(window) / len(window))
        sd = statistics.stdev(window) if len(window) > 1 else None
        assert (r.rolling_stddev is None) if sd is None else r.rolling_stddev == pytest.approx(sd)


def test_cohorts(spark):
    d = dt.date
    df = spark.createDataFrame([("a", d(2024, 1, 5)), ("a", d(2024, 1, 20)), ("a", d(2024, 3, 1)),
                                ("b", d(2024, 1, 9)), ("c", d(2024, 2, 2)), (None, d(2024, 1, 1))],
                               "e string, t date")
    out = cohort_activity(df, "e", F.trunc("t", "month"), "month", "cohort", "k", "active", "size")
    got = sorted((r.cohort, r.k, r.active, r.size, r.retention) for r in out.collect())
    assert got == [(d(2024, 1, 1), 0, 2, 2, 1.0), (d(2024, 1, 1), 2, 1, 2, 0.5), (d(2024, 2, 1), 0, 1, 1, 1.0)]


def test_filter_equals(spark):
    df = spark.createDataFrame([("completed", "UK"), ("completed", " UK"), ("Completed", "UK"), (None, "UK")],
                               "status string, country string")
    assert filter_equals(df, ["status", "country"], ["completed", "UK"]).count() == 1
    assert filter_equals(df, ["status", "country"], [None, "UK"]).count() == 3
    assert filter_equals(df, [], []).count() == 4
    with pytest.raises(ValueError):
        filter_equals(df, ["status"], [])


def test_row_numbers_match_window(spark):
    from pyspark.sql import Window
    from metricforge.operators.ranking import row_numbers

    rows = [(p, f"k{i:03d}" if i % 5 else None, i) for p in ("x", "y") for i in range(60)]
    df = spark.createDataFrame(rows, "p string, k string, i int")
    order = [F.col("k").asc_nulls_first(), F.col("i").asc()]
    got = row_numbers(df, ["p"], order, "rn", parts=5)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("p").orderBy(*order)))
    assert sorted_rows(got.select("p", "k", "i", "rn")) == sorted_rows(want.select("p", "k", "i", "rn"))


def test_exact_median_brute_force(spark):
    import statistics

    from metricforge.operators.quantiles import exact_median

    rows = [("a", float(v)) for v in (5, 1, 3, 3, 9)] + [("b", float(v)) for v in (2, 8, 8, 4)]
    rows += [("c", None), ("d", 7.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], F.col("v"), "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got == want
