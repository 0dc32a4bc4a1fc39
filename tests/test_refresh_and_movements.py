"""Revenue movements and restatements, code ownership, load-date monitoring and the
refresh of engineering metrics, against values computed by hand."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest

from metricforge.plans.columns import monitor_columns
from metricforge.plans.engineering import developer_productivity, engineering_metrics
from metricforge.plans.forecast import customer_value_forecast_job, forecast_spend
from metricforge.plans.metrics_refresh import refresh_engineering_metrics
from metricforge.plans.ownership import code_ownership
from metricforge.plans.revenue import revenue_bridge, revenue_restatement

UTC = dt.timezone.utc
ORDERS = "order_id string, customer_id string, order_date date, status string, amount decimal(18,2), country string, _loaded_at timestamp"


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(i, customer, day, amount, loaded=None, status="completed"):
    return (i, customer, dt.date.fromisoformat(day), status, None if amount is None else D(amount), None, at(loaded or f"{day} 12:00"))


def test_bridge_counts_each_customer_once_a_quarter(spark):
    rows = [order("1", "a", "2023-04-01", 10), order("2", "a", "2023-06-30", 5), order("3", "b", "2023-05-01", 7), order("4", "c", "2023-05-01", None),
            order("5", "a", "2023-07-01", 20), order("6", "b", "2023-10-01", 4), order("7", "a", "2023-12-31", 1), order("8", "d", "2024-04-01", 3),
            order("9", None, "2023-07-01", 99), order("10", "d", "2023-07-01", 99, status="Completed"), order("11", "d", "2023-07-01", 99),
            order("11", "d", "2023-07-01", 99, "2023-09-01 00:00", "returned")]
    got = {r.fiscal_quarter: tuple(r)[1:] for r in revenue_bridge(spark.createDataFrame(rows + rows[:3], ORDERS)).collect()}
    assert got == {"Q1-2023": (0, 22, 0, 0, 0, 0, 22, 3, 0, 0), "Q2-2023": (22, 0, 0, 5, 0, -7, 20, 0, 0, 2),
                   "Q3-2023": (20, 0, 4, 0, -19, 0, 5, 0, 1, 0), "Q1-2024": (0, 3, 0, 0, 0, 0, 3, 1, 0, 0)}
    for opening, *moves, closing, _, _, _ in got.values():
        assert opening + sum(moves) == closing
    assert revenue_bridge(spark.createDataFrame([], ORDERS)).count() == 0


def test_restated_months(spark):
    rows = [order("1", "a", "2023-01-05", 10), order("2", "a", "2023-01-31", 5, "2023-02-01 05:59"), order("3", "a", "2023-01-31", 7, "2023-02-01 06:00"),
            order("4", None, "2023-01-02", 1, "2023-05-02 00:00"), order("1", "a", "2023-01-05", 10, "2023-04-20 00:00", "returned"),
            order("5", "a", "2023-01-09", 2, status="processing"), order("5", "a", "2023-01-09", 2, "2023-01-10 00:00")]
    got = {r.run_date.month: tuple(r)[2:] for r in revenue_restatement(
        spark.createDataFrame(rows + rows, ORDERS), dt.date(2022, 12, 1), dt.date(2023, 6, 1)).collect()}
    # The return of 20 April concerns a day over 90 days before the run of 1 May.
    assert got == {2: (3, 17, None, None), 3: (4, 24, 7, 0), 4: (4, 24, 0, 0), 5: (3, 14, -10, -10), 6: (4, 15, 1, 1)}


def test_owners_of_folders(spark):
    commits = spark.createDataFrame([("1", "d1"), ("2", "d1"), ("3", "d2"), ("4", "d3"), ("5", None), ("1", "d1"), ("6", "ext")], "commit_id string, author_id string").selectExpr(
        "*", "CAST(NULL AS STRING) AS author_email", "false AS is_merge_commit", "TIMESTAMP '2024-01-01' AS committed_at", "'m' AS message")
    changes = spark.createDataFrame([("1", "src/main/x"), ("1", "src/main/y"), ("2", "src/z"), ("3", "src/z"), ("4", "src/main/x"), ("5", "src/x"),
                                     ("6", "doc/a"), ("6", "README"), ("1", None), ("9", "src/x")], "commit_id string, file_path string")
    day = dt.date(2024, 1, 1)
    roster = spark.createDataFrame([("d1", day, "t1", False), ("d1", day, "t2", True), ("d2", day, "t1", None), ("d3", day, "t1", True)],
                                   "developer_id string, start_date date, team_id string, is_active boolean").selectExpr("*", "CAST(NULL AS STRING) AS developer_email")
    got = {r.folder: tuple(r)[1:] for r in code_ownership(commits, changes, roster).collect()}
    # Half of the commits is not more than half of them.
    assert got == {"src": (4, 3, 0.5, 2, 0.75), "src/main": (2, 2, 0.5, 2, 1.0), "doc": (1, 1, 1.0, 1, 0.0)}


def test_a_commit_counts_once_in_a_folder_of_many_paths(spark):
    paths = ["a/b/x", "a-b/x", "a/b-c/x", "a/b/c/x", "a/b/c/y", "a b/x", "a/x", "/a/x", "//x", "a//b/x", "ä/é/x", "a/b\n/x", "A/x", "x", "", None]
    changes = [(str(i), p) for i in range(4) for p in paths[i:]] * 2 + [(None, "a/x"), ("9", "a/x")]
    commits = spark.createDataFrame([(str(i), f"d{i % 3}") for i in range(4)] + [("7", "d1"), (None, "d1")], "commit_id string, author_id string").selectExpr(
        "*", "CAST(NULL AS STRING) AS author_email", "false AS is_merge_commit", "TIMESTAMP '2024-01-01' AS committed_at", "'m' AS message")
    roster = spark.createDataFrame([], "developer_id string, start_date date, team_id string, is_active boolean, developer_email string")
    touched = {(c, "/".join(p.split("/")[:i])) for c, p in changes if c in set("0123") and p for i in range(1, p.count("/") + 1)}
    want = {f: (sum(g == f for _, g in touched), len({int(c) % 3 for c, g in touched if g == f})) for _, f in touched}
    owners = code_ownership(commits, spark.createDataFrame(changes, "commit_id string, file_path string"), roster)
    # Folders are shuffled as counts for each developer, not for each commit.
    assert not re.search(r"hashpartitioning\(commit_id#\d+, folder#\d+", owners._jdf.queryExecution().executedPlan().toString())
    assert {r.folder: (r.commits, r.developers) for r in owners.collect()} == want


def test_first_null_of_a_column_is_an_anomaly(spark):
    def load(day, *values):
        return [(v, at("2024-01-01 23:59") + dt.timedelta(days=day)) for v in values]

    rows = load(0, "a", "") + load(1, "b", "b") + load(3, "c", None) + load(29, "x") + load(80, None)
    got = {(r.metric_name, r.column_name, r.load_date): tuple(r)[4:] for r in monitor_columns({"t": spark.createDataFrame(rows, "v string, _loaded_at timestamp")}).collect()}
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    assert got["null_share", "v", day(0)] == (0.0, None, None, None, False) and got["null_share", "v", day(1)] == (0.0, 0.0, None, None, False)
    assert got["null_share", "v", day(3)] == (0.5, 0.0, 0.0, None, True)
    assert got["null_share", "v", day(29)][:3] == (0.0, 0.25, pytest.approx(0.125 ** 0.5)) and got["null_share", "v", day(80)] == (1.0, None, None, None, False)
    assert got["row_count", None, day(29)] == (1.0, 2.0, 0.0, None, True) and len(got) == 10


def test_refreshed_metrics_equal_a_rebuild(spark, tmp_path):
    old, new = at("2024-01-20 00:00"), at("2024-02-02 00:00")
    commits = spark.createDataFrame([("1", "d1", at("2024-01-02 10:00"), old), ("2", "d1", at("2024-01-03 10:00"), new), ("3", "d2", at("2024-01-09 10:00"), old),
                                     ("3", "d2", at("2024-01-09 10:00"), old)], "commit_id string, author_id string, committed_at timestamp, _loaded_at timestamp").selectExpr("*", "false AS is_merge_commit")
    changes = spark.createDataFrame([("1", "a", 3, old), ("3", "b", 7, new), ("2", "a", 1, old)], "commit_id string, file_path string, lines_added int, _loaded_at timestamp").selectExpr(
        "*", "0 AS lines_deleted", "'source' AS file_type")
    prs = spark.createDataFrame([  # the first moves to another week, the second is not merged after all
        ("p", "d1", "merged", at("2024-01-16 00:00"), old), ("p", "d1", "merged", at("2024-01-23 00:00"), new),
        ("q", "d2", "merged", at("2024-01-16 00:00"), old), ("q", "d2", "closed", None, new)],
        "pull_request_id string, author_id string, state string, merged_at timestamp, _loaded_at timestamp")
    roster = spark.createDataFrame([(d, dt.date(2023, 1, 1), "t", "T", True) for d in ("d1", "d2")],
                                   "developer_id string, start_date date, team_id string, team_name string, is_active boolean")

    def rows(df):
        return sorted(df.collect(), key=lambda r: (r.developer_id, r.week_start))

    first = refresh_engineering_metrics(spark, commits, changes, prs, roster, str(tmp_path), until=new)
    assert [(r.developer_id, r.week_start.day, r.commits) for r in rows(first)] == [("d1", 1, 1), ("d1", 15, 0), ("d2", 8, 1), ("d2", 15, 0)]
    want = rows(engineering_metrics(developer_productivity(commits, changes, prs), roster))
    for _ in range(2):
        got = rows(refresh_engineering_metrics(spark, commits, changes, prs, roster, str(tmp_path)))
        assert got == want and [(r.developer_id, r.week_start.day, r.commits) for r in got] == [("d1", 1, 2), ("d1", 22, 0), ("d2", 8, 1)]


def test_forecast_learns_from_the_year_before(spark):
    rows = [order("1", "a", "2022-06-01", 10), order("2", "a", "2022-08-01", 50), order("3", "b", "2023-06-01", 999), order("4", "b", "2023-07-01", 30),
            order("5", "b", "2024-07-01", 77), order("6", "c", "2024-06-30", -5), order("7", None, "2023-01-01", 1)]
    cutoffs = dt.date(2023, 7, 1), dt.date(2024, 7, 1)
    got = {(r.cutoff.year, r.customer_id): tuple(r)[2:] for r in forecast_spend(spark.createDataFrame(rows + rows, ORDERS), *cutoffs).collect()}
    # b looks in 2023 like a did in 2022: one order, a month ago. a is in a band that nobody was in.
    assert got[2023, "b"] == (pytest.approx(50), 12 * 999.0, 30) and got[2023, "a"] == (pytest.approx(12 * 60 / 13), pytest.approx(12 * 60 / 13), 0)
    assert got[2024, "c"] == (pytest.approx(30), -60.0, None) and set(got) == {(2023, "a"), (2023, "b"), (2024, "a"), (2024, "b"), (2024, "c")}
    later = rows + [order("8", "b", "2023-09-01", 10 ** 6)]
    assert {(r.customer_id, r.forecast_usd) for r in forecast_spend(spark.createDataFrame(later, ORDERS), *cutoffs).where("actual_usd IS NOT NULL").collect()} == {
        (c, v[0]) for (year, c), v in got.items() if year == 2023}


def test_forecast_beats_the_flat_projection(spark, sf001):
    past = customer_value_forecast_job(spark, sf001).where("actual_usd IS NOT NULL").toPandas().astype({"actual_usd": float})
    assert len(past) > 500 and past.forecast_usd.min() >= 0
    error = {c: (past[c] - past.actual_usd).abs().mean() for c in ("forecast_usd", "projected_usd")}
    order_of = {c: past[c].rank().corr(past.actual_usd.rank()) for c in error}
    assert error["forecast_usd"] < 0.95 * error["projected_usd"] and order_of["forecast_usd"] > order_of["projected_usd"] + 0.03
