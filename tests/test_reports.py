"""Scorecards, risk by folder, staged commits, failing values and QC reports,
against values computed by hand."""

import datetime as dt

import pytest
from metricforge.plans.engineering import stage_commits
from metricforge.plans.qc_reports import group_changes, status_history
from metricforge.plans.scorecard import change_failure_by_directory, team_scorecard
from metricforge.plans.suites import source_freshness
from metricforge.sources.catalog import Catalog

UTC = dt.timezone.utc
DEPLOYMENTS = "deployment_id long, service string, commit_id string, committed_at timestamp, deployed_at timestamp, failed boolean"
INCIDENTS = "incident_id long, service string, deployment_id long, opened_at timestamp, resolved_at timestamp, _loaded_at timestamp"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def deployments(spark):
    return spark.createDataFrame([
        (1, "s1", "c1", ts(1), ts(2), True), (2, "s1", "c1", ts(1), ts(1, 2), False), (3, "s2", "c2", ts(1), ts(1, 10), None),
        (4, "s9", "c9", ts(1), ts(2), True), (5, "s2", None, None, ts(9), True), (1, "s1", "c1", ts(1), ts(2), True)], DEPLOYMENTS)


@pytest.fixture(scope="module")
def incidents(spark):
    return spark.createDataFrame([
        (7, "s1", 1, ts(2), None, ts(2)), (7, "s1", 1, ts(2), ts(2, 4), ts(3)), (8, "s2", 3, ts(2), ts(2, 2), ts(3)),
        (9, "s2", 3, ts(2), None, ts(3)), (10, "s1", None, ts(2), ts(2, 9), ts(3)), (8, "s2", 3, ts(2), ts(2, 2), ts(3))], INCIDENTS)


def test_deployments_count_once_in_each_folder(spark, deployments, incidents):
    changes = spark.createDataFrame([("c1", "src/a"), ("c1", "src/b"), ("c1", "src/a"), ("c1", "README"), ("c2", "src/a"), ("c2", None), ("c3", "lib/x")],
                                    "commit_id string, file_path string")
    got = {r.top_directory: tuple(r)[1:] for r in change_failure_by_directory(deployments, changes, incidents).collect()}
    assert got == {"src": (3, 1, 0.5, 3, 3.0), "README": (2, 1, 0.5, 1, 4.0)}


def test_team_figures_pool_all_services(spark, deployments, incidents):
    owners = spark.createDataFrame([("s1", "old", dt.date(2024, 1, 1)), ("s1", "t", dt.date(2024, 1, 2)), ("s2", "t", dt.date(2024, 1, 1))],
                                   "service string, team_id string, metric_date date")
    weeks = spark.createDataFrame([("t", dt.date(2024, 1, 1), 3, 1, 2.0, None), ("t", dt.date(2024, 1, 1), 1, 0, None, None),
                                   ("u", dt.date(2024, 1, 1), 1, 0, 1.0, 4.0)],
                                  "team_id string, week_start date, commits long, merged_prs long, velocity double, complexity double")
    got = {(r.team_id, r.week_start.day): tuple(r)[2:] for r in team_scorecard(weeks, deployments, incidents, owners).collect()}
    assert got == {
        ("t", 1): (2, 4, 1, 2.0, None, 3, 10.0, 0.5, 3, 5.0),  # lead hours 24, 2 and 10: no mean of medians
        ("t", 8): (0, 0, 0, None, None, 1, None, 1.0, 0, None),
        ("u", 1): (1, 1, 0, 1.0, 4.0, 0, None, None, 0, None)}


def test_commits_match_the_only_developer_with_their_email(spark):
    # Made-up addresses.
    roster = spark.createDataFrame([("d1", " A@x.org"), ("d1", "a@X.org"), ("d2", "two@x.org"), ("d3", "TWO@x.org"), ("d4", None)],
                                   "developer_id string, developer_email string")
    commits = spark.createDataFrame([("1", None, "a@x.org "), ("2", None, "two@x.org"), ("3", "ext", "a@x.org"), ("4", None, None), ("1", None, "a@x.org ")],
                                    "commit_id string, author_id string, author_email string").selectExpr(
        "*", "true AS is_merge_commit", "TIMESTAMP '2024-01-01' AS committed_at", "'m' AS message")
    out = stage_commits(commits, roster)
    assert "author_email" not in out.columns
    assert {r.commit_id: (r.developer_id, r.matched_by) for r in out.collect()} == {
        "1": ("d1", "email"), "2": (None, None), "3": ("ext", "id"), "4": (None, None)} and out.count() == 4


def test_new_and_missing_groups_of_a_check(spark):
    day = lambda d: dt.date(2024, 1, d)
    sales = spark.createDataFrame([
        (day(9), "both", 6.0), (day(9), "both", 4.0), (day(8), "both", 4.0), (day(6), "both", 6.0), (day(5), "both", 90.0), (day(9), "new", 1.0),
        (day(7), "gone", 3.0), (day(9), None, None), (day(8), None, 2.0), (day(8), "zero", 0.0), (day(9), "zero", 1.0), (day(5), "old", 1.0)],
        "d date, g string, v double")
    checks = spark.createDataFrame([("c", "g", "SALES", "d", "v", "g", "N", "N", "1=1", 3, 3.0, 2.0, -3.0, -2.0, 1, "Y")],
        "t_cntl_typ string, t_cntl_grp string, t_table_view_name string, t_date_field string, t_metric_column string, t_group_1 string, t_group_2 string, "
        "t_group_3 string, t_where_clause string, i_sample_size int, i_fail_above_th double, i_warn_above_th double, i_fail_below_th double, "
        "i_warn_below_th double, i_id long, active_check string")
    rows = group_changes(checks, Catalog(spark, "nowhere", {"sales": sales})).collect()
    assert {r.qc_group1: (r.presence, r.current_value, r.historical_avg, r.pct_change, r.last_seen.day) for r in rows} == {
        "both": ("both", 10.0, 5.0, 1.0, 9), "new": ("new", 1.0, None, None, 9), "gone": ("missing", 0.0, 3.0, -1.0, 7),
        None: ("both", None, 2.0, None, 9), "zero": ("both", 1.0, 0.0, None, 9)}
    assert group_changes(checks.limit(0), Catalog(spark, "nowhere")).count() == 0


def test_status_history_keeps_runs_in_order(spark):
    rows = [(1, None, "FAIL", 3), (1, None, "PASS", 1), (1, None, "FAIL", 2), (1, "a", "WARN", 2)]
    results = spark.createDataFrame([(i, g, None, None, s, dt.date(2024, 6, d)) for i, g, s, d in rows],
                                    "i_id long, qc_group1 string, qc_group2 string, qc_group3 string, qc_status string, run_date date")
    got = {r.qc_group1: r for r in status_history(results).collect()}
    assert got[None].statuses == ["PASS", "FAIL", "FAIL"] and [d.day for d in got[None].run_dates] == [1, 2, 3]
    assert (got[None].first_fail.day, got[None].first_warn, got["a"].first_warn.day) == (2, None, 2)


def test_freshness_needs_a_load_time(spark):
    with pytest.raises(ValueError, match="table t has no column _loaded_at"):
        source_freshness({"t": spark.range(1)}, (("t", 24, 36),))
