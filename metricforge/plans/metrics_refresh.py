"""Nightly refresh of the stored engineering metrics from newly loaded rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.functions.dates import week_start
from metricforge.plans import runs
from metricforge.plans.engineering import developer_productivity, engineering_metrics
from metricforge.plans.maintenance import new_loads, read_cutoff, record_cutoff
from metricforge.session import ensure_checkpoint_dir
from metricforge.sources.files import read_table, write_table
from metricforge.sources.versions import current_version

WEEK = ["developer_id", "week_start"]


def commit_weeks(commits: DataFrame) -> DataFrame:
    """The developer-week of every commit with an author."""
    return commits.where(F.col("author_id").isNotNull()).select(
        "commit_id", F.col("author_id").alias("developer_id"), week_start(F.col("committed_at")).alias("week_start"))


def merge_weeks(prs: DataFrame) -> DataFrame:
    """The developer-week of every version of a pull request that has a merge time."""
    return prs.where(F.col("merged_at").isNotNull()).select(
        "pull_request_id", F.col("author_id").alias("developer_id"), week_start(F.col("merged_at")).alias("week_start"))


def touched_weeks(commits: DataFrame, prs: DataFrame, new_commits: DataFrame, new_changes: DataFrame, new_prs: DataFrame) -> DataFrame:
    """Developer-weeks whose figures the new rows may change: those of new commits, of
    commits with new file changes, and of all versions of pull requests with a new one."""
    changed = commit_weeks(commits).join(new_changes.select("commit_id").distinct(), "commit_id", "left_semi")
    moved = merge_weeks(prs).join(new_prs.select("pull_request_id").distinct(), "pull_request_id", "left_semi")
    return commit_weeks(new_commits).select(*WEEK).union(changed.select(*WEEK)).union(moved.select(*WEEK)).distinct()


def productivity_of(weeks: DataFrame, commits: DataFrame, changes: DataFrame, prs: DataFrame) -> DataFrame:
    """:func:`developer_productivity` of the developer-weeks in ``weeks`` only, from
    the rows that these need."""
    ids = commit_weeks(commits).join(weeks, WEEK, "left_semi").select("commit_id").distinct()
    requests = merge_weeks(prs).join(weeks, WEEK, "left_semi").select("pull_request_id").distinct()
    found = developer_productivity(commits.join(ids, "commit_id", "left_semi"), changes.join(ids, "commit_id", "left_semi"),
                                   prs.join(requests, "pull_request_id", "left_semi"))
    return found.join(weeks, WEEK, "left_semi")


def refresh_engineering_metrics(spark: SparkSession, commits: DataFrame, changes: DataFrame, prs: DataFrame, roster: DataFrame,
                                root: str, *, until: dt.datetime | None = None) -> DataFrame:
    """Bring the engineering metrics stored under ``root`` up to date with rows loaded
    since the last refresh (and before ``until``), and return them.

    Only developer-weeks that new rows touch are computed again; one that is left
    without commits and merged requests disappears. Teams are attached anew, as the
    roster has no load times. Both tables change in one step each and the load times
    are recorded last, so a stopped refresh is simply repeated: taking the same rows
    again changes nothing.
    """
    ensure_checkpoint_dir(spark)
    weeks_path, metrics_path = f"{root}/developer_weeks", f"{root}/engineering_metrics"
    sources = {"commits": commits, "changes": changes, "prs": prs}
    cutoffs = {name: read_cutoff(spark, f"{root}/loaded/{name}") for name in sources}
    # More rows of the last load time may have landed since, so it is read again.
    new = {name: new_loads(rows, cutoffs[name], until, again=True) for name, rows in sources.items()}
    newest = {name: rows.agg(F.max("_loaded_at")).first()[0] for name, rows in new.items()}
    newest = {name: at.astimezone(runs.UTC) for name, at in newest.items() if at is not None}
    # Rows that land while the refresh runs are left for the next one.
    known = {name: rows.where(F.col("_loaded_at") <= F.lit(newest.get(name, cutoffs[name]))) for name, rows in sources.items()}
    new = {name: rows.where(F.col("_loaded_at") <= F.lit(newest.get(name, cutoffs[name]))) for name, rows in new.items()}
    if current_version(spark, weeks_path) is None:
        weeks = developer_productivity(**known)
    else:
        touched = touched_weeks(known["commits"], known["prs"], *new.values()).checkpoint()
        kept = read_table(spark, weeks_path).join(touched, WEEK, "left_anti")
        weeks = kept.unionByName(productivity_of(touched, **known))
    write_table(weeks.where(F.col("developer_id").isNotNull()), weeks_path)
    write_table(engineering_metrics(read_table(spark, weeks_path), roster), metrics_path)
    for name, at in newest.items():
        record_cutoff(spark, f"{root}/loaded/{name}", at)
    return read_table(spark, metrics_path)
