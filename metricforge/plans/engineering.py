"""Engineering activity: change complexity, developer productivity, code
health, review flow, cohorts and team roll-ups.

Definitions are this library's own; the commit, file-change, pull-request
and roster tables are those of :mod:`metricforge.sources.schemas`.

File changes are always reduced per commit (or per commit and folder)
before they meet the commits table: the join is then one-to-one on commit
id, and a single huge commit (a vendored dependency, say) is combined
map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.functions.dates import hours_between, week_start
from metricforge.functions.engineering import complexity_score, top_directory
from metricforge.functions.privacy import hash_email
from metricforge.operators.anomalies import detect_anomalies
from metricforge.operators.cohorts import cohort_activity
from metricforge.operators.joins import attach_by_key, null_safe_join
from metricforge.operators.quantiles import exact_median
from metricforge.operators.latest import latest_per_key
from metricforge.plans import runs
from metricforge.sources.catalog import read_source

VELOCITY_THRESHOLD = 2.0
VELOCITY_WARN = True
DEBT_SCORE = 6.0
REVIEW_SLA_HOURS = 48.0


def scored_changes(changes: DataFrame) -> DataFrame:
    """File changes with ``changes`` (added + deleted, NULL if either is)
    and ``complexity_score``."""
    total = F.col("lines_added") + F.col("lines_deleted")
    return changes.withColumn("changes", total).withColumn(
        "complexity_score", complexity_score(F.col("file_path"), F.col("changes"),
                                             F.col("file_type")))


def file_complexity_scores(changes: DataFrame) -> DataFrame:
    """Every file change scored (repeats kept)."""
    return scored_changes(changes).select("commit_id", "file_path", "file_type", "changes",
                                          "complexity_score")


def author_commits(commits: DataFrame) -> DataFrame:
    """Distinct commits with an author, with their week and UTC date."""
    return (commits.where(F.col("author_id").isNotNull()).dropDuplicates(["commit_id"])
            .withColumn("week_start", week_start(F.col("committed_at")))
            .withColumn("commit_date", F.to_date(F.col("committed_at"))))


def merged_pull_requests(prs: DataFrame) -> DataFrame:
    """Current state of each pull request, merged ones only."""
    return latest_per_key(prs, "pull_request_id", "_loaded_at").where(F.col("state") == "merged")


def developer_productivity(commits: DataFrame, changes: DataFrame, prs: DataFrame) -> DataFrame:
    """Per developer and week with a commit or a merged pull request:
    commits, active days, velocity (non-merge commits per active day),
    merged pull requests, impact (sum of change scores) and complexity
    (their mean)."""
    c = author_commits(commits)
    per_commit = (scored_changes(changes.dropDuplicates()).groupBy("commit_id")
                  .agg(F.sum("complexity_score").alias("__s"),
                       F.count("complexity_score").alias("__n")))
    work = (c.join(per_commit, "commit_id", "left")
            .groupBy(F.col("author_id").alias("developer_id"), "week_start")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.countDistinct("commit_date").cast("int").alias("active_days"),
                 F.count_if(~F.coalesce(F.col("is_merge_commit"), F.lit(False))).alias("__plain"),
                 F.sum("__s").alias("impact"), F.sum("__n").alias("__scored")))
    merged = (merged_pull_requests(prs)
              .groupBy(F.col("author_id").alias("developer_id"),
                       week_start(F.col("merged_at")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("merged_prs")))
    j = work.join(merged.where(F.col("week_start").isNotNull()), ["developer_id", "week_start"], "full")
    days = F.coalesce(F.col("active_days"), F.lit(0))
    return j.select(
        "developer_id", "week_start",
        F.coalesce(F.col("commits"), F.lit(0)).cast("long").alias("commits"),
        days.cast("int").alias("active_days"),
        F.when(days > 0, F.col("__plain") / days).alias("velocity"),
        F.coalesce(F.col("merged_prs"), F.lit(0)).cast("long").alias("merged_prs"),
        F.when(F.col("__scored") > 0, F.col("impact")).alias("impact"),
        F.when(F.col("__scored") > 0, F.col("impact") / F.col("__scored")).alias("complexity"),
    )


def code_health(commits: DataFrame, changes: DataFrame, debt_score: float = DEBT_SCORE) -> DataFrame:
    """Per top-level folder and week: files changed, non-negative lines
    added and deleted, churn rate, mean complexity and the share of scored
    changes above ``debt_score``."""
    added, deleted = F.col("lines_added"), F.col("lines_deleted")
    s = F.col("complexity_score")
    per_commit_dir = (
        scored_changes(changes.dropDuplicates()).where(F.col("file_path").isNotNull())
        .groupBy("commit_id", top_directory(F.col("file_path")).alias("top_directory"))
        .agg(F.count(F.lit(1)).alias("files"),
             F.sum(F.when(added >= 0, added)).alias("added"),
             F.sum(F.when(deleted >= 0, deleted)).alias("deleted"),
             F.sum(s).alias("score_sum"), F.count(s).alias("scored"),
             F.count_if(s > debt_score).alias("debt")))
    c = commits.dropDuplicates(["commit_id"]).select(
        "commit_id", week_start(F.col("committed_at")).alias("week_start"))
    g = (per_commit_dir.join(c, "commit_id").groupBy("top_directory", "week_start")
         .agg(F.sum("files").alias("files_changed"),
              F.coalesce(F.sum("added"), F.lit(0)).alias("lines_added"),
              F.coalesce(F.sum("deleted"), F.lit(0)).alias("lines_deleted"),
              F.sum("score_sum").alias("score_sum"), F.sum("scored").alias("scored"),
              F.sum("debt").alias("debt")))
    total = F.col("lines_added") + F.col("lines_deleted")
    scored = F.col("scored")
    return g.select(
        "top_directory", "week_start", F.col("files_changed").cast("long"),
        F.col("lines_added").cast("long"), F.col("lines_deleted").cast("long"),
        F.when(total != 0, F.col("lines_deleted") / total).alias("churn_rate"),
        F.when(scored > 0, F.col("score_sum") / scored).alias("avg_complexity"),
        F.when(scored > 0, F.col("debt") / scored).alias("debt_ratio"))


def daily_churn(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Lines changed per top-level folder and UTC commit date (NULL parts
    count 0, negatives kept); NULL paths are skipped."""
    lines = F.coalesce(F.col("lines_added"), F.lit(0)) + F.coalesce(F.col("lines_deleted"), F.lit(0))
    per_commit_dir = (changes.dropDuplicates().where(F.col("file_path").isNotNull())
                      .groupBy("commit_id", top_directory(F.col("file_path")).alias("top_directory"))
                      .agg(F.sum(lines).alias("lines")))
    c = commits.dropDuplicates(["commit_id"]).select(
        "commit_id", F.to_date(F.col("committed_at")).alias("metric_date"))
    return (per_commit_dir.join(c, "commit_id").groupBy("top_directory", "metric_date")
            .agg(F.sum("lines").cast("long").alias("lines_changed")))


def churn_spikes(commits: DataFrame, changes: DataFrame, *, as_of=None,
                 lookback_days: int = 28, z_threshold: float = 3.0) -> DataFrame:
    """Folders whose changed lines on ``as_of`` are a z-score spike against
    their days since ``as_of - lookback_days``."""
    return detect_anomalies(daily_churn(commits, changes), "lines_changed", ["top_directory"],
                            lookback_days, z_threshold, "metric_date", runs.today_or_clock(as_of))


def velocity_alerts(productivity: DataFrame, threshold: float = VELOCITY_THRESHOLD,
                    warn: bool = VELOCITY_WARN) -> DataFrame:
    """Developer-weeks with velocity below ``threshold``; severity ``warn``
    when the warning switch is on, else ``error``."""
    return (productivity.where(F.col("velocity") < threshold)
            .select("developer_id", "week_start", "velocity",
                    F.lit("warn" if warn else "error").alias("severity")))


def review_bottlenecks(prs: DataFrame, *, sla_hours: float = REVIEW_SLA_HOURS,
                       now=None) -> DataFrame:
    """Current pull requests whose time to merge, or age while open, exceeds
    the SLA. Closed unmerged requests are skipped."""
    now = runs.now_or_clock(now)
    cur = latest_per_key(prs, "pull_request_id", "_loaded_at")
    hours = (F.when(F.col("state") == "merged", hours_between(F.col("opened_at"), F.col("merged_at")))
             .when(F.col("state") == "open", hours_between(F.col("opened_at"), F.lit(now))))
    return (cur.withColumn("hours_open", hours).where(F.col("hours_open") > sla_hours)
            .select("pull_request_id", "author_id", "state", "opened_at", "hours_open"))


def membership_at(rows: DataFrame, roster: DataFrame, day) -> DataFrame:
    """Attach to each row the roster row of its ``developer_id`` with the
    latest ``start_date`` on or before ``day`` (a column); rows without one
    are dropped. Adds ``team_id``, ``team_name``, ``is_active``.

    Candidate memberships are joined with :func:`attach_by_key`, so a
    developer (or automation account) with a large share of the rows is
    spread over salted sub-keys instead of one task.
    """
    keys = list(rows.columns)
    per_dev = rows.groupBy("developer_id").agg(F.count(F.lit(1)).alias("__rows"))
    r = (roster.select("developer_id", "start_date", "team_id", "team_name", "is_active")
         .join(per_dev, "developer_id"))
    cand = attach_by_key(rows, r, ["developer_id"], "__rows").where(F.col("start_date") <= day)
    best = cand.groupBy(*keys).agg(F.max(F.struct("start_date", "team_id", "team_name",
                                                  "is_active")).alias("__m"))
    return best.select(*keys, "__m.team_id", "__m.team_name", "__m.is_active")


def engineering_metrics(productivity: DataFrame, roster: DataFrame) -> DataFrame:
    """Developer-weeks of active roster members with their team, from the
    week their membership started."""
    m = membership_at(productivity, roster, F.date_add(F.col("week_start"), 6))
    return m.where(F.coalesce(F.col("is_active"), F.lit(False))).drop("is_active")


def team_performance(metrics: DataFrame) -> DataFrame:
    """Mean velocity and complexity per team over all its developer-weeks."""
    return metrics.groupBy("team_name").agg(F.avg("velocity").alias("avg_velocity"),
                                            F.avg("complexity").alias("avg_complexity"))


def review_cycle_by_team(prs: DataFrame, roster: DataFrame) -> DataFrame:
    """Merged pull requests per author's team (membership at merge date,
    active or not) and week, with mean and median reported review time
    (NULL and negative times ignored)."""
    merged = merged_pull_requests(prs).select(
        F.col("author_id").alias("developer_id"), "pull_request_id", "merged_at",
        "review_cycle_time").where(F.col("merged_at").isNotNull())
    m = membership_at(merged, roster, F.to_date(F.col("merged_at")))
    t = F.when(F.col("review_cycle_time") >= 0, F.col("review_cycle_time"))
    weekly = m.withColumn("week_start", week_start(F.col("merged_at")))
    counts = (weekly.groupBy("team_id", "week_start")
              .agg(F.count(F.lit(1)).alias("merged_prs"), F.avg(t).alias("mean_review_hours")))
    medians = exact_median(weekly, ["team_id", "week_start"], t, "median_review_hours")
    return null_safe_join(counts, medians, ["team_id", "week_start"], "left")


def developer_cohorts(commits: DataFrame) -> DataFrame:
    """Weekly cohorts by first commit week with active developers and
    retention per week since."""
    return cohort_activity(commits, "author_id", week_start(F.col("committed_at")), "week",
                           "cohort_week", "weeks_since", "active_developers", "cohort_size")


def weekly_active_developers(commits: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per week: exact distinct commits and approximate distinct authors
    (HyperLogLog++ with the given relative standard deviation)."""
    c = commits.where(F.col("author_id").isNotNull())
    return (c.groupBy(week_start(F.col("committed_at")).alias("week_start"))
            .agg(F.countDistinct("commit_id").alias("commits"),
                 F.approx_count_distinct("author_id", relative_error).alias("active_developers")))


def hash_developer_emails(roster: DataFrame) -> DataFrame:
    """The roster with emails replaced by their SHA-256 (plain column
    dropped in the same projection)."""
    return roster.select("team_id", "team_name", "developer_id", "developer_name",
                         hash_email(F.col("developer_email")).alias("developer_email_sha256"),
                         "start_date", "is_active")


def stage_commits(commits: DataFrame, roster: DataFrame) -> DataFrame:
    """Each commit once, with its author's email hashed. A commit without an author
    id gets the roster's developer with the same email hash, if that is one
    developer only; ``matched_by`` tells how the developer was found.

    Commits that need no match join on a value of their own instead of a shared
    NULL, so they stay spread over all tasks.
    """
    known = (roster.select(hash_email(F.col("developer_email")).alias("match"), "developer_id").where(F.col("match").isNotNull())
             .groupBy("match").agg(F.min("developer_id").alias("only"), F.max("developer_id").alias("other"))
             .where(F.col("only") == F.col("other")).select("match", "only"))
    email = F.col("author_email_sha256")
    match = F.when(F.col("author_id").isNull() & email.isNotNull(), email).otherwise(F.concat(F.lit("commit "), "commit_id"))
    staged = (commits.withColumn("author_email_sha256", hash_email(F.col("author_email"))).drop("author_email")
              .dropDuplicates(["commit_id"]).withColumn("match", match))
    by = F.when(F.col("author_id").isNotNull(), "id").when(F.col("only").isNotNull(), "email")
    return staged.join(known, "match", "left").select(
        "commit_id", F.coalesce("author_id", "only").alias("developer_id"), by.alias("matched_by"), "author_email_sha256",
        "is_merge_commit", "committed_at", "message")


# ---------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------

def _git(spark: SparkSession, source_dir: str):
    return (read_source(spark, "git_commits", source_dir),
            read_source(spark, "file_changes", source_dir),
            read_source(spark, "pull_requests", source_dir))


def file_complexity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complexity score of every file change."""
    return file_complexity_scores(read_source(spark, "file_changes", source_dir))


def developer_productivity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly commits, velocity, merged pull requests and impact per developer."""
    return developer_productivity(*_git(spark, source_dir))


def code_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly churn, complexity and technical-debt share per top-level folder."""
    commits, changes, _ = _git(spark, source_dir)
    return code_health(commits, changes)


def velocity_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Developer-weeks whose velocity is below the alert threshold."""
    return velocity_alerts(developer_productivity(*_git(spark, source_dir)))


def churn_spikes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folders whose changed lines on the latest day are a z-score spike."""
    commits, changes, _ = _git(spark, source_dir)
    return churn_spikes(commits, changes, as_of=runs.METRICS_AS_OF)


def review_bottlenecks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pull requests whose merge time or open age exceeds the review SLA."""
    return review_bottlenecks(read_source(spark, "pull_requests", source_dir), now=runs.NOW)


def engineering_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Developer productivity of active roster members with their team."""
    return engineering_metrics(developer_productivity(*_git(spark, source_dir)),
                               read_source(spark, "team_members", source_dir))


def team_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean velocity and complexity per team."""
    return team_performance(engineering_metrics_job(spark, source_dir))


def review_cycle_by_team_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly merged pull requests and review times per team."""
    return review_cycle_by_team(read_source(spark, "pull_requests", source_dir),
                                read_source(spark, "team_members", source_dir))


def developer_cohort_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly developer cohorts and their retention."""
    return developer_cohorts(read_source(spark, "git_commits", source_dir))


def approx_weekly_active_developers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact weekly commits and approximate distinct active authors."""
    return weekly_active_developers(read_source(spark, "git_commits", source_dir))


def hash_developer_emails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The roster with developer emails replaced by their hash."""
    return hash_developer_emails(read_source(spark, "team_members", source_dir))


def stage_commits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits once each, without plain emails, matched to the roster."""
    return stage_commits(read_source(spark, "git_commits", source_dir), read_source(spark, "team_members", source_dir))
