"""Open pull requests over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.operators.latest import latest_per_key
from metricforge.operators.sweep import running_totals
from metricforge.plans import runs
from metricforge.plans.engineering import REVIEW_SLA_HOURS, membership_at
from metricforge.sources.catalog import read_source

MICROS_PER_HOUR = 3_600_000_000


def open_intervals(prs: DataFrame) -> DataFrame:
    """The current state of each pull request as ``opened_at`` and ``ended_at``
    (NULL while open). Ended ones without a time of ending are left out."""
    cur = latest_per_key(prs, "pull_request_id", "_loaded_at")
    is_open = F.coalesce(F.col("state") == "open", F.lit(False))
    ended = F.when(~is_open, F.coalesce("merged_at", "closed_at"))
    return (cur.select("pull_request_id", F.col("author_id").alias("developer_id"), "opened_at",
                       ended.alias("ended_at"), is_open.alias("is_open"))
            .where(F.col("is_open") | F.col("ended_at").isNotNull()).drop("is_open"))


def pull_request_backlog(prs: DataFrame, roster: DataFrame, first: dt.date, last: dt.date,
                         sla_hours: float = REVIEW_SLA_HOURS) -> DataFrame:
    """Per team and day with open pull requests at the day's end: how many, their
    mean age in hours and how many are older than the SLA.

    A request belongs to the team its author was in when opening it. It is open at
    the end of every day from its opening day to the day before its ending day, and
    beyond the SLA from the day on which it reaches that age. Each of these three
    days is one change of the running totals; no request is repeated per day.
    """
    rows = membership_at(open_intervals(prs), roster, F.to_date("opened_at"))
    opened, ended = F.to_date("opened_at"), F.to_date("ended_at")
    late = F.to_date(F.timestamp_micros(F.unix_micros("opened_at") + F.lit(int(sla_hours * MICROS_PER_HOUR))))
    epoch = F.unix_micros(F.lit(dt.datetime.combine(first, dt.time(), tzinfo=runs.UTC)))
    since = (F.unix_micros("opened_at") - epoch).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")

    def change(day, count, age, beyond):
        return F.struct(day.alias("backlog_date"), F.lit(count).cast("long").alias("open_prs"),
                        age.alias("opened_sum"), F.lit(beyond).cast("long").alias("beyond_sla"))

    shown, aged = F.coalesce(ended > opened, F.lit(True)), F.coalesce(ended > late, F.lit(True))
    changes = F.array(
        F.when(shown, change(opened, 1, since, 0)), F.when(shown & ended.isNotNull(), change(ended, -1, -since, 0)),
        F.when(aged, change(late, 0, zero, 1)), F.when(aged & ended.isNotNull(), change(ended, 0, zero, -1)))
    totals = running_totals(rows.select("team_id", F.inline(F.array_compact(changes))), ["team_id"], "backlog_date",
                            ["open_prs", "opened_sum", "beyond_sla"], first, last)
    n = F.col("open_prs")
    day_end = (F.datediff("backlog_date", F.lit(first)) + 1).cast("decimal(38,0)") * F.lit(24 * MICROS_PER_HOUR)
    age = (n * day_end - F.col("opened_sum")).cast("double") / n / F.lit(float(MICROS_PER_HOUR))
    return totals.where(n > 0).select("team_id", "backlog_date", "open_prs", age.alias("mean_age_hours"), "beyond_sla")


def open_pull_request_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily backlog of open pull requests per team over the last year."""
    last = runs.METRICS_AS_OF
    return pull_request_backlog(read_source(spark, "pull_requests", source_dir),
                                read_source(spark, "team_members", source_dir), runs.year_before(last), last)
