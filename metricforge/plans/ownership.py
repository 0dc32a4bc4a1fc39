"""Who wrote the code in each folder, and how much depends on few developers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.operators.latest import latest_per_key
from metricforge.plans.engineering import stage_commits
from metricforge.sources.catalog import read_source


def folders_above(path: Column) -> Column:
    """Every folder that holds a path: ``src`` and ``src/main`` for ``src/main/x.py``."""
    parts = F.split(path, "/")
    depths = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i > 0)
    return F.transform(depths, lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))


def code_ownership(commits: DataFrame, changes: DataFrame, roster: DataFrame) -> DataFrame:
    """Per folder: its commits and developers, the largest share of one developer, the
    fewest developers who made over half of the commits, and the share of developers
    whose latest roster row is active.

    Commits without a developer don't count. Developers of a folder are ranked by way
    of how many made how many commits, so a folder that everyone touches gives a
    window few rows.
    """
    known = stage_commits(commits, roster).where(F.col("developer_id").isNotNull()).select("commit_id", "developer_id")
    parents = changes.select("commit_id", F.regexp_extract("file_path", r"(?s)^(.*/)", 1).alias("parent")).where("parent <> ''").distinct()
    # In order of path, the paths inside a folder follow each other: only the first adds the folder to its commit.
    in_order = parents.withColumn("before", F.lag("parent", 1, "").over(Window.partitionBy("commit_id").orderBy("parent")))
    added = F.filter(folders_above(F.col("parent")), lambda folder: ~F.startswith(F.col("before"), F.concat(folder, F.lit("/"))))
    touched = in_order.join(known, "commit_id").select("developer_id", F.explode(added).alias("folder"))
    active = (latest_per_key(roster.select("developer_id", "start_date", "team_id", "is_active"), "developer_id", "start_date", "team_id")
              .where("is_active").select("developer_id", F.lit(True).alias("active")))
    share = touched.groupBy("folder", "developer_id").agg(F.count(F.lit(1)).alias("n"))
    levels = (share.join(active, "developer_id", "left").groupBy("folder", "n")
              .agg(F.count(F.lit(1)).alias("people"), F.count("active").alias("active")))
    more = Window.partitionBy("folder").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    made, all_of = F.col("n") * F.col("people"), Window.partitionBy("folder")
    levels = levels.select("*", F.sum(made).over(all_of).alias("total"), F.coalesce(F.sum(made).over(more), F.lit(0)).alias("before"),
                           F.coalesce(F.sum("people").over(more), F.lit(0)).alias("ahead"))
    # The level at which the sum passes one half, and how many of its developers that takes.
    missing = F.col("total") - 2 * F.col("before")
    passes = (missing >= 0) & (missing < 2 * made)
    needed = F.col("ahead") + F.floor(missing / (2 * F.col("n"))) + 1
    return levels.groupBy("folder").agg(
        F.max("total").alias("commits"), F.sum("people").alias("developers"), (F.max("n") / F.max("total")).alias("top_share"),
        F.max(F.when(passes, needed)).alias("bus_factor"), (F.sum(F.col("n") * F.col("active")) / F.max("total")).alias("active_share"))


def code_ownership_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folders with their commits, developers and dependence on few of them."""
    return code_ownership(*[read_source(spark, t, source_dir) for t in ("git_commits", "file_changes", "team_members")])
