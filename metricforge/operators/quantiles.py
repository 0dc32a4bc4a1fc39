"""Approximate quantiles per group from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_quantiles(df: DataFrame, groups: Sequence[str], value: Column,
                    quantiles: Sequence[float], count_col: str, value_col: str,
                    rank_error: float = 0.01) -> DataFrame:
    """One row per group and quantile ``q``: the exact row count of non-NULL
    values and a value whose rank is within ``rank_error * n`` of ``q * n``.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group and
    partition and merges them, so memory per group is bounded whatever the
    group's size. Accuracy ``1 / rank_error`` is raised tenfold to leave
    margin for the merge.
    """
    accuracy = int(round(10 / rank_error))
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = (df.where(value.isNotNull())
           .groupBy(*groups)
           .agg(F.count(value).alias(count_col),
                F.percentile_approx(value, probs, accuracy).alias("__values")))
    zipped = F.arrays_zip(probs.alias("q"), F.col("__values").alias("v"))
    return (agg.select(*groups, count_col, F.explode(zipped).alias("__z"))
            .select(*groups, F.col("__z.q").alias("quantile"), count_col,
                    F.col("__z.v").cast("double").alias(value_col)))


def exact_median(df: DataFrame, groups: Sequence[str], value: Column, out_col: str) -> DataFrame:
    """Exact median of ``value`` per group (the mean of the two middle
    values for an even count; groups without values are absent).

    Computed from value counts and positions rather than by gathering a
    group's values: for each distinct value, the rows before it in its
    group; the middle positions ``(n - 1) div 2`` and ``n div 2`` pick the
    values.
    """
    from metricforge.operators.joins import null_safe_join
    from metricforge.operators.ranking import CNT, rows_before, value_counts

    keys = list(groups)
    base = df.select(*keys, value.alias("__v"))
    counts = value_counts(base, "__v", keys)
    pos = rows_before(counts, "__v", keys, False, None, "__before")
    totals = counts.groupBy(*keys).agg(F.sum(CNT).alias("__n"))
    j = null_safe_join(pos, totals, keys, "inner") if keys else pos.withColumn(
        "__n", totals.select("__n").scalar())
    lo = F.floor((F.col("__n") - 1) / 2)
    hi = F.floor(F.col("__n") / 2)

    def covers(k):
        return (F.col("__before") <= k) & (k < F.col("__before") + F.col(CNT))

    agg = j.groupBy(*keys).agg(F.max(F.when(covers(lo), F.col("__v"))).alias("__lo"),
                               F.max(F.when(covers(hi), F.col("__v"))).alias("__hi"))
    return agg.select(*keys, ((F.col("__lo") + F.col("__hi")) / 2).cast("double").alias(out_col))
