"""Cohort activity: entities grouped by their first active period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cohort_activity(df: DataFrame, entity: str, period: Column, unit: str,
                    cohort_col: str, since_col: str, active_col: str,
                    size_col: str) -> DataFrame:
    """One row per (cohort period, periods since) with active entities.

    ``period`` maps a row to the start of its period (a week's Monday or a
    month's first day); ``unit`` is ``week`` or ``month``. An entity's cohort
    is its first period; it is active ``k`` periods later when it has a row
    in that period. Activity is reduced to distinct (entity, period) pairs
    first, so repeated rows and very active entities cost nothing extra.
    """
    activity = (df.where(F.col(entity).isNotNull())
                .select(F.col(entity).alias("__e"), period.alias("__p")).distinct())
    first = activity.groupBy("__e").agg(F.min("__p").alias(cohort_col))
    joined = activity.join(first, "__e")
    if unit == "week":
        since = (F.datediff(F.col("__p"), F.col(cohort_col)) / 7).cast("int")
    elif unit == "month":
        since = F.months_between(F.col("__p"), F.col(cohort_col)).cast("int")
    else:
        raise ValueError("unit must be week or month")
    active = (joined.groupBy(cohort_col, since.alias(since_col))
              .agg(F.count(F.lit(1)).alias(active_col)))
    sizes = first.groupBy(cohort_col).agg(F.count(F.lit(1)).alias(size_col))
    return (active.join(sizes, cohort_col)
            .withColumn("retention", F.col(active_col) / F.col(size_col))
            .select(cohort_col, since_col, active_col, size_col, "retention"))
