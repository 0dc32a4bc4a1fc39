"""Ranks without a single-partition window.

``rank()`` or ``percent_rank()`` over a window without (or with a coarse)
partition key sends every row of a partition to one task. Here ranks are
computed from counts instead:

1. collapse rows to distinct ``(partition, value)`` pairs with their row
   counts (partial aggregation absorbs large ties, such as zero spend);
2. cut the value range into buckets at approximate quantiles (a mergeable
   sketch, evaluated as a scalar subquery);
3. running counts inside each ``(partition, bucket)`` window, plus the
   totals of earlier buckets from a table of ``partitions x buckets`` rows;
4. join the positions back to the rows once, with
   :func:`~metricforge.operators.joins.attach_by_key` (salted for hot values).

Bucket boundaries affect balance only, never results: a row's position is
the number of rows strictly before it, counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricforge.operators.joins import attach_by_key, null_safe_join, shuffle_partitions

CNT = "__cnt"


def value_counts(df: DataFrame, value: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL ``(partition_by..., value)`` with their row counts."""
    return (df.where(F.col(value).isNotNull()).groupBy(*partition_by, value)
            .agg(F.count(F.lit(1)).alias(CNT)))


def _bucket_bounds(counts: DataFrame, value: str, n_buckets: int):
    """Approximate quantile cut points of ``value`` (a sketch, as a scalar
    subquery) and the total row count, from one aggregate."""
    probs = F.array(*[F.lit(i / n_buckets) for i in range(1, n_buckets)])
    bounds = F.percentile_approx(F.col(value).cast("double"), probs, max(10_000, 10 * n_buckets))
    step = math.isqrt(n_buckets) + 1
    stats = counts.agg(F.struct(
        bounds.alias("bounds"), F.lit(step).alias("step"),
        F.filter(bounds, lambda _, i: i % step == step - 1).alias("coarse"),
        F.sum(CNT).alias("total")).alias("s"))
    return stats.scalar()


def _with_bucket(counts: DataFrame, value: str, stats) -> DataFrame:
    # Every step-th cut point is compared first, then those up to the next one,
    # so the work per value grows with the root of the number of buckets.
    vd = F.col(value).cast("double")
    passed = F.size(F.filter("__s.coarse", lambda b: b < vd)) * F.col("__s.step")
    near = F.slice("__s.bounds", F.col("__passed") + 1, F.col("__s.step"))
    return (counts.withColumn("__s", stats).withColumn("__passed", passed)
            .select(*counts.columns,
                    (F.col("__passed") + F.size(F.filter(near, lambda b: b < vd))).alias("__bucket")))


def rows_before(counts: DataFrame, value: str, partition_by: Sequence[str] = (),
                descending: bool = False, buckets: int | None = None,
                out_col: str = "__before", stats=None) -> DataFrame:
    """Adds ``out_col`` to a :func:`value_counts` table: the number of rows
    of the same partition strictly before each value in the order.
    ``stats`` (from :func:`_bucket_bounds`) may be shared between calls
    over the same values."""
    keys = list(partition_by)
    n_buckets = max(2, buckets or shuffle_partitions(counts))
    stats = stats if stats is not None else _bucket_bounds(counts, value, n_buckets)
    vc = _with_bucket(counts, value, stats)
    bucket_order = F.col("__bucket").desc() if descending else F.col("__bucket").asc()
    value_order = F.col(value).desc() if descending else F.col(value).asc()
    earlier = (Window.unboundedPreceding, -1)

    totals = vc.groupBy(*keys, "__bucket").agg(F.sum(CNT).alias("__bucket_rows"))
    w_bucket = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(*earlier)
    offsets = totals.select(
        *keys, "__bucket",
        F.coalesce(F.sum("__bucket_rows").over(w_bucket), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy(*keys, "__bucket").orderBy(value_order).rowsBetween(*earlier)
    inside = vc.select(*vc.columns, F.coalesce(F.sum(CNT).over(w_in), F.lit(0)).alias("__inside"))
    joined = null_safe_join(inside, offsets, [*keys, "__bucket"], "inner")
    return joined.select(*counts.columns,
                         (F.col("__offset") + F.col("__inside")).cast("long").alias(out_col))


def rank_within(df: DataFrame, value: str, out_col: str, partition_by: Sequence[str] = (),
                descending: bool = True, buckets: int | None = None) -> DataFrame:
    """SQL ``rank()`` (ties share a rank, gaps follow) of ``value`` within
    ``partition_by`` (NULL is its own partition). Rows with NULL ``value``
    are dropped."""
    keys = [*partition_by, value]
    pos = rows_before(value_counts(df, value, partition_by), value, partition_by,
                      descending, buckets)
    pos = pos.select(*keys, CNT, (F.col("__before") + 1).alias(out_col))
    return attach_by_key(df, pos, keys, CNT)


def rank_and_percent(df: DataFrame, value: str, partition_by: Sequence[str],
                     rank_col: str, percent_col: str, buckets: int | None = None) -> DataFrame:
    """Descending ``rank()`` within ``partition_by`` and ascending global
    ``percent_rank()`` (``(rank - 1) / (rows - 1)``, 0 for one row), both by
    ``value``, attached to the rows with a single join.

    Positions are computed per quantile bucket of the value counts and joined
    back with hot values salted; one aggregate over the counts yields the
    bucket cut points and the row total.
    """
    keys = list(partition_by)
    counts = value_counts(df, value, keys)
    n_buckets = max(2, buckets or shuffle_partitions(df))
    stats = _bucket_bounds(counts, value, n_buckets)
    within = rows_before(counts, value, keys, True, n_buckets, "__rank_before", stats)
    overall = counts.groupBy(value).agg(F.sum(CNT).alias(CNT))
    overall = rows_before(overall, value, (), False, n_buckets, "__pct_before", stats).drop(CNT)
    total = F.col("__s.total")
    pct = F.when(total <= 1, F.lit(0.0)).otherwise(
        F.col("__pct_before").cast("double") / (total - 1).cast("double"))
    table = (within.join(overall, value).withColumn("__s", stats)
             .select(*keys, value, CNT, (F.col("__rank_before") + 1).alias(rank_col),
                     pct.alias(percent_col)))
    return attach_by_key(df, table, [*keys, value], CNT, total_rows=stats.getField("total"))


def row_numbers(df: DataFrame, partition_by: Sequence[str], order_by: Sequence, out_col: str,
                parts: int | None = None) -> DataFrame:
    """``row_number()`` over ``partition_by`` ordered by ``order_by``
    without sending a large partition to one task.

    Rows are range-partitioned on (partition, order) keys and frozen with a
    reliable checkpoint (range bounds are sampled, so the assignment must
    not change on recomputation). Each range slice is numbered locally and
    offset by the row counts of earlier slices of the same partition, from a
    table of at most ``slices x partitions`` rows. Intended for keys that are
    unique or nearly so; equal keys stay in one slice.
    """
    from metricforge.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)  # sampling the ranges reads it too
    keys = [F.col(c) if isinstance(c, str) else c for c in [*partition_by, *order_by]]
    n = parts or shuffle_partitions(df)
    sliced = (df.repartitionByRange(n, *keys).withColumn("__slice", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = sliced.groupBy("__slice", *partition_by).agg(F.count(F.lit(1)).alias("__n"))
    w_sizes = (Window.partitionBy(*partition_by).orderBy("__slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__slice", *partition_by,
                           F.coalesce(F.sum("__n").over(w_sizes), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__slice", *partition_by).orderBy(*order_by))
    numbered = sliced.withColumn("__local", local)
    out = null_safe_join(numbered, offsets, ["__slice", *partition_by], "inner")
    return (out.withColumn(out_col, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__slice", "__offset", "__local"))
