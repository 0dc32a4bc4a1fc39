"""Join helpers: NULL-safe keys and a skew-safe lookup join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the key columns appear once,
    taken from the left side (or the right side for rows only it has)."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond: Column = reduce(lambda a, b: a & b,
                          [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("inner", "left", "left_outer"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    merged = [F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*merged, *rest)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_threshold(table: DataFrame, count_col: str, min_hot_rows: int = 100_000,
                  total_rows: Column | None = None) -> Column:
    """Rows per key above which a key counts as hot: the larger of
    ``min_hot_rows`` and a quarter of an evenly balanced partition. At most
    ``4 * partitions`` keys can be hot, which bounds what is broadcast.
    ``total_rows`` may be given when already known (a scalar subquery)."""
    parts = shuffle_partitions(table)
    if total_rows is None:
        total_rows = table.agg(F.sum(count_col)).scalar()
    return F.greatest(F.lit(float(min_hot_rows)), total_rows / F.lit(4.0 * parts))


def attach_by_key(rows: DataFrame, table: DataFrame, keys: Sequence[str],
                  count_col: str, min_hot_rows: int = 100_000,
                  salts: int | None = None, total_rows: Column | None = None,
                  collapse_copies: bool = False) -> DataFrame:
    """Inner-join ``rows`` to a per-key ``table`` whose ``count_col`` holds
    how many rows of ``rows`` carry each key, without a hot key landing in
    one task.

    Hot keys (see :func:`hot_threshold`) are few by construction, so they are
    broadcast and flagged on the row side map-side. Rows of a hot key are
    spread over ``salts`` sub-keys by a hash of the whole row (deterministic,
    so a recomputed task sends every row where it went before); only hot
    keys' table rows are replicated once per sub-key, other keys join on
    sub-key 0. One shuffle join, one pass over ``rows``.

    Exact copies hash alike, so with ``collapse_copies`` identical rows are
    first reduced to one row and a multiplicity (a partial aggregate) and
    expanded again after the join, where no shuffle follows.
    """
    keys = list(keys)
    cols = rows.columns
    salts = salts or shuffle_partitions(rows)
    if collapse_copies:
        rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    threshold = hot_threshold(table, count_col, min_hot_rows, total_rows)
    is_hot = F.col(count_col) > threshold
    hot_keys = F.broadcast(table.where(is_hot).select(*keys).withColumn("__hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts))
    salted_rows = (null_safe_join(rows, hot_keys, keys, "left")
                   .withColumn("__salt", F.when(F.col("__hot"), spread).otherwise(F.lit(0)))
                   .drop("__hot"))
    salted_table = (table.withColumn("__salt", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
        .drop(count_col))
    out = null_safe_join(salted_rows, salted_table, [*keys, "__salt"], "inner").drop("__salt")
    if collapse_copies:
        out = (out.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
               .drop("__copy", "__copies"))
    return out
