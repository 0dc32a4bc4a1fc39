"""Type-2 (slowly changing dimension) history from versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_history(df: DataFrame, key: str, tracked: Sequence[str], valid_from: str,
                     order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per version of each ``key``: a row opens a version when its
    tracked values differ (NULL equal to NULL) from the previous row's, the
    first row always. ``valid_to`` is the next version's ``valid_from``;
    ``is_current`` marks the open version.

    Exact re-deliveries are collapsed first (a partial aggregate), so the
    per-key window only sees distinct versions.
    """
    tracked = list(tracked)
    order = [valid_from, *(order_by or [])]
    rows = df.select(key, *tracked, valid_from, *[c for c in order[1:] if c not in tracked]).dropDuplicates()
    w = Window.partitionBy(key).orderBy(*order)
    prev = F.lag(F.struct(*tracked)).over(w)
    flagged = rows.withColumn("__opens", ~prev.eqNullSafe(F.struct(*tracked)))
    opened = flagged.where("__opens").drop("__opens")
    nxt = F.lead(valid_from).over(w)
    return opened.select(key, *tracked, F.col(valid_from).alias("valid_from"),
                         nxt.alias("valid_to"), nxt.isNull().alias("is_current"))
