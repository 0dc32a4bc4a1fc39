"""Newest version per key of a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: str,
                   tiebreak: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (then the
    greatest ``tiebreak``, if given). Columns keep their order.

    Written as ``max(struct(order, tiebreak, row))`` so the reduction is a
    partial aggregate: re-delivered copies and hot keys collapse map-side
    before the shuffle, and no key's rows gather in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    lead = [order_by] + ([tiebreak] if tiebreak else [])
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(lead)],
                      F.struct(*rest).alias("__row"))
    out = df.groupBy(*keys).agg(F.max(packed).alias("__m"))
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col(f"__m.__row.{c}") for c in rest})
    return out.select(*[cols[c].alias(c) for c in df.columns if c != tiebreak])
