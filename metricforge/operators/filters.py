"""Dynamic equality filters with bound literals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, columns: Sequence[str], values: Sequence[object]) -> DataFrame:
    """AND of ``column = value`` per pair. A ``None`` value skips its pair
    (it does not mean IS NULL); with no pairs left every row is kept.
    Values are bound as literals, never pasted into SQL text."""
    columns, values = list(columns), list(values)
    if len(columns) != len(values):
        raise ValueError("columns and values must have the same length")
    conds = [F.col(c) == F.lit(v) for c, v in zip(columns, values) if v is not None]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df
