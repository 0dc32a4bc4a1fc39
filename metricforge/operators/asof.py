"""As-of joins: each event with the version of its key that was valid then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricforge.operators.joins import attach_by_key
from metricforge.operators.latest import latest_per_key


def version_spans(versions: DataFrame, keys: Sequence[str], since: str,
                  earliest_covers_past: bool = False) -> DataFrame:
    """``versions`` with the half-open span in which each is the newest:
    ``__from`` (its ``since``) and ``__until`` (the next version's; NULL for the
    last). With ``earliest_covers_past`` a key's first version has ``__from``
    NULL: it also holds for all time before. Of versions that begin at the same
    moment the greatest row counts.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(since)
    start = F.col(since)
    if earliest_covers_past:
        start = F.when(F.lag(since).over(w).isNotNull(), start)
    rows = latest_per_key(versions.withColumn("__from", F.col(since)), [*keys, since], "__from").drop("__from")
    return rows.select(*versions.columns, start.alias("__from"), F.lead(since).over(w).alias("__until"))


def as_of_join(events: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str,
               earliest_covers_past: bool = False) -> DataFrame:
    """Each row of ``events`` with the columns of the newest version of its key
    that began at or before the event's time ``at``; events without one are left
    out, as are NULL keys.

    A key's versions meet all of its events, so versions should be few per key
    (changes of a customer, not readings of a sensor). A key with a large share of
    the events is spread over salted sub-keys. ``since`` is dropped.
    """
    keys = list(keys)
    spans = version_spans(versions, keys, since, earliest_covers_past).drop(since)
    per_key = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    met = attach_by_key(events, spans.join(per_key, keys), keys, "__rows")
    begun = F.col("__from").isNull() | (F.col("__from") <= F.col(at))
    return met.where(begun & (F.col("__until").isNull() | (F.col(at) < F.col("__until")))).drop("__from", "__until")
