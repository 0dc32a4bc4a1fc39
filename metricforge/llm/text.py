"""Words and bytes of texts, in Spark columns and in Arrow batches.

A word is a run of characters other than the six ASCII white-space ones, the
same set on which ``bytes.split()`` splits.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    """The number of words of a text; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of an Arrow string column."""
    return column.cast(pa.large_binary()).to_pylist()


def fresh_name(base: str, taken: list[str]) -> str:
    """``base``, or with underscores in front until no column has that name
    (Spark compares names without regard to case)."""
    lower = {c.lower() for c in taken}
    while base.lower() in lower:
        base = "_" + base
    return base
