"""Pseudonymisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_email(email: Column) -> Column:
    """Lower-case hex SHA-256 of the trimmed, lower-cased address (UTF-8).
    Equal addresses hash equally whatever their case or padding; NULL stays
    NULL."""
    return F.sha2(F.lower(F.trim(email)), 256)
