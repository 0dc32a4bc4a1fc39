"""Code mappings of the shop's categorical columns. Comparisons are exact:
case and surrounding spaces matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer tiers in rank order (1 = best); anything else ranks 4.
TIER_CODES = {"Gold": 1, "Silver": 2, "Bronze": 3}
# Order statuses and their codes; NULL is 0 and anything else 4.
STATUS_CODES = {"completed": 1, "processing": 2, "returned": 3}

ACCEPTED_TIERS = ("Gold", "Silver", "Bronze")
ACCEPTED_STATUSES = ("completed", "processing", "returned", "cancelled")


def tier_code(tier: Column) -> Column:
    """Gold 1, Silver 2, Bronze 3; anything else, NULL included, 4."""
    out = F.when(tier == "Gold", 1).when(tier == "Silver", 2).when(tier == "Bronze", 3)
    return out.otherwise(4).cast("int")


def status_code(status: Column) -> Column:
    """completed 1, processing 2, returned 3, NULL 0; anything else 4."""
    out = (F.when(status == "completed", 1).when(status == "processing", 2)
           .when(status == "returned", 3).when(status.isNull(), 0))
    return out.otherwise(4).cast("int")
