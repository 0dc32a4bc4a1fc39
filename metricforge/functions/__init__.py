"""Column expressions: dates, money, codes, engineering scores, hashing."""

from metricforge.functions.codes import status_code, tier_code
from metricforge.functions.dates import (
    audit_stamp,
    calendar_age,
    fiscal_quarter,
    hours_between,
    month_start,
    week_start,
)
from metricforge.functions.money import convert_currency, country_currency, usd_rate
from metricforge.functions.privacy import hash_email

__all__ = [
    "audit_stamp", "status_code", "tier_code", "calendar_age", "fiscal_quarter", "hours_between",
    "month_start", "week_start",
    "convert_currency", "country_currency", "usd_rate", "hash_email",
]
