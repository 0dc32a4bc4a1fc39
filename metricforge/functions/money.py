"""Currency expressions over exact decimals."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Fixed exchange rates to US dollars: the USD value of one unit of each currency.
USD_RATES: Mapping[str, Decimal] = {
    "GBP": Decimal("1.22"),
    "EUR": Decimal("1.08"),
    "CAD": Decimal("0.75"),
    "AUD": Decimal("0.68"),
}

# Currency implied by an order's country code; any other country is USD.
COUNTRY_CURRENCY: Mapping[str, str] = {
    "US": "USD",
    "UK": "GBP",
    "CA": "CAD",
    "AU": "AUD",
}

USD_AMOUNT = DecimalType(22, 4)


def country_currency(country: Column, default: str = "USD") -> Column:
    """Currency code for a country; unknown, NULL and miscased codes map to
    ``default``. Codes compare exactly."""
    out = None
    for code, currency in COUNTRY_CURRENCY.items():
        out = (F.when(country == code, F.lit(currency)) if out is None
               else out.when(country == code, F.lit(currency)))
    return out.otherwise(F.lit(default))


def usd_rate(currency: Column, rates: Mapping[str, Decimal] = USD_RATES) -> Column:
    """Exact decimal rate to USD; 1 for USD, unknown codes and NULL."""
    out = None
    for code, rate in rates.items():
        lit = F.lit(Decimal(rate))
        out = F.when(currency == code, lit) if out is None else out.when(currency == code, lit)
    one = F.lit(Decimal("1.00"))
    return one if out is None else out.otherwise(one)


def convert_currency(amount: Column, currency: Column, target: str = "USD",
                     rates: Mapping[str, Decimal] = USD_RATES) -> Column:
    """Amount in ``target`` currency, exact decimal, 4 decimals.

    Only conversion to USD is known: the amount is multiplied by the source
    currency's rate. Same currency, unknown pairs, NULL currency and other
    targets keep the amount unchanged. NULL amount stays NULL.
    """
    if target != "USD":
        return (amount * F.lit(Decimal("1.00"))).cast(USD_AMOUNT)
    return (amount * usd_rate(currency, rates)).cast(USD_AMOUNT)
