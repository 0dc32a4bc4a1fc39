import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from metricforge.functions import (
    calendar_age, convert_currency, country_currency, fiscal_quarter,
    hash_email, status_code, tier_code, week_start,
)

D = dt.date


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("start,end,expected", [
    (D(2020, 12, 31), D(2021, 1, 1), (1, 1, 1)),
    (D(2021, 1, 1), D(2021, 12, 31), (0, 11, 364)),
    (D(2025, 3, 1), D(2024, 7, 1), (-1, -8, -243)),
])
def test_calendar_age_counts_boundaries(spark, start, end, expected):
    df = spark.createDataFrame([(start,)], "d date")
    got = df.select(*[calendar_age(F.col("d"), u, end) for u in ("year", "month", "day")]).first()
    assert tuple(got) == expected


def test_calendar_age_null(spark):
    assert one_col(spark, [(None,)], "d date", calendar_age(F.col("d"), "year", D(2024, 7, 1))) == [None]


def test_fiscal_quarter(spark):
    rows = [(D(2024, 3, 31),), (D(2024, 4, 1),), (D(2024, 7, 1),), (D(2024, 12, 31),), (None,)]
    got = one_col(spark, rows, "d date", fiscal_quarter(F.col("d")))
    assert got == ["Q4-2023", "Q1-2024", "Q2-2024", "Q3-2024", None]


def test_convert_currency_to_usd(spark):
    rows = [(Decimal("100.00"), c) for c in ("GBP", "EUR", "CAD", "AUD", "JPY", None, "gbp")]
    got = one_col(spark, rows, "a decimal(18,2), c string", convert_currency(F.col("a"), F.col("c")))
    assert got == [Decimal(x) for x in ("122.0000", "108.0000", "75.0000", "68.0000", "100.0000",
                                        "100.0000", "100.0000")]


def test_convert_currency_other_target_keeps_amount(spark):
    got = one_col(spark, [(Decimal("100.00"), "USD")], "a decimal(18,2), c string",
                  convert_currency(F.col("a"), F.col("c"), target="EUR"))
    assert got == [Decimal("100.0000")]


def test_convert_currency_null_amount(spark):
    got = one_col(spark, [(None, "GBP")], "a decimal(18,2), c string",
                  convert_currency(F.col("a"), F.col("c")))
    assert got == [None]


def test_country_currency_exact_codes(spark):
    rows = [(c,) for c in ("US", "UK", "CA", "AU", "GB", " UK", "us", None)]
    got = one_col(spark, rows, "c string", country_currency(F.col("c")))
    assert got == ["USD", "GBP", "CAD", "AUD", "USD", "USD", "USD", "USD"]


def test_codes(spark):
    tiers = one_col(spark, [(t,) for t in ("Gold", "Silver", "Bronze", "gold", " Silver", None)],
                    "t string", tier_code(F.col("t")))
    assert tiers == [1, 2, 3, 4, 4, 4]
    statuses = one_col(spark, [(s,) for s in ("completed", "processing", "returned", None,
                                              "cancelled", "Completed")],
                       "s string", status_code(F.col("s")))
    assert statuses == [1, 2, 3, 0, 4, 4]


def test_week_start_is_monday(spark):
    rows = [(dt.datetime(2024, 6, 30, 23, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 7, 1, 0, 0, tzinfo=dt.timezone.utc),)]
    got = one_col(spark, rows, "t timestamp", week_start(F.col("t")))
    assert got == [D(2024, 6, 24), D(2024, 7, 1)]


def test_hash_email_ignores_case_and_padding(spark):
    # Made-up addresses for the test.
    rows = [("  Dev@Example.com ",), ("dev@example.com",), (None,)]
    got = one_col(spark, rows, "e string", hash_email(F.col("e")))
    assert got[0] == got[1] and len(got[0]) == 64 and got[2] is None
    import hashlib
    assert got[1] == hashlib.sha256(b"dev@example.com").hexdigest()
