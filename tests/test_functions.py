"""Column expressions: title case, KYC parsing, IBAN and CNP/CUI checks, calendar names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_is_valid, code_kind, customer_code, iban_is_valid
from ledgerloom.functions.dates import is_bad_kyc_date, parse_kyc_date
from ledgerloom.functions.text import title_case
from ledgerloom.plans.dimensions import dim_date


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_title_case_splits_on_every_non_alphanumeric(spark):
    assert _one(spark, title_case, "VERY_HIGH") == "Very_High"
    assert _one(spark, title_case, " INDIVIDUAL") == " Individual"
    assert _one(spark, title_case, "non_profit") == "Non_Profit"
    assert _one(spark, title_case, None) is None


def test_kyc_dates(spark):
    assert _one(spark, parse_kyc_date, "2024-3-5") == dt.date(2024, 3, 5)
    assert _one(spark, parse_kyc_date, None) is None
    for bad in ("2024-02-30", "05.03.2024", "", " 2024-01-01", "2024-01-01 "):
        assert _one(spark, is_bad_kyc_date, bad) is True, bad
    assert _one(spark, is_bad_kyc_date, None) is False


def _iban_check_digits(body: str) -> str:
    """Compute ISO 13616 check digits for a country code + body (test helper)."""
    rearranged = body[2:] + body[:2] + "00"
    number = int("".join(str(int(c, 36)) for c in rearranged))
    return f"{98 - number % 97:02d}"


def test_iban_check(spark):
    # made-up account numbers for the test
    body = "ROXBNK0000123456789012"
    good = body[:2] + _iban_check_digits(body[:2] + body[2:]) + body[2:]
    assert _one(spark, iban_is_valid, good) is True
    wrong = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert _one(spark, iban_is_valid, wrong) is False
    assert _one(spark, iban_is_valid, "RO12") is False
    assert _one(spark, iban_is_valid, None) is None


def _cnp_check(first12: str) -> str:
    weights = (2, 7, 9, 1, 4, 6, 3, 5, 8, 2, 7, 9)
    r = sum(int(d) * w for d, w in zip(first12, weights)) % 11
    return "1" if r == 10 else str(r)


def _cui_check(body: str) -> str:
    weights = (7, 5, 3, 2, 1, 7, 5, 3, 2)
    padded = body.rjust(9, "0")
    r = sum(int(d) * w for d, w in zip(padded, weights)) * 10 % 11
    return "0" if r == 10 else str(r)


def test_personal_and_company_codes(spark):
    # made-up identifiers for the test
    cnp = "180010122114" + _cnp_check("180010122114")
    cui = "1859" + _cui_check("1859")
    rows = [(cnp,), (f" ro{cui}",), ("RO" + cui[:-1] + str((int(cui[-1]) + 1) % 10),),
            ("ABC123",), ("1",)]
    df = spark.createDataFrame(rows, "v string").select(
        code_kind(customer_code("v")).alias("kind"), code_is_valid(customer_code("v")).alias("ok"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("CNP", True), ("CUI", True), ("CUI", False), ("OTHER", False),
                   ("OTHER", False)]


def test_calendar_day(spark):
    cal = dim_date(spark)
    assert cal.count() == 4018
    assert cal.where("iseom = 1").count() == 132
    row = cal.where(F.col("date") == F.lit(dt.date(2024, 2, 29))).first()
    assert tuple(row) == (20240229, dt.date(2024, 2, 29), 2024, 2, "Feb", "February ", 5, "Thu",
                          "Thursday ", 1, "Q1", 1)
