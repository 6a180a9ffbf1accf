"""Fact builders and loads on hand-written accounts, loans and payments."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import facts, pipelines
from ledgerloom.sources.schemas import source_schema
from ledgerloom.sources.tables import Sources
from ledgerloom.sources.warehouse import Warehouse
from tests.conftest import data_root

P = dt.date(2025, 1, 15)


def _acc(spark, rows):
    return spark.createDataFrame(
        [(a, None, o, c, 1, 10, 100, t, 1, None if b is None else Decimal(b))
         for a, t, b, o, c in rows], source_schema("bank_accounts"))


def test_balance_case_table(spark):
    y24 = dt.date(2024, 3, 1)
    accounts = _acc(spark, [
        (1, 1, "100", P, None), (2, 2, "-900", y24, None), (3, 3, "-10", y24, None),
        (4, 3, "0", y24, P), (5, 3, "-10", y24, dt.date(2025, 6, 30)),
        (6, 3, "10", y24, dt.date(2025, 1, 14)), (7, 3, "10", dt.date(2025, 1, 16), None),
        (8, 2, "-50", y24, None), (9, None, "-10", y24, None), (10, 99, "-10", y24, None),
        (11, 1, None, y24, None)])
    types = spark.createDataFrame([(1, "DEPOSIT", "d"), (2, "LOAN", "l"), (3, "CURRENT", "c")],
                                  source_schema("account_types"))
    loans = spark.createDataFrame(
        [(20 + i, a, 10, None, None, Decimal(1000), None, None, None, Decimal(p))
         for i, (a, p) in enumerate([(2, "7"), (8, "1"), (8, "2"), (11, "4")])],
        source_schema("loans"))
    deposits = spark.createDataFrame(
        [(30 + i, a, Decimal(100), 1.0, None if v is None else Decimal(v), None)
         for i, (a, v) in enumerate([(1, "5"), (3, "9"), (11, None)])],
        source_schema("deposits"))
    got = sorted((r["account_id"], r["interest_accrued"], r["status"])
                 for r in facts.fact_account_balance(accounts, loans, deposits, types, P).collect())
    assert got == [(1, Decimal("5.00"), "ACTIVE"), (2, Decimal("7.00"), "ACTIVE"),
                   (3, Decimal("0.00"), "OVERDRAWN"), (4, Decimal("0.00"), "CLOSED"),
                   (5, Decimal("0.00"), "CLOSED"), (8, Decimal("1.00"), "ACTIVE"),
                   (8, Decimal("2.00"), "ACTIVE"), (9, Decimal("0.00"), "ACTIVE"),
                   (10, Decimal("0.00"), "OVERDRAWN"), (11, Decimal("4.00"), "ACTIVE")]


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_balance_load_replaces_day_and_refuses_empty_day(spark, sf001, warehouse):
    src = Sources(spark, sf001)
    n = pipelines.load_fact_account_balance(src, warehouse, P)
    assert pipelines.load_fact_account_balance(src, warehouse, P) == n
    assert warehouse.read_fact("fact_account_balance").count() == n
    with pytest.raises(pipelines.LoadError, match="No account balance data found for date: 2000-01-01"):
        pipelines.load_fact_account_balance(src, warehouse, "2000-01-01")
    assert warehouse.read_fact("fact_account_balance").count() == n
    log = warehouse.read_log().where("status = 'FAILED'").collect()
    assert len(log) == 1 and log[0]["process_name"] == "fact_account_balance_daily_load"


def test_payment_append_doubles_and_replace_keeps_one_copy(spark, sf01, warehouse):
    src = Sources(spark, sf01)
    n = pipelines.load_fact_payments(src, warehouse, P)
    assert n > 0
    pipelines.load_fact_payments(src, warehouse, P)
    assert warehouse.read_fact("fact_payments").count() == 2 * n
    pipelines.load_fact_payments(src, warehouse, P, mode="replace")
    assert warehouse.read_fact("fact_payments").count() == n
    empty_day = dt.date(2025, 1, 15)
    no_rows = src.payments.where(F.lit(False))

    class NoPayments(Sources):
        def __getattr__(self, table):
            return no_rows if table == "payments" else Sources.__getattr__(self, table)

    pipelines.load_fact_payments(NoPayments(spark, sf01), warehouse, empty_day, mode="replace")
    assert warehouse.read_fact("fact_payments").count() == 0


def test_resumed_backfill_equals_uninterrupted(spark, sf001, warehouse):
    src = Sources(spark, sf001)
    with pytest.raises(pipelines.StopRequested):
        pipelines.resumable_backfill_fact_payments(src, warehouse, "2024-07-01", "2024-09-30",
                                                   stop_after_chunks=1)
    done = warehouse.finished_days("backfill_fact_payments")
    assert len(done) == 31
    pipelines.resumable_backfill_fact_payments(src, warehouse, "2024-07-01", "2024-09-30")
    got = warehouse.read_fact("fact_payments").collect()
    want = facts.fact_payments(src.payments, src.partner_banks, "2024-07-01", "2024-09-30")
    assert sorted(map(str, got)) == sorted(map(str, want.select(*[c for c in got[0].asDict()]).collect()))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_balance_snapshot_is_the_fact_without_duplicates(spark, dataset):
    src = Sources(spark, os.path.join(data_root(), dataset))
    first, last = "2025-01-01", "2025-01-10"
    fact = facts.fact_account_balance(src.bank_accounts, src.loans, src.deposits,
                                      src.account_types, first, last)
    want = set(tuple(r) for r in fact.drop("interest_accrued").collect())
    got = facts.account_balance_snapshot(src.bank_accounts, src.account_types,
                                         first, last).collect()
    assert len(got) == len(set(tuple(r) for r in got))
    assert set(tuple(r) for r in got) == want
    assert want
