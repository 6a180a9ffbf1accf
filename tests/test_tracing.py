"""Traced funds against a search over every possible chain."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerloom.plans.tracing import trace_funds, transfer_days
from tests.test_reloads import payment, table

DAY = dt.date(2025, 1, 1)


def every_chain(transfers, suspect) -> set[tuple]:
    """Account, earliest day and fewest transfers over all ``(account, day, number)`` states."""
    states = frontier = {(suspect, DAY, 0)}
    while frontier:
        frontier = {(dst, day, k + 1) for at, now, k in frontier for src, dst, day in transfers
                    if src == at and day >= now and k < 12} - states
        states = states | frontier
    reached = {a for a, _, _ in states} - {suspect}
    return {(a, min(d for b, d, _ in states if b == a), min(k for b, _, k in states if b == a)) for a in reached}


@pytest.mark.parametrize("seed", range(4))
def test_trace_equals_a_search_over_all_chains(spark, seed):
    draw = random.Random(seed)
    transfers = {(draw.randrange(9), draw.randrange(9), DAY + dt.timedelta(days=draw.randrange(5))) for _ in range(18)}
    rows = spark.createDataFrame(sorted(transfers), "src long, dst long, day date")
    assert {tuple(r) for r in trace_funds(rows, 0, DAY).collect()} == every_chain(transfers, 0)


def test_a_later_chain_may_be_the_shorter_one(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [(1, 2, day(0)), (2, 3, day(0)), (3, 4, day(1)),       # early, three transfers
            (1, 4, day(9)),                                       # late, one transfer
            (4, 5, day(2)), (2, 6, day(0)), (6, 1, day(3)), (7, 8, day(4))]
    found = {tuple(r) for r in trace_funds(spark.createDataFrame(rows, "src long, dst long, day date"), 1, DAY).collect()}
    assert found == {(2, day(0), 1), (3, day(0), 2), (4, day(1), 1), (5, day(2), 4), (6, day(0), 2)}


def test_transfers_leave_out_reversals_and_earlier_days(spark):
    accounts = table(spark, "bank_accounts", {"account_id": 1, "iban": "RO1"}, {"account_id": 2, "iban": "ro 2"})
    pay = lambda n, day, amount, **more: payment(n, day, account_id=1, amount=amount and Decimal(amount), counterparty_account="RO2") | more
    rows = table(spark, "payments", pay(1, DAY, 5), pay(2, DAY + dt.timedelta(days=1), None), pay(3, DAY + dt.timedelta(days=2), -5),
                 pay(4, DAY - dt.timedelta(days=1), 5), pay(5, DAY + dt.timedelta(days=3), 5, status="FAILED"),
                 pay(6, DAY, 5), pay(7, DAY, 5, transaction_date=None))
    assert sorted(tuple(r) for r in transfer_days(rows, accounts, DAY).collect()) == [
        (1, 2, DAY), (1, 2, DAY + dt.timedelta(days=1))]
