"""Past balances: the law that links each month or line to the next, on the bank's tables."""

from __future__ import annotations

from collections import defaultdict

from ledgerloom import jobs
from ledgerloom.plans.statements import account_statements


def test_each_balance_follows_from_the_one_before(spark, sf01):
    months = defaultdict(list)
    for r in jobs.run_month_end_balances(spark, sf01).orderBy("month_end").collect():
        months[r["account_id"]].append(r)
    assert months
    for own in months.values():
        for a, b in zip(own, own[1:]):
            if a["balance"] is not None:
                assert a["balance"] - b["money_out"] + b["money_in"] == b["balance"]


def test_statements_end_at_todays_balance(spark, sf001):
    lines = defaultdict(list)
    for r in jobs.run_account_statements(spark, sf001).orderBy("line").collect():
        lines[r["account_id"]].append(r)
    today = {r["account_id"]: r["current_balance"] for r in spark.read.parquet(f"{sf001}/bank_accounts.parquet").collect()}
    assert lines
    for account, own in lines.items():
        assert [r["line"] for r in own] == list(range(1, len(own) + 1))
        assert own[-1]["balance"] == today[account]
        assert all(b["balance"] is None or a["balance"] + b["change"] == b["balance"] for a, b in zip(own, own[1:]))


def test_newest_payment_rows_are_found_once(spark, capsys):
    accounts = spark.createDataFrame([(1, "AA 1", 50), (2, "AA 2", 70)], "account_id long, iban string, current_balance long")
    rows = [(7, 1, "PENDING", "aa2", 10, 1), (7, 2, "COMPLETED", "aa2", 10, 1), (8, 1, "COMPLETED", "elsewhere", 5, None)]
    payments = spark.createDataFrame(rows, "payment_id long, last_update int, status string, counterparty_account string, "
                                           "amount long, commission long").selectExpr(
        "*", "1L AS account_id", "DATE'2024-03-01' AS transaction_date")
    found = account_statements(payments, accounts)
    got = sorted((r["account_id"], r["line"], r["payment_id"], r["counterparty"], int(r["change"]), int(r["balance"]))
                 for r in found.collect())
    assert got == [(1, 1, 7, "aa2", -11, 55), (1, 2, 8, "elsewhere", -5, 50), (2, 1, 7, "AA 1", 10, 70)]
    capsys.readouterr()
    found.explain()
    assert "hashpartitioning(payment_id" not in capsys.readouterr().out
