"""Masked copies join like the originals and hold neither the key nor what it masks.

Names, codes and keys are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import subprocess
import tempfile

import pytest

from ledgerloom.plans.masking import masked_copies
from tests.test_reloads import payment, table

KEY = "made-up-key-for-this-test"
DAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return (table(spark, "payments", payment(1, DAY, customer_id=77001, account_id=88001, counterparty_account="ro12 XBNK",
                                             counterparty_name="Ana Pop"),
                  payment(1, DAY, customer_id=77001, account_id=88001, counterparty_account="RO12XBNK"),
                  payment(2, DAY, customer_id=None, account_id=88002, counterparty_account=None)),
            table(spark, "bank_accounts", {"account_id": 88002, "iban": "RO12XBNK ", "customer_id": 88001},
                  {"account_id": 88001, "customer_id": 77001}),
            table(spark, "crm_customers", {"customer_id": 77001, "first_name": "Ion", "last_name": "Rusu", "cnp_cui": "190", "city": "Cluj",
                                           "region": "CJ", "last_update": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)}))


def test_tokens_join_and_depend_on_the_key(tables):
    copies, again, other = (masked_copies(*tables, key) for key in (KEY, KEY, "another"))
    rows = copies.payments.orderBy("payment_id").collect()
    assert len(rows) == 3 and rows[2]["customer_token"] is None and rows[2]["counterparty_token"] is None
    assert rows[0]["counterparty_token"] == rows[1]["counterparty_token"]
    accounts = {r["account_token"]: r for r in copies.accounts.collect()}
    target = accounts[rows[2]["account_token"]]
    assert target["counterparty_token"] == rows[0]["counterparty_token"]
    assert target["customer_token"] not in accounts             # the same number as an account is another token
    assert accounts[rows[0]["account_token"]]["customer_token"] == rows[0]["customer_token"] == copies.customers.first()[0]
    tokens = lambda c: {r["account_token"] for r in c.payments.collect()}
    assert tokens(copies) == tokens(again) and not tokens(copies) & tokens(other)


def test_no_key_in_plans_or_files_and_no_personal_data_in_copies(spark, tables):
    folder = tempfile.mkdtemp(prefix="masked-", dir="/tmp")
    copies = masked_copies(*tables, KEY)
    written = []
    for name in ("payments", "accounts", "customers"):
        df = getattr(copies, name)
        assert KEY not in df._jdf.queryExecution().toString()
        df.write.option("compression", "none").parquet(f"{folder}/{name}")
        written += [str(v) for r in df.collect() for v in r]
    for secret in (KEY, "RO12XBNK", "Rusu", "Cluj", "Ana Pop"):
        assert subprocess.run(["grep", "-rqF", secret, folder], check=False).returncode == 1
    assert not {"77001", "88001", "88002", "190"} & set(written)


def test_a_key_is_needed(tables):
    with pytest.raises(ValueError, match="key"):
        masked_copies(*tables, "")
