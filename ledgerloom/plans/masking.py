"""Copies of payments, accounts and customers in which keyed tokens replace personal data.

A token is a keyed hash of a value and of the kind of value it is: equal values have equal
tokens in every copy, so the copies still join, and without the key nobody can compute a
token from a guessed value.  The key is stretched into two fixed-length secrets on the
driver.  They reach the expressions as a table of one row, never as literals, so plans,
logs and the written data show no key.
"""

from __future__ import annotations

import hashlib
import hmac
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import squeeze_upper

CUSTOMER, ACCOUNT, IBAN = "customer", "account", "iban"


@dataclass(frozen=True)
class MaskedCopies:
    payments: DataFrame
    accounts: DataFrame
    customers: DataFrame


def _token(kind: str, value: Column) -> Column:
    """NULL for NULL; the outer hash keeps a token from being extended to that of a longer value."""
    inner = F.sha2(F.concat("_inner", F.lit(f"{kind}:"), value.cast("string")), 256)
    return F.sha2(F.concat("_outer", inner), 256)


def masked_copies(payments: DataFrame, bank_accounts: DataFrame, crm_customers: DataFrame, key: str) -> MaskedCopies:
    """All rows of the three tables, without ids of customers and accounts, IBANs, names, codes or fine addresses.

    IBANs that differ in case or white space alone have one token.
    """
    if not key:
        raise ValueError("masking needs a key")
    secrets = [hmac.new(key.encode(), part, hashlib.sha256).hexdigest() for part in (b"inner", b"outer")]
    keyed = F.broadcast(payments.sparkSession.createDataFrame([tuple(secrets)], "_inner string, _outer string"))

    def with_tokens(rows: DataFrame, **columns: Column | str) -> DataFrame:
        """One row of secrets beside every row; only the named columns go on."""
        return rows.crossJoin(keyed).select(*(
            (F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()))

    def same(*names: str) -> dict[str, str]:
        return dict(zip(names, names))

    customer, account = _token(CUSTOMER, F.col("customer_id")), _token(ACCOUNT, F.col("account_id"))
    return MaskedCopies(
        with_tokens(payments, **same("payment_id", "transaction_date"), customer_token=customer, account_token=account,
                    **same("branch_id", "channel_id", "payment_type_id", "counterparty_bank_id"),
                    counterparty_token=_token(IBAN, squeeze_upper("counterparty_account")),
                    **same("amount", "commission", "status", "last_update")),
        with_tokens(bank_accounts, account_token=account, counterparty_token=_token(IBAN, squeeze_upper("iban")),
                    customer_token=customer, **same("opening_date", "closing_date", "currency_id", "branch_id",
                                                    "account_type_id", "interest_type_id", "current_balance")),
        with_tokens(crm_customers, customer_token=customer, **same("customer_type", "risk_category", "kyc_date",
                                                                   "country_id", "region", "last_update")))
